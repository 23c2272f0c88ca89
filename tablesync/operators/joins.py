"""The joins of the extracts, written so Catalyst can plan them well.

* Lookups are plain joins: Spark broadcasts a reference table by its size in
  bytes, at planning or at run time, and shuffles it otherwise.
* The conditional site join is written as a second equi-key instead of a
  ``CASE`` inside the join condition, so it is a hash/sort-merge join and not a
  residual filter over all pairs.
* Many-to-one joins keep the hot key on the streamed side, where adaptive
  skew handling can split it across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(left: DataFrame, table: DataFrame, left_key: str, table_key: str,
           columns: Mapping[str, str]) -> DataFrame:
    """Left-join ``left`` to a reference table keyed by ``table_key``.

    ``columns`` maps reference columns to output names. A NULL or unknown key
    gives NULL values; every left row survives once when the reference key is
    unique.
    """
    ref = table.select(F.col(table_key).alias("__lookup_key"),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = left.join(ref, F.col(left_key) == F.col("__lookup_key"), "left")
    return joined.drop("__lookup_key")


def wanted_site_type(service_id: Column) -> Column:
    """Site type a link's address comes from: 2 (B-end) for service 2, else 1 (A-end)."""
    return F.when(service_id == 2, F.lit(2)).otherwise(F.lit(1))


def join_site_for_service(links: DataFrame, sites: DataFrame,
                          site_columns: list[str]) -> DataFrame:
    """Left-join each link to its site(s) of the type its service needs.

    NULL service ids take type 1; a NULL site type never matches. Repeated
    sites repeat the link; links without such a site keep NULL site columns.
    """
    s = sites.select(F.col("link_record_id").alias("__site_link"),
                     F.col("location_type").alias("__site_type"),
                     *[F.col(c).alias(f"site_{c}") for c in site_columns])
    l = links.withColumn("__wanted_type", wanted_site_type(F.col("service_id")))
    cond = ((l["link_record_id"] == s["__site_link"])
            & (l["__wanted_type"] == s["__site_type"]))
    return l.join(s, cond, "left").drop("__site_link", "__wanted_type")


def join_all_sites(left: DataFrame, sites: DataFrame, site_columns: list[str]) -> DataFrame:
    """Left-join rows to every site of their link, of any type; no deduplication."""
    s = sites.select(F.col("link_record_id").alias("__site_link"),
                     *[F.col(c).alias(f"site_{c}") for c in site_columns])
    return left.join(s, left["link_record_id"] == s["__site_link"], "left").drop("__site_link")


def join_existing_link(equipment: DataFrame, links: DataFrame,
                       link_columns: list[str]) -> DataFrame:
    """Inner-join equipment to its link; equipment on unknown links drops.

    The link table is unique per ``link_record_id``, so no equipment row
    repeats. The equipment side carries the hot link and is the side adaptive
    skew handling splits.
    """
    l = links.select(F.col("link_record_id").alias("__link"),
                     *[F.col(c).alias(f"link_{c}") for c in link_columns])
    return equipment.join(l, equipment["link_record_id"] == l["__link"], "inner").drop("__link")
