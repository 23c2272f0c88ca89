"""Corporate customers kept current from reported changes instead of the whole client table."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.text import trim_spaces
from tablesync.operators.latest import latest_per_key
from tablesync.operators.upsert import MergeSpec, empty_target
from tablesync.plans.feeds import extract_corporate_customers, merge_spec
from tablesync.plans.merges import publish_merge
from tablesync.schemas import FEED_SCHEMAS, schema_of
from tablesync.sources.versions import VersionedTable

TARGET_SCHEMA = T.StructType(FEED_SCHEMAS["corporate_customers"].fields + schema_of("written_month date").fields)
# How a version's tag begins that tells up to which day its run has read the changes.
_UNTIL = "until"


def incremental_spec(month: dt.date) -> MergeSpec:
    """The corporate customer merge, which also notes the month that wrote a row."""
    spec = merge_spec("corporate_customers", trim_keys=True)
    written = {"written_month": F.lit(month)}
    return replace(spec, target_schema=TARGET_SCHEMA, update={**spec.update, **written}, insert={**spec.insert, **written})


def _midnight(day: dt.date) -> Column:
    """The start of a UTC day, whatever the session's time zone; a constant, so that it reaches the scan."""
    return F.timestamp_seconds(F.lit(int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())))


def read_until(target: VersionedTable) -> dt.date | None:
    """The day up to which the changes have been merged; None before the first run."""
    latest = target.latest()
    return None if latest is None else dt.date.fromisoformat(latest.tag.removeprefix(_UNTIL))


def sync_changed_clients(target: VersionedTable, changes: DataFrame, month: dt.date, until: dt.date) -> None:
    """Merge the clients changed since the last run and before ``until``, each in its newest state.

    A client whose newest state isn't active leaves its target row as it is. The published version's
    name holds ``until``, so the point reached moves together with the target or not at all, and a
    repeated run does nothing.
    """
    since = read_until(target)
    if since is not None and since >= until:
        return
    new = changes.where((F.col("source_table") == "corp_client") & (F.col("changed_at") < _midnight(until)))
    if since is not None:
        new = new.where(F.col("changed_at") >= _midnight(since))
    states = latest_per_key(new.select(
        trim_spaces("customer_id").alias("customer_id"), F.struct("changed_at", "change_no").alias("changed"),
        "company_name", "contact_person", "mobile", "email", "status"), ["customer_id"], "changed")
    spec = incremental_spec(month)
    base = target.read_or(empty_target(target.spark, spec))
    publish_merge(target, base, extract_corporate_customers(states), spec, f"{_UNTIL}{until}")
