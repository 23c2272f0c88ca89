"""Data-quality reports on the sources and targets of the sync.

Each report explains a way rows go missing, repeat or block a merge. Counts
are aggregated before any join, so a hot key (a backbone link, a large
reseller or client) reaches each join as one row, not as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.keys import folded_text
from tablesync.functions.text import TARGET_TEXT_WIDTH, rtrim_spaces, trim_spaces
from tablesync.operators.joins import wanted_site_type
from tablesync.operators.filters import ACTIVE_STATUS


def orphan_links(links: DataFrame, customers: DataFrame) -> DataFrame:
    """Links whose customer record is missing (or NULL): they sync with a NULL customer id."""
    known = customers.select("cust_record_id")
    return links.join(known, "cust_record_id", "left_anti").select(
        "link_record_id", "cust_record_id", "link_id")


def sites_per_link(sites: DataFrame) -> DataFrame:
    """Number of site rows per link, repeats counted."""
    return sites.groupBy("link_record_id").agg(F.count(F.lit(1)).alias("sites"))


def links_missing_site(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Links with no site of the type their service needs, and how many sites they do have."""
    l = links.select("link_record_id", "service_id",
                     wanted_site_type(F.col("service_id")).alias("wanted_type"))
    typed = (sites.where(F.col("location_type").isNotNull())
             .select("link_record_id", F.col("location_type").alias("wanted_type")).distinct())
    missing = l.join(typed, ["link_record_id", "wanted_type"], "left_anti")
    return (missing.join(sites_per_link(sites), "link_record_id", "left")
            .select("link_record_id", "service_id", "wanted_type",
                    F.coalesce(F.col("sites"), F.lit(0).cast("bigint")).alias("sites")))


def orphan_equipment(equipment: DataFrame, links: DataFrame) -> DataFrame:
    """Equipment per link id that names no existing link, with row count and total quantity."""
    per_link = equipment.groupBy("link_record_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("quantity"))
    return per_link.join(links.select("link_record_id"), "link_record_id", "left_anti")


def survey_key_fanout(equipment: DataFrame, links: DataFrame, sites: DataFrame) -> DataFrame:
    """Links producing two or more survey rows: equipment rows times max(1, sites).

    Computed from per-link counts, so the fan-out itself is never materialised.
    """
    eq = (equipment.groupBy("link_record_id").agg(F.count(F.lit(1)).alias("equipment"))
          .join(links.select("link_record_id"), "link_record_id", "left_semi"))
    joined = eq.join(sites_per_link(sites), "link_record_id", "left").select(
        "link_record_id", "equipment",
        F.coalesce(F.col("sites"), F.lit(0).cast("bigint")).alias("sites"))
    rows = F.col("equipment") * F.greatest(F.col("sites"), F.lit(1).cast("bigint"))
    return (joined.select("link_record_id", rows.alias("row_count"), "equipment", "sites")
            .where(F.col("row_count") >= 2))


def collated_key_collisions(ids: DataFrame, table_name: str, id_col: str) -> DataFrame:
    """Stored ids that only differ by trailing spaces or case, grouped by their folded form."""
    v = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    return (v.groupBy(folded_text(F.col("id")).alias("folded"))
            .agg(F.countDistinct("id").alias("variants"),
                 F.count(F.lit(1)).alias("row_count"),
                 (F.countDistinct(rtrim_spaces("id")) == 1).alias("trailing_only"))
            .where(F.col("variants") >= 2)
            .select(F.lit(table_name).alias("table_name"), "folded", "variants", "row_count",
                    "trailing_only"))


def truncated_text_report(clients: DataFrame, services: DataFrame,
                          width: int = TARGET_TEXT_WIDTH) -> DataFrame:
    """Corporate names (trimmed) and circuit addresses (untrimmed) longer than ``width``."""
    names = clients.select(F.lit("corp_client").alias("table_name"), F.col("customer_id").alias("id"),
                           F.lit("company_name").alias("column_name"),
                           F.length(trim_spaces("company_name")).alias("length"))
    addresses = services.select(F.lit("corp_client_service").alias("table_name"),
                                F.col("circuit_id").alias("id"),
                                F.lit("setup_address").alias("column_name"),
                                F.length("setup_address").alias("length"))
    return names.where(F.col("length") > width).unionByName(addresses.where(F.col("length") > width))


def dropped_corporate_circuits(services: DataFrame, clients: DataFrame) -> DataFrame:
    """Circuits the corporate feed leaves out: unknown client, or client not active."""
    c = clients.select("customer_id", "status", F.lit(True).alias("__known"))
    joined = services.join(c, "customer_id", "left")
    dropped = joined.where(F.col("__known").isNull() | ~F.coalesce(
        F.col("status") == F.lit(ACTIVE_STATUS), F.lit(False)))
    return dropped.select("circuit_id", "customer_id",
                          F.when(F.col("__known").isNull(), F.lit("no_client"))
                          .otherwise(F.lit("inactive")).alias("reason"))


def null_key_reason(customer_id: F.Column, link_id: F.Column) -> F.Column:
    """Which part of the customer-link key is NULL: customer_id, link_id, both, or NULL."""
    return (F.when(customer_id.isNull() & link_id.isNull(), F.lit("both"))
            .when(customer_id.isNull(), F.lit("customer_id"))
            .when(link_id.isNull(), F.lit("link_id")))


def split_null_keys(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantined, clean)``: customer-link rows with a NULL key part, and the rest."""
    reason = null_key_reason(F.col("customer_id"), F.col("link_id"))
    tagged = extract.withColumn("reason", reason)
    quarantined = tagged.where(F.col("reason").isNotNull())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, clean


def target_duplicate_keys(target: DataFrame) -> DataFrame:
    """Customer-link keys (trailing spaces removed, NULL as a value) held by several rows."""
    return (target.groupBy(rtrim_spaces("customer_id").alias("customer_id"),
                           rtrim_spaces("link_id").alias("link_id"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= 2))


def duplicate_sites(sites: DataFrame) -> DataFrame:
    """(link, type) pairs held by two or more site rows, and whether they are exact copies.

    Rows are first counted per distinct row (grouping treats NULL as equal to
    NULL), then per pair: one distinct row means all copies are exact.
    """
    typed = sites.where(F.col("location_type").isNotNull())
    per_row = typed.groupBy(*sites.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("link_record_id", "location_type")
            .agg(F.sum("copies").alias("row_count"), (F.count(F.lit(1)) == 1).alias("exact_copies"))
            .where(F.col("row_count") >= 2))


def employee_lookup_misses(employment: DataFrame, offices: DataFrame,
                           designations: DataFrame) -> DataFrame:
    """Staff records whose office or designation id names no entry."""
    o = offices.select(F.col("location_id").alias("__office"), F.lit(True).alias("__has_office"))
    d = designations.select(F.col("designation_id").alias("__desig"),
                            F.lit(True).alias("__has_desig"))
    joined = (employment.join(o.distinct(), F.col("location_id") == F.col("__office"), "left")
              .join(d.distinct(), F.col("func_designation_id") == F.col("__desig"), "left"))
    no_office = F.col("location_id").isNotNull() & F.col("__has_office").isNull()
    no_desig = F.col("func_designation_id").isNotNull() & F.col("__has_desig").isNull()
    missing = (F.when(no_office & no_desig, F.lit("both")).when(no_office, F.lit("location"))
               .when(no_desig, F.lit("designation")))
    return (joined.select("employee_id", "location_id", "func_designation_id", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def stale_target_links(target: DataFrame, extract: DataFrame) -> DataFrame:
    """Target customer-link rows no extract row matches (NULL key parts never match)."""
    keys = (extract.select(rtrim_spaces("customer_id").alias("__c"), rtrim_spaces("link_id").alias("__l"))
            .where(F.col("__c").isNotNull() & F.col("__l").isNotNull()).distinct())
    t = target.withColumn("__c", rtrim_spaces("customer_id")).withColumn("__l", rtrim_spaces("link_id"))
    return t.join(keys, ["__c", "__l"], "left_anti").drop("__c", "__l")


def version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two versions, with ``delta = new - old``.

    One signed aggregation over both versions; grouping treats NULL as equal to NULL.
    """
    cols = old.columns
    signed = (old.select(*cols, F.lit(-1).cast("bigint").alias("__d"))
              .unionByName(new.select(*cols, F.lit(1).cast("bigint").alias("__d"))))
    return (signed.groupBy(*cols).agg(F.sum("__d").alias("delta"))
            .where(F.col("delta") != 0))


def provision_missing_users(employees: DataFrame, users: DataFrame) -> DataFrame:
    """Users plus one new row for every employee id without a user row.

    Which of an id's employee rows supplies the name and email is fixed by
    ``max`` over the row, so reruns agree; running again on the result adds nothing.
    """
    candidates = (employees.where(F.col("employee_id").isNotNull())
                  .groupBy("employee_id")
                  .agg(F.max(F.struct("full_name", "official_email")).alias("__u"))
                  .select("employee_id", "__u.full_name", "__u.official_email"))
    new = candidates.join(users.select("employee_id"), "employee_id", "left_anti")
    return users.select("employee_id", "full_name", "official_email").unionByName(new)


def employee_id_conflicts(employees: DataFrame) -> DataFrame:
    """Feed rows whose employee id is held by several staff records, with the id's record count.

    Such ids make every merge after the first one reject: the stored row then
    matches each of the records.
    """
    counts = (employees.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2))
    return employees.join(counts, "employee_id", "inner")


def equipment_by_zone(equipment: DataFrame, links: DataFrame) -> DataFrame:
    """Quantity of each catalogue item per zone, and the number of links that have it.

    Equipment is added up per link before it meets the links, so a link with a large
    share of all equipment costs one row per item. Returns (negative) subtract.
    """
    per_link = (equipment.groupBy("link_record_id", "item_code")
                .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")))
    zones = links.groupBy("link_record_id").agg(F.min(F.lower(trim_spaces("location_name"))).alias("zone"))
    return (per_link.join(zones, "link_record_id").groupBy("zone", "item_code")
            .agg(F.count(F.lit(1)).alias("links"), F.sum("quantity").alias("quantity")))


def customer_portfolio(customers: DataFrame, links: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each customer's number of links, their monthly charges and the equipment installed on them.

    A missing charge or quantity counts as 0, and so does everything of a customer without links.
    Equipment is added up per link first, so that a link with very much of it is one row afterwards.
    """
    nothing = F.lit(0)
    installed = equipment.groupBy("link_record_id").agg(F.sum(F.coalesce("quantity", nothing)).alias("equipment"))
    owned = (links.join(installed, "link_record_id", "left").groupBy("cust_record_id")
             .agg(F.count(nothing).alias("links"), F.sum("mrc").alias("monthly_charge"), F.sum("equipment").alias("equipment")))
    return customers.join(owned, "cust_record_id", "left").select(
        "cust_record_id", "customer_id", "customer_name", F.coalesce("links", nothing).cast("bigint").alias("links"),
        F.coalesce("monthly_charge", nothing).cast("decimal(22,2)").alias("monthly_charge"),
        F.coalesce("equipment", nothing).cast("bigint").alias("equipment"))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, filled and different values, and the characters of text columns.

    Values are counted one by one before they are counted per column, so a very common one is one row per task.
    """
    text = {f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value"))
                                for i, c in enumerate(table.columns)])).alias("cell")
    values = table.select(cells).groupBy("cell.place", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum(F.col("n") * F.length("value")).alias("characters"))
    columns = table.sparkSession.createDataFrame([(i, c, c in text) for i, c in enumerate(table.columns)],
                                                 "place int, column_name string, is_text boolean")
    zero = F.lit(0).cast("bigint")
    return columns.join(found, "place", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "filled", "distinct_values")],
        F.when(F.col("is_text"), F.coalesce("characters", zero)).alias("characters"))


def prunable_versions(cycle_log: DataFrame, reads: DataFrame, keep: int = 3) -> DataFrame:
    """Logged target versions older than the last ``keep`` complete ones that no open read uses.

    Partial versions of that age are listed too. A target with fewer complete versions has none to prune.
    """
    ok = F.coalesce(F.col("outcome") == "ok", F.lit(False))
    newest = Window.partitionBy("target_id").orderBy(F.desc("version"))
    limits = (cycle_log.where(ok).select("target_id", "version").distinct()
              .withColumn("place", F.row_number().over(newest)).where(F.col("place") == keep)
              .select("target_id", F.col("version").alias("oldest_kept")))
    open_reads = reads.where("closed_at IS NULL").select("target_id", "version")
    return (cycle_log.where(F.coalesce(F.col("outcome") != "rejected", F.lit(True)))
            .join(limits, "target_id").where("version < oldest_kept")
            .join(open_reads, ["target_id", "version"], "left_anti")
            .select("target_id", "version", ok.alias("complete"), "size_bytes"))


def sync_outages(cycle_log: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Stretches without a successful cycle per target, up to the end of the log.

    Each cycle belongs to the success before it. Successes are looked up within the
    cycle's day, and across days in one row per day, so no task sorts all cycles of a
    target. A target that never succeeded has one row with all its runs.
    """
    end = cycle_log.agg(F.max("cycle_ts")).first()[0]
    ok = F.coalesce(F.col("outcome") == "ok", F.lit(False))
    cycles = (cycle_log.groupBy("target_id", "cycle_ts").agg(F.count(F.lit(1)).alias("rows"), F.max(ok).alias("ok"))
              .withColumn("day", F.floor(F.unix_micros("cycle_ts") / F.lit(86_400_000_000)))
              .withColumn("success", F.when(F.col("ok"), F.col("cycle_ts"))))
    by_target, by_day = Window.partitionBy("target_id"), Window.partitionBy("target_id", "day")
    earlier = (Window.unboundedPreceding, -1)
    days = (cycles.groupBy("target_id", "day").agg(F.min("success").alias("first"), F.max("success").alias("last"))
            .select("target_id", "day", F.max("last").over(by_target.orderBy("day").rowsBetween(*earlier)).alias("before"),
                    F.min("first").over(by_target.orderBy(F.desc("day")).rowsBetween(*earlier)).alias("after")))
    since = F.max("success").over(by_day.orderBy("cycle_ts"))
    following = F.min("success").over(by_day.orderBy(F.desc("cycle_ts")).rowsBetween(*earlier))
    stretches = (cycles.join(days, ["target_id", "day"])
                 .withColumn("last_success", F.coalesce(since, "before"))
                 .withColumn("next_success", F.coalesce(following, "after"))
                 .groupBy("target_id", "last_success", "next_success")
                 .agg(F.coalesce(F.sum(F.when(~F.col("ok"), F.col("rows"))), F.lit(0)).alias("runs")))
    until = F.coalesce(F.col("next_success"), F.lit(end))
    steps = F.floor((F.unix_micros(until) - F.unix_micros("last_success")) / F.lit(step_seconds * 1_000_000))
    missed = steps - F.col("next_success").isNotNull().cast("int")
    never = F.col("last_success").isNull() & F.col("next_success").isNull()
    return (stretches.withColumn("missed_cycles", missed.cast("bigint")).where(never | (F.col("missed_cycles") > 0))
            .withColumn("missed_cycles", F.when(~never, F.col("missed_cycles")))
            .select("target_id", "last_success", "next_success", "missed_cycles", "runs"))
