"""Runnable jobs over a folder of source tables: ``job(spark, root) -> DataFrame``.

Each job reads the whole source tables below ``root`` and returns its result
lazily where it can. Jobs that stage, publish or merge write below a fresh
folder in the session's shared checkpoint location (``work`` overrides it), so
they never touch the sources and never reuse an earlier run's files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync import cli
from tablesync.functions.keys import KeyCompare
from tablesync.functions.text import cut_text, link_label, trim_spaces
from tablesync.operators import filters, joins, sketches
from tablesync.operators.replace import replace_keys
from tablesync.operators.upsert import conflicting_target_rows, merge_stats
from tablesync.plans import billing, corporate, feeds, reports
from tablesync.plans.merges import current_target, merge_into, repeated_merges
from tablesync.plans.pipelines import (
    SyncLayout,
    audit_log,
    sync_corporate as run_corporate,
    sync_customers as run_customers,
    sync_survey as run_survey,
    sync_cycle as run_cycle,
)
from tablesync.schemas import FEED_SCHEMAS
from tablesync.session import scratch_dir
from tablesync.sources.staging import load_by_position, stage
from tablesync.sources.tables import Sources, validate_source_schema as schema_report
from tablesync.sources.versions import VersionedTable
from tablesync.streaming.billing_stream import utc_day


def _extract(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return feeds.build_extract(feed, Sources(spark, root))


# -- extracts ---------------------------------------------------------------------------------

def extract_customer_links(spark: SparkSession, root: str) -> DataFrame:
    """Customer-link feed: link, customer and the site its service needs."""
    return _extract(spark, root, "customer_links")


def extract_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee feed: staff except system accounts, with office and designation names."""
    return _extract(spark, root, "employees")


def extract_billing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Billing customer feed: the master's six columns, unchanged."""
    return _extract(spark, root, "billing_customers")


def extract_survey(spark: SparkSession, root: str) -> DataFrame:
    """Survey feed: equipment on existing links, once per site."""
    return _extract(spark, root, "survey")


def extract_corporate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Corporate customer feed: active clients, renamed."""
    return _extract(spark, root, "corporate_customers")


def extract_corporate_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Corporate circuit feed: circuits of active clients."""
    return _extract(spark, root, "corporate_circuits")


# -- single operators -------------------------------------------------------------------------

def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Corporate clients in the corporate-customer layout, all statuses kept."""
    return filters.project_rename(Sources(spark, root)["corp_client"],
                                  filters.CORPORATE_CUSTOMER_COLUMNS)


def filter_active(spark: SparkSession, root: str) -> DataFrame:
    """Active corporate clients only (status 1)."""
    return filters.active_only(Sources(spark, root)["corp_client"])


def filter_exclude_id(spark: SparkSession, root: str) -> DataFrame:
    """Staff records without the system account (NULL ids drop too)."""
    return filters.exclude_ids(Sources(spark, root)["employment"])


def case_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Per link: does its stored address come from the customer or from a site."""
    links = Sources(spark, root)["customer_link"]
    return links.select("link_record_id",
                        feeds.address_source(F.col("service_id")).alias("address_source"))


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Equipment paired with its link; equipment on unknown links drops."""
    src = Sources(spark, root)
    j = joins.join_existing_link(src["equipment"], src["customer_link"], ["link_id", "service_id"])
    return j.select("link_record_id", "item_code", "quantity",
                    F.col("link_link_id").alias("link_id"), F.col("link_service_id").alias("service_id"))


def join_left_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every staff record with office and designation names (misses give NULL)."""
    src = Sources(spark, root)
    staff = feeds.staff_with_lookups(src["employment"], src["office_location"], src["designation"])
    return staff.select("employee_id", "location_id", "location_name", "func_designation_id",
                        "designation_name")


def join_left_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Each link with its site of the type its service needs."""
    src = Sources(spark, root)
    j = joins.join_site_for_service(src["customer_link"], src["link_service"],
                                    ["location_type", "address"])
    return j.select("link_record_id", "service_id", F.col("site_location_type").alias("location_type"),
                    F.col("site_address").alias("address"))


def join_left_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each link with every one of its sites."""
    src = Sources(spark, root)
    j = joins.join_all_sites(src["customer_link"].select("link_record_id"), src["link_service"],
                             ["location_type", "address"])
    return j.select("link_record_id", F.col("site_location_type").alias("location_type"),
                    F.col("site_address").alias("address"))


def concat_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each link's label ``name (id)``, NULL when a part is NULL."""
    links = Sources(spark, root)["customer_link"]
    return links.select("link_record_id", link_label("link_name", "link_id").alias("label"))


def trim_spaces_job(spark: SparkSession, root: str) -> DataFrame:
    """Corporate client ids and contact fields with leading and trailing spaces removed."""
    c = Sources(spark, root)["corp_client"]
    return c.select("customer_id", trim_spaces("customer_id").alias("trimmed_id"),
                    trim_spaces("contact_person").alias("contact_person"),
                    trim_spaces("mobile").alias("mobile"), trim_spaces("email").alias("email"))


def truncate_varchar(spark: SparkSession, root: str) -> DataFrame:
    """Corporate names (trimmed) and circuit addresses (untrimmed) cut to 500 characters."""
    src = Sources(spark, root)
    names = src["corp_client"].select(F.lit("client").alias("source"), F.col("customer_id").alias("id"),
                                      cut_text(trim_spaces("company_name")).alias("cut_value"))
    addresses = src["corp_client_service"].select(
        F.lit("circuit").alias("source"), F.col("circuit_id").alias("id"),
        cut_text("setup_address").alias("cut_value"))
    return names.unionByName(addresses)


# -- merges -----------------------------------------------------------------------------------

def _staged(spark: SparkSession, root: str, feed: str, work: str):
    staging = VersionedTable(spark, f"{work}/_staging/{feed}", FEED_SCHEMAS[feed])
    return stage(_extract(spark, root, feed), staging)


def _staged_extract(spark: SparkSession, root: str, feed: str, work: str) -> DataFrame:
    return _staged(spark, root, feed, work).table


def _twice(spark: SparkSession, root: str, feed: str, work: str | None, **spec_options) -> DataFrame:
    """Stage the feed once, merge it twice into an empty target, return the final target."""
    work = work or scratch_dir(spark, f"merge-{feed}")
    staged = _staged(spark, root, feed, work)
    spec = feeds.merge_spec(feed, **spec_options)
    target = VersionedTable(spark, f"{work}/{feed}", spec.target_schema)
    repeated_merges(target, staged.table, spec, runs=2)
    return current_target(spark, target, spec)


def merge_employees(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Employee feed merged twice into an empty target on employee_id."""
    return _twice(spark, root, "employees", work)


def merge_billing_customers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Billing customer feed merged twice into an empty target on customer_id."""
    return _twice(spark, root, "billing_customers", work)


def merge_survey(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Survey feed merged twice on link_record_id; the second run is rejected on repeated links."""
    return _twice(spark, root, "survey", work)


def merge_survey_deduped(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Survey merged twice after keeping one feed row per link."""
    out = _twice(spark, root, "survey", work, dedupe=True)
    return out.select("link_record_id", "link_name", "link_id", "otc", "mrc", "item_code",
                      "quantity", "location_type", "address")


def survey_widened_key_merge(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Survey rows replaced per link, item and equipment end, published as the target's next version."""
    work = work or scratch_dir(spark, "survey-widened-key")
    schema = FEED_SCHEMAS["survey"]
    target = VersionedTable(spark, f"{work}/survey", schema)
    target.publish(Sources(spark, root)["inv_survey"])
    merged = replace_keys(target.read(), _staged_extract(spark, root, "survey", work),
                          ["link_record_id", "item_code", "location_type"])
    return target.read(target.publish(merged))


def merge_corporate_customers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Active corporate clients merged twice, values trimmed and names cut to 500."""
    return _twice(spark, root, "corporate_customers", work)


def corporate_incremental_sync(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Corporate customers after one sync per month, each of which reads only the clients changed since the last."""
    work = work or scratch_dir(spark, "corporate-incremental")
    changes = Sources(spark, root)["source_change"]
    target = VersionedTable(spark, f"{work}/corporate_customers", corporate.TARGET_SCHEMA)
    month = F.trunc(utc_day(F.col("changed_at")), "month")
    months = changes.where("source_table = 'corp_client'").select(month.alias("month")).distinct().orderBy("month")
    for (first,) in months.collect():
        corporate.sync_changed_clients(target, changes, first, (first + dt.timedelta(days=31)).replace(day=1))
    return target.read_or(spark.createDataFrame([], corporate.TARGET_SCHEMA))


def merge_corporate_trimmed_keys(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """As the corporate customer merge, with company ids trimmed before matching."""
    return _twice(spark, root, "corporate_customers", work, trim_keys=True)


def merge_corporate_circuits(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Circuits of active clients merged twice on circuit_id."""
    return _twice(spark, root, "corporate_circuits", work)


def _links_into_inventory(spark: SparkSession, root: str, work: str | None,
                          dedupe: bool = False):
    work = work or scratch_dir(spark, "merge-customer-links")
    src = Sources(spark, root)
    source = _staged_extract(spark, root, "customer_links", work)
    spec = feeds.merge_spec("customer_links", dedupe=dedupe)
    target = VersionedTable(spark, f"{work}/customer_links", spec.target_schema)
    return src, source, spec, target


def merge_customer_links(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Customer-link feed merged into the inventory target; a multi-match leaves it unchanged."""
    src, source, spec, target = _links_into_inventory(spark, root, work)
    initial = src["inv_customer_link"]
    merge_into(target, source, spec, initial)
    return current_target(spark, target, spec, initial)


def merge_customer_links_deduped(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Customer-link merge after keeping one feed row per key."""
    src, source, spec, target = _links_into_inventory(spark, root, work, dedupe=True)
    initial = src["inv_customer_link"]
    merge_into(target, source, spec, initial)
    return current_target(spark, target, spec, initial)


def publish_target(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The customer-link merge result, read back from the target's newest complete version.

    The inventory table becomes version 1 and the merge result version 2; a
    rejected merge publishes nothing, so version 1 stays the newest.
    """
    src, source, spec, target = _links_into_inventory(spark, root, work)
    target.publish(src["inv_customer_link"])
    merge_into(target, source, spec)
    return target.read()


def upsert_multi_match_guard(spark: SparkSession, root: str) -> DataFrame:
    """Inventory link rows that would match several feed rows (non-empty blocks the merge)."""
    src = Sources(spark, root)
    return conflicting_target_rows(src["inv_customer_link"], _extract(spark, root, "customer_links"),
                                   feeds.merge_spec("customer_links"))


def merge_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the customer-link merge: updated, inserted, kept and conflicting rows."""
    src = Sources(spark, root)
    stats = merge_stats(src["inv_customer_link"], _extract(spark, root, "customer_links"),
                        feeds.merge_spec("customer_links"))
    return spark.createDataFrame(
        [(stats.updated, stats.inserted, stats.kept, stats.conflicts)],
        "updated bigint, inserted bigint, kept bigint, conflicts bigint")


def target_version_diff(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rows gained (positive delta) and lost (negative) by one customer-link merge."""
    src = Sources(spark, root)
    old = src["inv_customer_link"]
    new = merge_customer_links(spark, root, work)
    return reports.version_diff(old, new)


def repeat_sync_growth(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Five corporate customer merges on unchanged sources: how the target grows per run."""
    work = work or scratch_dir(spark, "repeat-corporate")
    staged = _staged(spark, root, "corporate_customers", work)
    spec = feeds.merge_spec("corporate_customers")
    target = VersionedTable(spark, f"{work}/corporate_customers", spec.target_schema)
    results = repeated_merges(target, staged.table, spec, runs=5)
    rows = [(r.run, 0 if r.stats.rejected else r.stats.inserted,
             0 if r.stats.rejected else r.stats.updated, r.target_rows, r.status) for r in results]
    return spark.createDataFrame(rows, "run int, inserted bigint, updated bigint, target_rows bigint, "
                                       "status string")


def repeat_link_sync_growth(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Three deduplicated customer-link merges: NULL-key rows grow the target every run."""
    src, source, spec, target = _links_into_inventory(spark, root, work, dedupe=True)
    results = repeated_merges(target, source, spec, runs=3, initial=src["inv_customer_link"])
    rows = [(r.run, r.stats.updated, r.stats.inserted, r.target_rows) for r in results]
    return spark.createDataFrame(rows, "run int, updated bigint, inserted bigint, target_rows bigint")


def quarantine_null_keys(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Customer-link feed rows with a NULL key part, held in their own table; the rest is staged."""
    work = work or scratch_dir(spark, "quarantine")
    # Both parts come from one written extract, so a source that changes meanwhile loses no row.
    extract = VersionedTable(spark, f"{work}/_extract/customer_links", FEED_SCHEMAS["customer_links"])
    snapshot = extract.read(extract.publish(_extract(spark, root, "customer_links")))
    quarantined, clean = reports.split_null_keys(snapshot)
    held = VersionedTable(spark, f"{work}/_quarantine/customer_links")
    version = held.publish(quarantined)
    stage(clean, VersionedTable(spark, f"{work}/_staging/customer_links",
                                FEED_SCHEMAS["customer_links"]))
    return held.read(version)


# -- billing ----------------------------------------------------------------------------------

def billing_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest captured state per billing customer id."""
    return billing.latest_snapshot(Sources(spark, root)["billing_customer_feed"])


def billing_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Each billing customer's values with the time they held."""
    return billing.customer_history(Sources(spark, root)["billing_customer_feed"])


def billing_feed_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that arrived after a row of a later cycle."""
    return billing.late_rows(Sources(spark, root)["billing_customer_feed"])


def billing_feed_replays(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows delivered more than once."""
    return billing.replayed_rows(Sources(spark, root)["billing_customer_feed"])


def billing_master_drift(spark: SparkSession, root: str) -> DataFrame:
    """Master rows that differ from their newest captured state."""
    src = Sources(spark, root)
    return billing.master_drift(src["billing_customer"], src["billing_customer_feed"])


def upsert_billing(spark: SparkSession, root: str) -> DataFrame:
    """Newest captured billing state upserted into the billing master."""
    src = Sources(spark, root)
    return billing.apply_feed(src["billing_customer"], src["billing_customer_feed"]).table


def upsert_collated_key(spark: SparkSession, root: str) -> DataFrame:
    """The billing upsert with ids compared ignoring case and trailing spaces."""
    src = Sources(spark, root)
    return billing.apply_feed(src["billing_customer"], src["billing_customer_feed"],
                              KeyCompare.RTRIM_CASELESS).table


# -- reports ----------------------------------------------------------------------------------

def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Links whose customer record is missing."""
    src = Sources(spark, root)
    return reports.orphan_links(src["customer_link"], src["crm_customer"])


def links_missing_site(spark: SparkSession, root: str) -> DataFrame:
    """Links without a site of the type their service needs."""
    src = Sources(spark, root)
    return reports.links_missing_site(src["customer_link"], src["link_service"])


def orphan_equipment(spark: SparkSession, root: str) -> DataFrame:
    """Equipment naming no existing link."""
    src = Sources(spark, root)
    return reports.orphan_equipment(src["equipment"], src["customer_link"])


def survey_key_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Links producing several survey rows."""
    src = Sources(spark, root)
    return reports.survey_key_fanout(src["equipment"], src["customer_link"], src["link_service"])


def collated_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored ids that collide when trailing spaces and case are ignored."""
    src = Sources(spark, root)
    parts = [reports.collated_key_collisions(src["billing_customer"], "billing_customer", "customer_id"),
             reports.collated_key_collisions(src["corp_client"], "corp_client", "customer_id"),
             reports.collated_key_collisions(src["customer_link"], "customer_link", "link_id")]
    return reduce(DataFrame.unionByName, parts)


def truncated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Corporate names and circuit addresses the billing target will cut."""
    src = Sources(spark, root)
    return reports.truncated_text_report(src["corp_client"], src["corp_client_service"])


def dropped_corporate_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Circuits left out of the corporate feed, with the reason."""
    src = Sources(spark, root)
    return reports.dropped_corporate_circuits(src["corp_client_service"], src["corp_client"])


def target_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer-link keys held by several inventory rows."""
    return reports.target_duplicate_keys(Sources(spark, root)["inv_customer_link"])


def duplicate_sites(spark: SparkSession, root: str) -> DataFrame:
    """Links with two or more sites of the same type."""
    return reports.duplicate_sites(Sources(spark, root)["link_service"])


def employee_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Staff records whose office or designation id names no entry."""
    src = Sources(spark, root)
    return reports.employee_lookup_misses(src["employment"], src["office_location"], src["designation"])


def employee_rehire_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Employee feed rows sharing an id with another staff record (rehires)."""
    return reports.employee_id_conflicts(_extract(spark, root, "employees"))


def stale_target_links(spark: SparkSession, root: str) -> DataFrame:
    """Inventory link rows the current feed no longer refreshes."""
    src = Sources(spark, root)
    return reports.stale_target_links(src["inv_customer_link"], _extract(spark, root, "customer_links"))


def provision_missing_users(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """A user row for every employee of the published employee merge; none if it was rejected."""
    work = work or scratch_dir(spark, "provision-users")
    spec = feeds.merge_spec("employees")
    target = VersionedTable(spark, f"{work}/employees", spec.target_schema)
    merged = merge_into(target, _staged_extract(spark, root, "employees", work), spec)
    none_yet = spark.createDataFrame([], FEED_SCHEMAS["users"])
    if merged.version is None:
        return none_yet
    return reports.provision_missing_users(target.read(merged.version), none_yet)


def customer_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's links, monthly charges and installed equipment."""
    src = Sources(spark, root)
    return reports.customer_portfolio(src["crm_customer"], src["customer_link"], src["equipment"])


def installed_equipment_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Installed equipment per zone and catalogue item."""
    src = Sources(spark, root)
    return reports.equipment_by_zone(src["equipment"], src["customer_link"])


def target_version_retention(spark: SparkSession, root: str) -> DataFrame:
    """Old target versions that a retention job may remove."""
    src = Sources(spark, root)
    return reports.prunable_versions(src["sync_cycle_log"], src["target_read"])


def sync_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missed or failed sync cycles per inventory target."""
    return reports.sync_outages(Sources(spark, root)["sync_cycle_log"])


def approx_distinct_keys_audit(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys of the large sources, within about 1% relative error."""
    src = Sources(spark, root)
    parts = [sketches.distinct_estimates(src["equipment"], "equipment", ["link_record_id", "item_code"]),
             sketches.distinct_estimates(src["customer_link"], "customer_link", ["cust_record_id"]),
             sketches.distinct_estimates(src["billing_customer_feed"], "billing_customer_feed",
                                         ["customer_id"]),
             sketches.distinct_estimates(src["corp_client_service"], "corp_client_service",
                                         ["circuit_id"])]
    return reduce(DataFrame.unionByName, parts)


def approx_heavy_links(spark: SparkSession, root: str) -> DataFrame:
    """Links holding at least 1% of all equipment rows, with their share."""
    return sketches.heavy_keys(Sources(spark, root)["equipment"], "link_record_id", 0.01)


def validate_source_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each declared source column with its stored type and verdict."""
    return schema_report(spark, root)


# -- staging, audit and pipelines -------------------------------------------------------------

def load_by_position_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The survey extract landed in staging by column position, read back."""
    work = work or scratch_dir(spark, "load-by-position")
    staging = VersionedTable(spark, f"{work}/_staging/survey", FEED_SCHEMAS["survey"])
    positional = load_by_position(_extract(spark, root, "survey"), FEED_SCHEMAS["survey"])
    return staging.read(staging.publish(positional))


def row_count_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rows of every feed's extract (counted while staging) and of its staged snapshot."""
    work = work or scratch_dir(spark, "row-count-audit")
    src = Sources(spark, root)
    rows = []
    for feed in feeds.FEEDS:
        staged = stage(feeds.build_extract(feed, src),
                       VersionedTable(spark, f"{work}/_staging/{feed}", FEED_SCHEMAS[feed]))
        rows += [(feed, "extract", staged.extracted, staged.status),
                 (feed, "staging", staged.staged, staged.status)]
    return spark.createDataFrame(rows, "feed string, stage string, row_count bigint, status string")


def sync_customers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One customers sync into fresh targets; the link target starts as the inventory table."""
    work = work or scratch_dir(spark, "sync-customers")
    initial = {"customer_links": Sources(spark, root)["inv_customer_link"]}
    return run_customers(spark, root, work, initial=initial)


def sync_survey(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One survey sync into a fresh survey target."""
    return run_survey(spark, root, work or scratch_dir(spark, "sync-survey"))


def sync_corporate(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One corporate sync into fresh billing targets."""
    return run_corporate(spark, root, work or scratch_dir(spark, "sync-corporate"))


def sync_cycle(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One cycle (customers then survey) into fresh targets."""
    work = work or scratch_dir(spark, "sync-cycle")
    initial = {"customer_links": Sources(spark, root)["inv_customer_link"]}
    return run_cycle(spark, root, work, initial=initial)


def repaired_sync_cycles(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Three command-line runs of all syncs with the repairs on; one row per cycle and feed from the audit log."""
    work = work or scratch_dir(spark, "repaired-cycles")
    cli.run_repeatedly(cli.arguments([
        "all", "--sources", root, "--targets", work, "--seed-links-from-inventory", "--one-row-per-key",
        "--trim-keys", "--repeat", "3", "--pause", "0"]), spark)
    earlier = Window.partitionBy("feed").orderBy("logged_at")
    return audit_log(SyncLayout(spark, work)).select(
        F.row_number().over(earlier).alias("cycle"), "feed", "extracted", "updated", "inserted", "target_rows")
