"""Whole jobs over a few hand-made rows, with every expected row written out. All names and numbers are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablesync.plans import corporate, jobs, reports
from tablesync.schemas import INVENTORY_SCHEMAS, SOURCE_SCHEMAS
from tablesync.session import scratch_dir
from tablesync.sources.tables import Sources, table_path
from tablesync.sources.versions import VersionedTable


def at(day, hour=0, minute=0, month=7):
    return dt.datetime(2026, month, day, hour, minute, tzinfo=dt.timezone.utc)


ROWS = {
    "crm_customer": [(1, "C1", "Acme", "HQ"), (2, "C2", "Bolt", None), (3, "C2", None, None)],
    "customer_link": [
        (10, 1, "L10", "Fiber", " North", 16, Decimal("5.00"), Decimal("10.50")),
        (11, 1, "L11", "Data", "north", 2, None, None),
        (12, 9, "l11 ", "Radio", "South", 1, None, Decimal("7.00")),
        (13, None, None, "Spare", None, None, None, Decimal("1.00")),
    ],
    "link_service": [
        (10, 1, "Site 10", "Ana", "100"), (10, 1, "Site 10", "Ana", "100"), (11, 2, "B-end", "Cy", "112"),
        (11, 2, "B-end", "Cy", "113"), (12, None, "Nowhere", None, None),
    ],
    "equipment": [(10, "ONU-1", 2, 1), (10, "ONU-1", None, 1), (11, "ONU-1", -1, 2), (12, "SW-1", 4, 1), (99, "SW-1", 1, 1)],
    "employment": [
        (5, "Eva", "1", "EVA@x.example", 1, 1), (6, "Finn", None, None, 77, None), (7, "Gil", "3", None, None, 88),
        (8, "Hal", "4", None, 77, 88), (111, "System", None, None, 1, 1), (None, "Nobody", None, None, 1, 1)],
    "office_location": [(1, "Harbour"), (2, None)],
    "designation": [(1, "Engineer")],
    "billing_customer": [("B1", "Ann", "a", "1", None, True), ("B1 ", "Ann", "a", "1", None, True), ("b1", "Al", "b", "2", "m", None)],
    "billing_customer_feed": [
        (at(1), at(1, 0, 1), "B1", "Ann", "a", "1", None, True),
        (at(1, 1), at(1, 1, 1), "B1", "Ann", "a", "1", None, True),
        (at(1, 2), at(1, 2, 1), "B1", "Ann", "a2", "1", "m", True),
        (at(1, 2), at(1, 2, 1), "B1", "Ann", "a2", "1", "m", True),
    ],
    "corp_client": [
        (" K1", " Corp One ", "Ida", " 9", None, 1), ("K2", "Corp Two", None, None, None, 0), ("K3", "Corp Three", None, None, None, None)],
    "corp_client_service": [
        (" K1", " T1", "Main ", "Road 1"), ("K1", "T2", "Main", "Road 2"), ("K2", "T3", None, None), ("K3", None, None, None)],
    "inv_customer_link": [
        ("North", "L10 ", "C1", "Old name", None, None, None), ("Gone", "L77", "C7", "Left", None, None, None),
        ("Gone", "L77", None, "Never matched", None, None, None)],
    "inv_survey": [("Old", "ONU-1", 10, "L10", None, None, 9, 1, None), ("Gone", "SW-9", 50, "L50", None, None, 1, 1, None)],
    "sync_cycle_log": [
        (1, version, at(1, 0, 5 * version), at(1, 0, 5 * version), None, outcome, 100)
        for version, outcome in enumerate(["ok", None, "ok", "rejected", "ok", "ok", "ok"], 1)]
        + [(2, 1, at(1), at(1), None, "ok", 1), (2, 2, at(1, 0, 20), at(1, 0, 20), None, "failed", 1)],
    "target_read": [(1, 1, "report", at(1), None), (1, 3, "report", at(1), at(2))],
    "source_change": [
        (1, "corp_client", at(3), at(3), " K1", " First ", None, "1", None, 1),
        (2, "corp_client", at(4), at(4), "K1", "Second", " Ida", None, None, 1),
        (3, "corp_client", at(4), at(4), "K2", "Two", None, None, None, 1),
        (4, "corp_client", at(4), at(4), "K2 ", "Two, closed", None, None, None, 0),
        (5, "corp_client", at(9, month=9), at(9, month=9), "K1", "Closed", None, None, None, 2),
        (6, "corp_client", at(9, month=9), at(9, month=9), "K3", "Three", None, None, None, 1),
        (7, "billing_customer", at(9), at(9), "B1", None, None, None, None, None),
    ],
}

EXPECTED = {
    "extract_employees": [
        (5, "Eva", "1", "EVA@x.example", "Harbour", "Engineer"), (6, "Finn", None, None, None, None), (7, "Gil", "3", None, None, None),
        (8, "Hal", "4", None, None, None)],
    "merge_employees": [
        (5, "Eva", "1", "EVA@x.example", "Harbour", "Engineer"), (6, "Finn", None, None, None, None), (7, "Gil", "3", None, None, None),
        (8, "Hal", "4", None, None, None)],
    "employee_lookup_misses": [(6, 77, None, "location"), (7, None, 88, "designation"), (8, 77, 88, "both")],
    "case_in_list": [(10, "customer"), (11, "site"), (12, "site"), (13, "site")],
    "extract_billing_customers": ROWS["billing_customer"],
    "extract_corporate_customers": [(" K1", " Corp One ", "Ida", " 9", None, 1)],
    "project_rename": [(" K1", " Corp One ", "Ida", " 9", None, 1), ("K2", "Corp Two", None, None, None, 0),
                       ("K3", "Corp Three", None, None, None, None)],
    "extract_corporate_circuits": [(" K1", " T1", "Main ", "Road 1")],
    "dropped_corporate_circuits": [("T2", "K1", "no_client"), ("T3", "K2", "inactive"), (None, "K3", "inactive")],
    "survey_key_fanout": [(10, 4, 2, 2), (11, 2, 1, 2)],
    "duplicate_sites": [(10, 1, 2, True), (11, 2, 2, False)],
    "billing_master_drift": [("B1", at(1, 2), 2)],
    "billing_customer_history": [("B1", at(1), at(1, 2), "Ann", "a", "1", None, True), ("B1", at(1, 2), None, "Ann", "a2", "1", "m", True)],
    "collated_key_collisions": [("billing_customer", "b1", 3, 3, False), ("customer_link", "l11", 2, 2, False)],
    "stale_target_links": ROWS["inv_customer_link"][1:],
    "quarantine_null_keys": [("South", "l11 ", None, None, "Radio (l11 )", None, None, "customer_id"),
                             (None, None, None, None, None, None, None, "both")],
    "installed_equipment_by_zone": [("north", "ONU-1", 2, 1), ("south", "SW-1", 1, 4)],
    "customer_portfolio": [(1, "C1", "Acme", 2, Decimal("10.50"), 1), (2, "C2", "Bolt", 0, Decimal(0), 0), (3, "C2", None, 0, Decimal(0), 0)],
    "target_version_retention": [(1, 2, False, 100), (1, 3, True, 100)],
    "sync_outages": [(1, at(1, 0, 15), at(1, 0, 25), 1, 1), (1, at(1, 0, 5), at(1, 0, 15), 1, 1), (2, at(1), None, 7, 1)],
    "corporate_incremental_sync": [("K1", "Second", "Ida", None, None, 1, dt.date(2026, 7, 1)),
                                   ("K3", "Three", None, None, None, 1, dt.date(2026, 9, 1))],
    "survey_widened_key_merge": [
        ("Fiber", "ONU-1", 10, "L10", Decimal("5.00"), Decimal("10.50"), 2, 1, "Site 10"),
        ("Fiber", "ONU-1", 10, "L10", Decimal("5.00"), Decimal("10.50"), 2, 1, "Site 10"),
        ("Fiber", "ONU-1", 10, "L10", Decimal("5.00"), Decimal("10.50"), None, 1, "Site 10"),
        ("Fiber", "ONU-1", 10, "L10", Decimal("5.00"), Decimal("10.50"), None, 1, "Site 10"),
        ("Data", "ONU-1", 11, "L11", None, None, -1, 2, "B-end"), ("Data", "ONU-1", 11, "L11", None, None, -1, 2, "B-end"),
        ("Radio", "SW-1", 12, "l11 ", None, Decimal("7.00"), 4, 1, "Nowhere"), ROWS["inv_survey"][1]],
}


@pytest.fixture(scope="module")
def root(spark):
    folder = scratch_dir(spark, "small-sources")
    for name, schema in {**SOURCE_SCHEMAS, **INVENTORY_SCHEMAS}.items():
        spark.createDataFrame(ROWS[name], schema).write.parquet(table_path(folder, name))
    return folder


def _plain(rows):
    def value(v):
        return v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return sorted((tuple(map(value, r)) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_gives_exactly_the_expected_rows(spark, root, name):
    assert _plain(getattr(jobs, name)(spark, root).collect()) == _plain(EXPECTED[name])


def test_every_feed_is_counted_once_extracted_and_once_staged(spark, root):
    rows = {(r["feed"], r["stage"]): (r["row_count"], r["status"]) for r in jobs.row_count_audit(spark, root).collect()}
    counts = {"customer_links": 6, "employees": 4, "billing_customers": 3, "survey": 7, "corporate_customers": 1, "corporate_circuits": 1}
    assert rows == {(feed, stage): (n, "ok") for feed, n in counts.items() for stage in ("extract", "staging")}


def test_a_staff_record_keeps_its_row_when_a_lookup_misses(spark, root):
    rows = {r["employee_id"]: (r["location_name"], r["designation_name"]) for r in jobs.join_left_lookup(spark, root).collect()}
    assert rows == {5: ("Harbour", "Engineer"), 6: (None, None), 7: (None, None), 8: (None, None),
                    111: ("Harbour", "Engineer"), None: ("Harbour", "Engineer")}


def test_a_rejected_merge_changes_no_row_of_the_target(spark, root):
    # Link 10 has the same site twice, so its target row meets two feed rows.
    assert _plain(jobs.upsert_multi_match_guard(spark, root).collect()) == [("C1", "L10 ", 2)]
    assert jobs.target_version_diff(spark, root).collect() == []


def test_a_version_diff_counts_equal_rows(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "id int, name string")
    new = spark.createDataFrame([(1, None), (2, "b"), (4, None), (4, None)], "id int, name string")
    assert _plain(reports.version_diff(old, new).collect()) == [(1, None, -1), (3, "c", -1), (4, None, 2)]


def test_a_billing_merge_of_twin_ids_is_rejected_on_the_second_run(spark, root):
    # "B1" and "B1 " are one key: both are inserted into the empty target, and meet two rows each afterwards.
    assert _plain(jobs.merge_billing_customers(spark, root).collect()) == _plain(ROWS["billing_customer"])


def test_an_incremental_sync_reads_on_from_where_the_last_one_published(spark, root, work):
    changes = Sources(spark, root)["source_change"]
    target = VersionedTable(spark, f"{work}/clients", corporate.TARGET_SCHEMA)
    july, august, october = dt.date(2026, 7, 1), dt.date(2026, 8, 1), dt.date(2026, 10, 1)
    for _ in range(2):
        corporate.sync_changed_clients(target, changes, july, august)
        assert [v.number for v in target.versions()] == [1] and corporate.read_until(target) == august
    corporate.sync_changed_clients(target, changes, july, october)
    assert corporate.read_until(target) == october and target.read().count() == 2
