"""Physical plans: no Python in the data path, no pair-emitting joins, pruning reaches the scan."""

from __future__ import annotations

import re

import pytest
from compare import data_dir

from tablesync.operators.upsert import marked_merge
from tablesync.plans import jobs
from tablesync.plans.feeds import merge_spec
from tablesync.schemas import FEED_SCHEMAS
from tablesync.sources.tables import read_table

READ_ONLY_JOBS = [
    "extract_customer_links", "extract_employees", "extract_survey", "extract_corporate_circuits",
    "join_inner", "join_left_conditional", "billing_latest_snapshot", "billing_feed_late_rows",
    "billing_master_drift", "upsert_billing", "upsert_collated_key", "orphan_links",
    "links_missing_site", "survey_key_fanout", "collated_key_collisions", "duplicate_sites",
    "billing_customer_history", "installed_equipment_by_zone", "target_version_retention", "sync_outages",
    "stale_target_links", "approx_heavy_links", "approx_distinct_keys_audit", "upsert_multi_match_guard",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_pair_joins(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in text], text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(jobs.filter_active(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,1)]" in text
    text = plan(jobs.case_in_list(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<link_record_id:bigint,service_id:int>" in text


def test_a_hot_link_is_split_in_a_session_built_elsewhere(spark, work):
    for name in ("equipment", "customer_link", "link_service"):
        read_table(spark, data_dir("sf0.01"), name).repartition(8).write.parquet(f"{work}/{name}.parquet")
    other = spark.newSession()
    adaptive = "spark.sql.adaptive"
    for key, value in {f"{adaptive}.forceOptimizeSkewedJoin": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                       f"{adaptive}.advisoryPartitionSizeInBytes": "2KB",
                       f"{adaptive}.skewJoin.skewedPartitionThresholdInBytes": "2KB",
                       f"{adaptive}.skewJoin.skewedPartitionFactor": "1.1"}.items():
        other.conf.set(key, value)
    survey = jobs.extract_survey(other, work)
    survey.collect()
    assert survey._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("skew=true") == 2


def test_hot_keys_are_split_from_64_mb_on_unless_the_session_says_otherwise(spark):
    hot_from = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    plain, tuned = spark.newSession(), spark.newSession()
    tuned.conf.set(hot_from, "1MB")
    for session in (plain, tuned):
        jobs.extract_survey(session, data_dir("sf0.001"))
    assert (plain.conf.get(hot_from), tuned.conf.get(hot_from)) == ("64MB", "1MB")


def test_outages_sort_no_more_than_a_day_of_cycles_at_once(spark):
    plan = jobs.sync_outages(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [spec for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan) if "cycle_ts" in spec or "last_success" in spec]
    assert windows and all("day#" in spec for spec in windows)


def test_a_merge_reads_either_table_twice(spark, work):
    schema = FEED_SCHEMAS["billing_customers"]
    master = read_table(spark, data_dir("sf0.001"), "billing_customer")
    for side in ("target", "source"):
        master.write.parquet(f"{work}/{side}")
    target, source = (spark.read.schema(schema).parquet(f"{work}/{side}") for side in ("target", "source"))
    text = plan(marked_merge(target, source, merge_spec("billing_customers")))
    reads = re.findall(r"FileScan parquet \[([^]]*)\].*?/(target|source)\]", text)
    assert sorted(side for _, side in reads) == ["source", "source", "target", "target"], text
    # One of the target's reads is for its keys alone.
    assert sorted(columns.count(",") for columns, side in reads if side == "target") == [0, len(schema) - 1]


def test_a_merge_joins_rows_of_a_busy_key_without_sorting(spark):
    large = spark.newSession()
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    survey = large.createDataFrame([], FEED_SCHEMAS["survey"])
    text = plan(marked_merge(survey, survey, merge_spec("survey")))
    assert text.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in text, text


def test_a_merge_of_one_row_per_key_shuffles_the_source_once(spark, work):
    large = spark.newSession()
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    master = read_table(spark, data_dir("sf0.001"), "billing_customer")
    for side in ("target", "source"):
        master.write.parquet(f"{work}/{side}")
    target, source = (large.read.schema(master.schema).parquet(f"{work}/{side}") for side in ("target", "source"))
    merged = marked_merge(target, source, merge_spec("billing_customers", dedupe=True))
    merged.collect()
    text = plan(merged).split("Initial Plan")[0]
    # Whole target rows, the target's keys and the source; both joins share the last.
    assert (len(re.findall(r"[-:] Exchange hash", text)), text.count("ReusedExchange")) == (3, 1), text
