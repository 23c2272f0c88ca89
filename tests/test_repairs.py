"""Queries whose output is not fully fixed: growth laws, deduplicated merges, user provisioning."""

from __future__ import annotations

from compare import data_dir
from pyspark.sql import functions as F

from tablesync.plans import jobs
from tablesync.plans.reports import provision_missing_users
from tablesync.sources.tables import Sources


def test_corporate_growth_law(spark):
    root = data_dir("sf0.01")
    runs = sorted(jobs.repeat_sync_growth(spark, root).collect(), key=lambda r: r.run)
    extracted = jobs.extract_corporate_customers(spark, root).count()
    assert [r.run for r in runs] == [1, 2, 3, 4, 5]
    assert runs[0].inserted == runs[0].target_rows == extracted and runs[0].updated == 0
    for before, after in zip(runs, runs[1:]):
        assert after.target_rows == before.target_rows + after.inserted
        if after.status == "rejected":
            assert after.inserted == after.updated == 0


def test_link_growth_comes_from_null_keys(spark):
    root = data_dir("sf0.01")
    runs = sorted(jobs.repeat_link_sync_growth(spark, root).collect(), key=lambda r: r.run)
    extract = jobs.extract_customer_links(spark, root)
    null_keys = extract.where(F.col("customer_id").isNull() | F.col("link_id").isNull()).count()
    prior = Sources(spark, root)["inv_customer_link"].count()
    for r in runs:
        assert r.target_rows == prior + r.inserted
        prior = r.target_rows
    assert runs[1].inserted == runs[2].inserted == null_keys


def test_deduplicated_survey_keeps_one_whole_feed_row_per_link(spark):
    root = data_dir("odd")
    out = jobs.merge_survey_deduped(spark, root)
    survey = jobs.extract_survey(spark, root)
    assert out.count() == out.select("link_record_id").distinct().count()
    assert out.count() == survey.select("link_record_id").distinct().count()
    assert out.select(*survey.columns).subtract(survey).count() == 0


def test_deduplicated_link_merge_never_rejects(spark):
    root = data_dir("odd")
    out = jobs.merge_customer_links_deduped(spark, root)
    inventory = Sources(spark, root)["inv_customer_link"]
    extract = jobs.extract_customer_links(spark, root)

    def keys(df):
        return (df.where(F.col("customer_id").isNotNull() & F.col("link_id").isNotNull())
                .select(F.rtrim("customer_id").alias("c"), F.rtrim("link_id").alias("l")).distinct())

    null_rows = extract.where(F.col("customer_id").isNull() | F.col("link_id").isNull()).count()
    unmatched = keys(extract).join(keys(inventory), ["c", "l"], "left_anti").count()
    assert out.count() == inventory.count() + unmatched + null_rows
    # A key fed by one distinct row is fully fixed in every target row holding it.
    distinct_rows = (extract.where(F.col("customer_id").isNotNull() & F.col("link_id").isNotNull())
                     .distinct())
    single = (distinct_rows.groupBy(F.rtrim("customer_id").alias("c"), F.rtrim("link_id").alias("l"))
              .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*extract.columns)).alias("row"))
              .where("n = 1"))
    held = out.join(single, (F.rtrim(out.customer_id) == single.c) & (F.rtrim(out.link_id) == single.l))
    same = F.struct(*[out[c] for c in extract.columns]).eqNullSafe(F.col("row"))
    assert held.where(~same).count() == 0


def test_provisioning_adds_each_missing_employee_once(spark):
    root = data_dir("odd")
    employees = jobs.extract_employees(spark, root)
    users = jobs.provision_missing_users(spark, root)
    assert users.count() == employees.select("employee_id").distinct().count()
    assert users.subtract(employees.select("employee_id", "full_name", "official_email")).count() == 0
    again = provision_missing_users(employees, spark.createDataFrame(users.collect(), users.schema))
    assert again.count() == users.count()
