"""Versioned tables and staging: atomic versions, failed writes, positional loads, fallback."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesync.schemas import schema_of
from tablesync.sources import versions
from tablesync.sources.staging import StagingFailed, load_by_position, stage, stage_optional
from tablesync.sources.versions import VersionedTable

S = schema_of("id bigint, name string")


def test_versions_are_kept_and_the_newest_complete_one_is_read(spark, work):
    table = VersionedTable(spark, f"{work}/t", S)
    v1 = table.publish(spark.createDataFrame([(1, "a")], S))
    v2 = table.publish(spark.createDataFrame([(2, "b")], S))
    assert (v1.number, v2.number) == (1, 2)
    assert [tuple(r) for r in table.read().collect()] == [(2, "b")]
    assert [tuple(r) for r in table.read(1).collect()] == [(1, "a")]


def test_a_half_written_version_is_never_read(spark, work):
    table = VersionedTable(spark, f"{work}/t", S)
    table.publish(spark.createDataFrame([(1, "a")], S))
    # Files of a version whose job never committed: no _SUCCESS marker.
    spark.createDataFrame([(9, "partial")], S).write.parquet(f"{work}/t/v000000000002-{'0' * 12}/part")
    assert table.latest().number == 1
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    assert table.publish(spark.createDataFrame([(3, "c")], S)).number == 3


def test_staging_counts_rows_and_an_empty_extract_empties_staging(spark, work):
    staging = VersionedTable(spark, f"{work}/stage", S)
    first = stage(spark.createDataFrame([(1, "a"), (1, "a")], S), staging)
    assert (first.extracted, first.staged, first.status) == (2, 2, "ok")
    empty = stage(spark.createDataFrame([], S), staging)
    assert empty.staged == 0 and staging.read().count() == 0


def test_a_failed_staging_write_leaves_the_old_snapshot(spark, work):
    staging = VersionedTable(spark, f"{work}/stage", S)
    stage(spark.createDataFrame([(1, "a")], S), staging)
    bad = spark.createDataFrame([("not a number", "b")], "id string, name string")
    with pytest.raises(StagingFailed):
        stage(bad, staging)
    assert [tuple(r) for r in staging.read().collect()] == [(1, "a")]


def test_load_by_position_ignores_names_and_casts(spark):
    df = spark.createDataFrame([("7", "x")], "b string, a string")
    out = load_by_position(df, S)
    assert out.schema == S and [tuple(r) for r in out.collect()] == [(7, "x")]


def test_optional_source_falls_back_and_records_the_error(spark, work):
    staging = VersionedTable(spark, f"{work}/stage", S)
    stage_optional(lambda: spark.createDataFrame([(1, "a")], S), staging)
    second = stage_optional(lambda: spark.read.schema(S).parquet(f"{work}/missing"), staging)
    assert second.error and [tuple(r) for r in second.table.collect()] == [(1, "a")]
    empty = stage_optional(lambda: spark.createDataFrame([], S), staging)
    assert empty.error is None and empty.staged == 0


def test_an_optional_source_that_can_be_read_does_not_fall_back(spark, work):
    staging = VersionedTable(spark, f"{work}/stage", S)
    stage_optional(lambda: spark.createDataFrame([(1, "a")], S), staging)
    # The rows can be read, but one value doesn't fit the staging column.
    with pytest.raises(StagingFailed):
        stage_optional(lambda: spark.createDataFrame([("x", "b")], "id string, name string"), staging)
    # The rows can be read, but staging can't be written: a file is in the way of its folder.
    spark.createDataFrame([("in the way",)], "value string").coalesce(1).write.text(f"{work}/blocked")
    part = next(r.path for r in spark.read.format("binaryFile").load(f"{work}/blocked").select("path").collect())
    blocked = VersionedTable(spark, part, S)
    blocked.latest = staging.latest
    with pytest.raises(Exception, match="(?i)not a directory|parent path|mkdirs|exist"):
        stage_optional(lambda: spark.createDataFrame([(2, "b")], S), blocked)


def test_a_version_is_unseen_until_it_is_completed(spark, work):
    table = VersionedTable(spark, f"{work}/t", S)
    table.publish(spark.createDataFrame([(1, "a")], S))
    rejected = table.write(spark.createDataFrame([(2, "b")], S))
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.discard(rejected)
    assert [v.number for v in table.versions()] == [1]
    accepted = table.write(spark.createDataFrame([(3, "c")], S))
    table.complete(accepted)
    assert [tuple(r) for r in table.read().collect()] == [(3, "c")]


def test_pruning_keeps_the_newest_versions_and_those_being_read(spark, work, monkeypatch):
    table = VersionedTable(spark, f"{work}/t", S)

    def publish(n):
        return table.publish(spark.createDataFrame([(n, None)], S))

    foreign = publish(1)
    publish(2)
    table.write(spark.createDataFrame([(3, None)], S))  # never completed, as after a failed run
    with table.reading(2) as held:
        assert table.prune(3) == []  # only two are complete
        for n in (4, 5, 6):
            publish(n)
        table.write(spark.createDataFrame([(7, None)], S))
        monkeypatch.setattr(versions, "_written_here", versions._written_here - {foreign.path})
        assert [v.number for v in table.prune(3)] == [3]
        assert [v.number for v in table.versions()] == [1, 2, 4, 5, 6, 7]
        assert [tuple(r) for r in held.collect()] == [(2, None)]
    assert [v.number for v in table.prune(3)] == [2]
    assert table.latest().number == 6
    with pytest.raises(LookupError), table.reading(2):
        pass


def test_optional_source_without_earlier_snapshot_raises(spark, work):
    staging = VersionedTable(spark, f"{work}/stage", S)
    with pytest.raises(Exception):
        stage_optional(lambda: spark.read.schema(S).parquet(f"{work}/missing"), staging)


def test_a_file_holds_no_more_rows_than_a_task_can_sort(spark, work):
    table = VersionedTable(spark, f"{work}/busy")
    table.publish(spark.range(0, 250_000, numPartitions=1).selectExpr("7 AS link_record_id"))
    files = table.read().groupBy(F.input_file_name()).count().collect()
    assert sum(n for _, n in files) == 250_000 and max(n for _, n in files) <= 100_000


def test_versions_are_packed_tightly_unless_the_session_names_a_codec(spark, work):
    plain, tuned = spark.newSession(), spark.newSession()
    plain.conf.unset(versions.CODEC)
    tuned.conf.set(versions.CODEC, "gzip")
    for session, codec in ((plain, "zstd"), (tuned, "gz")):
        table = VersionedTable(session, f"{work}/{codec}")
        table.publish(session.range(10))
        assert all(f".{codec}.parquet" in name for name in table.read().inputFiles())


def test_versions_are_written_by_small_tasks_whatever_the_session_shuffles_by(spark, work):
    few = spark.newSession()
    few.conf.set("spark.sql.shuffle.partitions", "1")
    few.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    few.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    counted = VersionedTable(few, f"{work}/counted").publish(few.range(10_000).groupBy(F.col("id") % 1000).count().toDF("key", "rows"))
    assert len(few.read.parquet(counted.path).inputFiles()) > 1
    # Each file counts as 4 MB when Spark deals them to tasks.
    many = few.range(0, 640, numPartitions=64)
    copied = VersionedTable(few, f"{work}/copied")
    copied.publish(copied.read(copied.publish(many)))
    assert len(copied.read().inputFiles()) >= 8
    assert few.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
    assert few.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1KB"
