"""Running merges against versioned targets.

The next version is written before it is known whether the merge is valid, because
its conflicts are counted in the same pass. An accepted run then makes it visible; a
rejected run removes it, so the target stays as it was. Every run reads the target
from its published files, which also cuts the lineage between runs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession

from tablesync.operators.upsert import (
    MergeSpec,
    MergeStats,
    action_counts,
    conflicting_target_rows,
    dedupe_source,
    empty_target,
    marked_merge,
)
from tablesync.sources.versions import Version, VersionedTable


@dataclass
class RunResult:
    run: int
    stats: MergeStats
    status: str
    target_rows: int
    version: Version | None
    rejected_keys: Version | None = None


def report_rejected_keys(target: VersionedTable, base: DataFrame, source: DataFrame,
                         spec: MergeSpec) -> Version:
    """Publish the target rows that met several source rows, beside the target, and return it.

    The report is a table (stored keys and match counts), never collected, so
    even a merge where every key conflicts reports them all.
    """
    keys = [t for t, _ in spec.keys]
    report = VersionedTable(target.spark, f"{target.root}_rejected")
    return report.publish(conflicting_target_rows(base, source, spec, show=keys))


def publish_merge(target: VersionedTable, base: DataFrame, source: DataFrame, spec: MergeSpec,
                  tag: str | None = None) -> tuple[MergeStats, Version | None]:
    """Write ``base`` merged with ``source`` and publish it, unless a target row met several source rows."""
    counts = Observation(f"merge_{spec.name}")
    merged = marked_merge(base, source, spec).observe(counts, *action_counts()).select(*spec.columns)
    written = target.write(merged, tag=tag)
    stats = MergeStats(**counts.get)
    if stats.rejected:
        target.discard(written)
        return stats, None
    return stats, target.complete(written)


def merge_into(target: VersionedTable, source: DataFrame, spec: MergeSpec,
               initial: DataFrame | None = None) -> RunResult:
    """One merge of ``source`` into the target's current version, published if accepted.

    ``initial`` is the target's state before its first published version
    (default: empty).
    """
    spark = source.sparkSession
    base = target.read()
    if base is None:
        base = initial if initial is not None else empty_target(spark, spec)
    stats, version = publish_merge(target, base, source, spec)
    if version is None:
        rejected = report_rejected_keys(target, base, source, spec)
        return RunResult(0, stats, "rejected", stats.target_rows, None, rejected)
    return RunResult(0, stats, "ok", stats.result_rows, version)


def pin_deduplicated(target: VersionedTable, source: DataFrame,
                     spec: MergeSpec) -> tuple[DataFrame, MergeSpec]:
    """Write the one-row-per-key source once, beside the target, for repeated use.

    Every run then reads the same reduced snapshot instead of sorting the source again each time.
    """
    if not spec.dedupe:
        return source, spec
    pinned = VersionedTable(target.spark, f"{target.root}_deduplicated_source")
    version = pinned.publish(dedupe_source(source, spec))
    return pinned.read(version), replace(spec, dedupe=False)


def repeated_merges(target: VersionedTable, source: DataFrame, spec: MergeSpec, runs: int,
                    initial: DataFrame | None = None) -> list[RunResult]:
    """Merge the same staged ``source`` ``runs`` times, each into the previous result."""
    source, spec = pin_deduplicated(target, source, spec) if runs > 1 else (source, spec)
    results = []
    for run in range(1, runs + 1):
        r = merge_into(target, source, spec, initial)
        r.run = run
        results.append(r)
    return results


def current_target(spark: SparkSession, target: VersionedTable, spec: MergeSpec,
                   initial: DataFrame | None = None) -> DataFrame:
    """The target's newest version, else its initial state."""
    current = target.read()
    if current is not None:
        return current
    return initial if initial is not None else empty_target(spark, spec)
