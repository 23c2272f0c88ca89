"""Staging: land each extract as a complete snapshot before it is merged.

Staging pins one snapshot: the guard and the merge both read the written
files, so they see the same rows even if the sources change meanwhile, and a
merge never depends on re-running the extract's joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.audit import observed
from tablesync.sources.versions import Version, VersionedTable


def load_by_position(df: DataFrame, staging_schema: T.StructType) -> DataFrame:
    """Column *i* of ``df`` becomes staging column *i*, cast to its type.

    Names are ignored, as a bulk load without column mappings ignores them.
    Under ANSI mode a value that does not convert fails the load instead of
    turning into NULL.
    """
    if len(df.columns) != len(staging_schema.fields):
        raise ValueError(f"extract has {len(df.columns)} columns, staging "
                         f"{len(staging_schema.fields)}")
    renamed = df.toDF(*[f"__pos{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"__pos{i}").cast(f.dataType).alias(f.name)
                            for i, f in enumerate(staging_schema.fields)])


class StagingFailed(RuntimeError):
    """The staging snapshot could not be written; the previous one stays current."""


@dataclass
class StagedSnapshot:
    """A written snapshot: its rows (read back from staging) and the counts of the write."""

    table: DataFrame
    version: Version
    extracted: int
    staged: int
    error: str | None = None

    @property
    def status(self) -> str:
        return "ok" if self.extracted == self.staged else "mismatch"


def stage(extract: DataFrame, staging: VersionedTable, by_position: bool = True,
          tag: str | None = None) -> StagedSnapshot:
    """Replace the staging snapshot with ``extract``; an empty extract stages an empty snapshot.

    The extract's rows are counted as they are written (no second pass over the
    sources); the staged count comes from the written files' metadata.
    """
    data = load_by_position(extract, staging.schema) if by_position and staging.schema else extract
    counted, obs = observed(data, "staged_rows")
    try:
        version = staging.publish(counted, tag=tag)
    except Exception as exc:
        raise StagingFailed(f"staging write to {staging.root} failed: {exc}") from exc
    table = staging.read(version)
    extracted = int(obs.get["rows"])
    return StagedSnapshot(table, version, extracted, table.count())


def reuse_staged(staging: VersionedTable, tag: str) -> StagedSnapshot | None:
    """The snapshot an earlier attempt of the same run (same ``tag``) staged, if any."""
    done = staging.tagged(tag)
    if done is None:
        return None
    table = staging.read(done)
    rows = table.count()
    return StagedSnapshot(table, done, rows, rows)


def stage_optional(read: Callable[[], DataFrame], staging: VersionedTable,
                   by_position: bool = True, tag: str | None = None) -> StagedSnapshot:
    """Stage a source that may be unreachable, falling back to the last snapshot.

    Only a failed read falls back. Rows are read while they are staged, so on an error
    the source is read once more by itself: if that works, staging is at fault, or a value
    that doesn't fit, and the error propagates. An empty but readable source is not a failure.
    The read error is kept on the result for the audit. Without an earlier snapshot there
    is nothing to fall back to and the error propagates too.
    """
    try:
        return stage(read(), staging, by_position, tag)
    except Exception:
        error = _read_error(read)
        previous = staging.latest()
        if error is None or previous is None:
            raise
        table = staging.read(previous)
        rows = table.count()
        return StagedSnapshot(table, previous, rows, rows, error=f"{type(error).__name__}: {error}")


def _read_error(read: Callable[[], DataFrame]) -> Exception | None:
    """What goes wrong when all rows are read and put nowhere."""
    try:
        read().write.format("noop").mode("overwrite").save()
    except Exception as exc:
        return exc
    return None
