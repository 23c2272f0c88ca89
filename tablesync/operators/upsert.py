"""Set-based upsert with SQL ``MERGE`` semantics, as DataFrame joins.

Rules (a target row is T, a staged source row is S):

1. A matched T row takes every assigned value from its S row, NULLs included.
2. Unassigned T columns keep their value on update and are NULL on insert.
3. T rows no S row matches stay; nothing is ever deleted.
4. A NULL in any key part never matches, so such an S row is always inserted.
5. A T row matching two or more S rows rejects the whole merge.
6. S rows with the same new key are all inserted.
7. One S row may update several T rows.
8. Matching uses the staged values; cleansing applies to written values only.
9. Update and insert assignments may differ.
10. An identical row still counts as updated.

Plan. Key columns are reduced to their comparison form (``functions.keys``).
Either table is read twice, once whole and once for its keys. There is no full outer
join over whole rows, because that join can't split a hot key:

* ``S`` is aggregated to one row per key with its number of rows (partial
  aggregation collapses hot keys map side), and ``T`` is left-joined to it. So a hot
  ``T`` key sits on the split-able streamed side, and no pairs are emitted even where
  several source rows meet a target row.
* ``S`` is anti-joined to the distinct keys of ``T``; what is left is inserted.
* Rows with a NULL key part can't match, and are spread over all tasks of both joins.
* Both joins hash the side that has one row per key. The other side, which may hold
  millions of rows of one key, is streamed and never sorted.
* With ``dedupe``, ``S`` is reduced to one row per key within the merge. Both joins then
  read the same shuffled rows, so the source is shuffled once.

Every row of the result says what the merge did to it, so conflicts are counted while
the next version is written (``plans.merges``). ``merge_stats`` counts them beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.keys import KeyCompare, compare_form

ColumnFn = Callable[[Column], Column]


class MergeRejected(RuntimeError):
    """A target row matches several source rows; the target stays unchanged."""

    def __init__(self, stats: MergeStats):
        super().__init__(f"merge rejected: {stats.conflicts} target rows match several source rows")
        self.stats = stats


@dataclass(frozen=True)
class MergeSpec:
    """How one feed is merged into its target.

    ``keys`` pairs target with source key columns. ``update`` and ``insert`` map
    target columns to expressions over source columns; columns missing from
    ``update`` keep their target value, those missing from ``insert`` are NULL.
    ``source_key`` rewrites source key values before comparison (for example,
    trimming padded ids); ``dedupe`` keeps one source row per compared key.
    """

    target_schema: T.StructType
    keys: Sequence[tuple[str, str]]
    update: Mapping[str, Column]
    insert: Mapping[str, Column]
    compare: KeyCompare = KeyCompare.RTRIM
    source_key: ColumnFn | None = None
    dedupe: bool = False
    name: str = field(default="merge")

    @property
    def columns(self) -> list[str]:
        return self.target_schema.names


def same_name_assignments(schema: T.StructType, exclude: Sequence[str] = ()) -> dict[str, Column]:
    """``target.c = source.c`` for every column of ``schema`` not excluded."""
    return {f.name: F.col(f.name) for f in schema.fields if f.name not in exclude}


@dataclass(frozen=True)
class MergeStats:
    """Action counts of one merge."""

    updated: int
    inserted: int
    kept: int
    conflicts: int
    target_rows: int

    @property
    def rejected(self) -> bool:
        return self.conflicts > 0

    @property
    def result_rows(self) -> int:
        return self.target_rows if self.rejected else self.target_rows + self.inserted


_KEY = "__k"
_SPREAD = "__spread"
ACTION = "__action"
KEPT, UPDATED, INSERTED, CONFLICT = "kept", "updated", "inserted", "conflict"


def _key_names(spec: MergeSpec) -> list[str]:
    return [f"{_KEY}{i}" for i in range(len(spec.keys))]


def _any_null(names: Sequence[str]) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n).isNull()
    return cond


def prepare_target(target: DataFrame, spec: MergeSpec) -> DataFrame:
    """Target rows in target order plus their comparison keys."""
    types = {f.name: f.dataType for f in target.schema.fields}
    keys = [compare_form(F.col(t), types[t], spec.compare).alias(k)
            for (t, _), k in zip(spec.keys, _key_names(spec))]
    return target.select(*[F.col(c) for c in spec.columns], *keys)


def prepare_source(source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Source rows as stored plus their comparison keys (one row per key with ``dedupe``).

    Assignments are evaluated later, on these same columns.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    keys = []
    for (_, s), k in zip(spec.keys, _key_names(spec)):
        c = F.col(s)
        if spec.source_key is not None:
            c = spec.source_key(c)
        keys.append(compare_form(c, types[s], spec.compare).alias(k))
    prepared = source.select(*keys, *[F.col(c) for c in source.columns])
    if spec.dedupe:
        prepared = _one_row_per_key(prepared, _key_names(spec))
    return prepared


def _assigned(spec: MergeSpec, assignments: Mapping[str, Column], prefix: str = "") -> list[Column]:
    """``assignments`` evaluated over source columns, cast to the target types, in target order."""
    types = {f.name: f.dataType for f in spec.target_schema.fields}
    return [(assignments[c].cast(types[c]) if c in assignments else F.lit(None).cast(types[c]))
            .alias(f"{prefix}{c}") for c in spec.columns
            if prefix == "" or c in assignments]


def _chosen_rows(prepared: DataFrame, key_names: list[str]) -> DataFrame:
    """One whole source row per non-NULL key.

    ``max`` over a struct picks the same row on every run and aggregates
    partially before the shuffle, so a hot key costs one row per task.
    """
    values = [c for c in prepared.columns if c not in key_names]
    return (prepared.where(~_any_null(key_names))
            .groupBy(*key_names)
            .agg(F.max(F.struct(*values)).alias("__row"))
            .select(*key_names, *[F.col(f"__row.{c}").alias(c) for c in values]))


def _one_row_per_key(prepared: DataFrame, key_names: list[str]) -> DataFrame:
    """Keep one whole source row per non-NULL key; NULL-key rows all stay."""
    return _chosen_rows(prepared, key_names).unionByName(prepared.where(_any_null(key_names)))


def dedupe_source(source: DataFrame, spec: MergeSpec) -> DataFrame:
    """The source reduced to one row per compared key (NULL-key rows all kept), as stored."""
    prepared = prepare_source(source, replace(spec, dedupe=False))
    return _one_row_per_key(prepared, _key_names(spec)).select(*source.columns)


def key_counts(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Rows per comparison key on each side, full-outer joined on the key.

    NULL-key groups never meet, so they appear with the other side NULL.
    """
    names = _key_names(spec)
    t = prepare_target(target, spec).groupBy(*names).agg(F.count(F.lit(1)).alias("t_rows"))
    s = prepare_source(source, spec).groupBy(*names).agg(F.count(F.lit(1)).alias("s_rows"))
    return t.join(s, names, "full_outer")


def merge_stats(target: DataFrame, source: DataFrame, spec: MergeSpec) -> MergeStats:
    """Update/insert/keep/conflict counts of merging ``source`` into ``target``; one small job."""
    t, s = F.col("t_rows"), F.col("s_rows")
    zero = F.lit(0).cast("bigint")
    row = key_counts(target, source, spec).agg(
        F.coalesce(F.sum(F.when(t.isNotNull() & s.isNotNull(), t)), zero).alias("updated"),
        F.coalesce(F.sum(F.when(t.isNull(), s)), zero).alias("inserted"),
        F.coalesce(F.sum(F.when(s.isNull(), t)), zero).alias("kept"),
        F.coalesce(F.sum(F.when(t.isNotNull() & (s >= 2), t)), zero).alias("conflicts"),
        F.coalesce(F.sum(t), zero).alias("target_rows"),
    ).first()
    return MergeStats(**row.asDict())


def conflicting_target_rows(target: DataFrame, source: DataFrame, spec: MergeSpec,
                            show: Sequence[str] | None = None) -> DataFrame:
    """One row per target row that matches two or more source rows, with ``matches``.

    ``show`` picks the stored target columns to report (default: the key columns).
    """
    names = _key_names(spec)
    cols = list(show) if show is not None else [t for t, _ in spec.keys]
    s = prepare_source(source, spec)
    multi = (s.where(~_any_null(names)).groupBy(*names)
             .agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") >= 2))
    t = prepare_target(target, spec).where(~_any_null(names))
    return t.join(multi, names, "inner").select(*cols, "matches")


def _spread(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with a further join key that deals rows with a NULL key part to different tasks."""
    return df.withColumn(_SPREAD, F.when(_any_null(names), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("bigint")))


def marked_merge(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """The merged target with column ``ACTION``: what the merge did to each row.

    A target row that meets several source rows is marked ``CONFLICT``. If there is
    one, the merge must be rejected and the rows are of no use.
    """
    names = _key_names(spec)
    t, s = prepare_target(target, spec), prepare_source(source, replace(spec, dedupe=False))
    # Not a constant, which the optimizer would take out of the join keys.
    none = (F.count(F.lit(1)) * 0).alias(_SPREAD)
    updates = F.struct(*_assigned(spec, spec.update, "__u_"))
    if spec.dedupe:
        candidates = _chosen_rows(s, names)
        by_key = candidates.select(*names, F.lit(1).alias("__matches"), updates.alias("__row"))
        refreshed = t.join(by_key.hint("shuffle_hash"), names, "left")
    else:
        candidates = _spread(s, names)
        by_key = (s.where(~_any_null(names)).groupBy(*names)
                  .agg(F.count(F.lit(1)).alias("__matches"), none, F.max(updates).alias("__row")))
        refreshed = _spread(t, names).join(by_key.hint("shuffle_hash"), [*names, _SPREAD], "left")
    matches = F.col("__matches")
    refreshed = refreshed.select(*[
        (F.when(matches.isNotNull(), F.col(f"__row.__u_{c}")).otherwise(F.col(c)) if c in spec.update
         else F.col(c)).alias(c)
        for c in spec.columns],
        F.when(matches.isNull(), KEPT).when(matches == 1, UPDATED).otherwise(CONFLICT).alias(ACTION))

    target_keys = t.where(~_any_null(names)).groupBy(*names).agg(none)
    if spec.dedupe:
        new = candidates.join(target_keys.drop(_SPREAD).hint("shuffle_hash"), names, "left_anti").unionByName(
            s.where(_any_null(names)))
    else:
        new = candidates.join(target_keys.hint("shuffle_hash"), [*names, _SPREAD], "left_anti")
    return refreshed.unionByName(new.select(*_assigned(spec, spec.insert), F.lit(INSERTED).alias(ACTION)))


def action_counts() -> list[Column]:
    """Aggregates over the rows of ``marked_merge`` that make up its ``MergeStats``."""
    def rows(name: str, *actions: str) -> Column:
        return F.count_if(F.col(ACTION).isin(*actions)).alias(name)

    return [rows("updated", UPDATED, CONFLICT), rows("inserted", INSERTED), rows("kept", KEPT), rows("conflicts", CONFLICT),
            rows("target_rows", KEPT, UPDATED, CONFLICT)]


@dataclass
class MergeOutcome:
    """The next target (``table``) and the counts of the merge that produced it."""

    table: DataFrame
    stats: MergeStats

    @property
    def status(self) -> str:
        return "rejected" if self.stats.rejected else "ok"


def upsert(target: DataFrame, source: DataFrame, spec: MergeSpec,
           on_conflict: str = "raise") -> MergeOutcome:
    """Merge ``source`` into ``target`` under the rules of this module.

    The guard runs first, as one small job. On a conflict, ``on_conflict="raise"``
    raises ``MergeRejected`` and ``"keep"`` returns the target unchanged; in
    neither case is anything written. The returned table is lazy.
    """
    stats = merge_stats(target, source, spec)
    if stats.rejected:
        if on_conflict == "raise":
            raise MergeRejected(stats)
        return MergeOutcome(target.select(*spec.columns), stats)
    return MergeOutcome(marked_merge(target, source, spec).drop(ACTION), stats)


def empty_target(spark, spec: MergeSpec) -> DataFrame:
    """An empty target with the spec's schema."""
    return spark.createDataFrame([], spec.target_schema)
