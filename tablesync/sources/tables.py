"""Reading source tables with their declared schemas, and checking those schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.schemas import INVENTORY_SCHEMAS, SOURCE_SCHEMAS, schema_of
from tablesync.session import split_hot_keys


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one source table with its declared schema (no inference, no footer merge)."""
    declared = schema if schema is not None else {**SOURCE_SCHEMAS, **INVENTORY_SCHEMAS}[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


class Sources:
    """Lazy access to the source tables below one root: ``Sources(spark, root)["equipment"]``."""

    def __init__(self, spark: SparkSession, root: str):
        split_hot_keys(spark)
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def found_schema(self, name: str) -> T.StructType | None:
        """The schema the table is stored with, or None when it cannot be read."""
        try:
            return self.spark.read.parquet(table_path(self.root, name)).schema
        except Exception:  # an unreadable table fails every one of its columns
            return None


def as_sources(spark: SparkSession, where: str | Sources) -> Sources:
    """``where`` itself, or the tables in the folder it names."""
    return where if isinstance(where, Sources) else Sources(spark, where)


VALIDATION_SCHEMA = schema_of(
    "table_name string, column_name string, declared_type string, found_type string, ok boolean")


def validate_source_schema(spark: SparkSession, where: str | Sources,
                           tables: list[str] | None = None) -> DataFrame:
    """One row per declared column (and per unexpected stored column) with its verdict.

    Names compare case-insensitively, as the source databases do; types compare
    exactly. Only stored schemas are read (for files, that of one file per table),
    never the rows.
    """
    src, rows = as_sources(spark, where), []
    for name in tables or list(SOURCE_SCHEMAS):
        declared = SOURCE_SCHEMAS[name]
        found = src.found_schema(name)
        found_types = {} if found is None else {
            f.name.lower(): f.dataType.simpleString() for f in found.fields}
        declared_names = set()
        for field in declared.fields:
            declared_names.add(field.name.lower())
            want = field.dataType.simpleString()
            got = found_types.get(field.name.lower())
            rows.append((name, field.name, want, got, got == want))
        for f in (found.fields if found is not None else []):
            if f.name.lower() not in declared_names:
                rows.append((name, f.name, None, f.dataType.simpleString(), False))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


class SchemaMismatch(RuntimeError):
    """A source table does not have its declared columns and types."""


def require_valid_sources(src: Sources, tables: list[str],
                          optional: tuple[str, ...] = ()) -> None:
    """Stop a sync before it reads anything when a source schema is off.

    An ``optional`` table may be unreadable; if it can be read, its schema must fit too.
    """
    tables = [t for t in tables if t not in optional or src.found_schema(t) is not None]
    bad = validate_source_schema(src.spark, src, tables).where(~F.col("ok")).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.declared_type} vs {r.found_type}"
                           for r in bad)
        raise SchemaMismatch(f"source schema check failed: {detail}")
