"""Row-multiset comparison of a Spark result with an embedded-database result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tablesync.schemas import INVENTORY_SCHEMAS, SOURCE_SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A connection with every source table below ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*SOURCE_SCHEMAS, *INVENTORY_SCHEMAS]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9)) if v == v.to_integral_value() or True else v
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str | None:
    """None when both are the same multiset of rows, else a short description."""
    a, b = normalised(spark_rows), normalised(sql_rows)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, sql {len(b)} rows; only in spark: {only_a}; "
            f"only in sql: {only_b}")
