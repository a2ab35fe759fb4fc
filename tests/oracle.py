"""Run an independent SQL statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["stores", "channels", "products", "addon_items", "payment_types", "sale_orders",
          "order_lines", "line_addons", "payments", "delivery_addresses", "order_changes",
          "model_replies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v, 17) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(_norm(x, 6))) for x in r))


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Spark rows equal the SQL rows as multisets (numbers within 1e-6 relative)."""
    cols, expected = run_sql(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalize(got), normalize(expected)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b)
                  if not all(_close(p, q) for p, q in zip(x, y))]
    assert not mismatches, mismatches[:5]
    return len(a)
