"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "car_sales",
    "car_sales_landing",
    "load_watermark",
    "dim_branch",
    "dim_dealer",
    "dim_model",
    "dim_date",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def reference_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as bags of rows (names and values); otherwise a short description."""
    names, ref = reference_rows(data_dir, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: {spark_df.columns} vs {names}"
    got = normalize([tuple(r) for r in spark_df.collect()])
    want = normalize(ref)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows: spark {sum(got.values())}, reference {sum(want.values())}; "
        f"only in spark {extra}; only in reference {missing}"
    )
