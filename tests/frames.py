"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = [
    "web_events",
    "shop_orders",
    "order_lines",
    "shoppers",
    "profile_updates",
    "products",
    "price_changes",
    "payments",
    "installment_payments",
    "shipments",
    "provinces",
    "fx_rates",
]


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols=None) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df, sql: str, base: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement, if any."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, base)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    a, b = normalized(s_rows), normalized(d_rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duckdb={len(b)}")
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:limit]
    only_d = [r for r in b if r not in sa][:limit]
    if only_s:
        problems.append(f"only in spark: {only_s}")
    if only_d:
        problems.append(f"only in duckdb: {only_d}")
    return problems
