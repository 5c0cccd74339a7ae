"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("shop_users", "shop_orders", "shop_events", "ab_exposures", "experiments",
          "promotions", "credit_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x))
                 for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalise(con.execute(sql).fetchall())


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=_key)[:limit],
            "only_duck": sorted(sb - sa, key=_key)[:limit],
            "n_spark": len(a), "n_duck": len(b)}
