"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("vra_voos", "vra_arquivos", "aerodromos", "empresas_aereas")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    import decimal

    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def same_rows(spark_df, sql: str, root: str) -> tuple[bool, str]:
    """True when both results hold the same multiset of rows over the same column names."""
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows"
    extra = list((a - b).items())[:3]
    missing = list((b - a).items())[:3]
    return False, f"spark {len(got)} rows vs duckdb {len(expected)}; only spark: {extra}; only duckdb: {missing}"
