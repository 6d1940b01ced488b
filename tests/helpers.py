"""Comparison helpers: Spark results against DuckDB or hand-built expectations."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "inbound_operations",
    "facilities",
    "sellers",
    "facility_states",
    "category_weights",
    "offset_rules",
    "operation_file_lines",
    "site_capacities",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 9):
    a, e = as_multiset(actual, digits), as_multiset(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {list(missing)[:3]}; extra {len(extra)} e.g. {list(extra)[:3]}"
    )
