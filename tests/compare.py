"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

DUMPS = ("title_basics", "title_ratings", "title_principals", "name_basics", "rating_updates", "rating_requests")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in DUMPS:
        path = data_dir / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_rows, expected_rows, label: str = "") -> None:
    got, want = normalize(spark_rows), normalize(expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected;"
            f" unexpected {extra}; missing {missing}"
        )
