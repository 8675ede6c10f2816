"""Order-insensitive comparison of Spark results with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

LINE_TABLES = ("reading_lines", "friend_lines", "link_lines", "post_lines", "text_lines", "seg_words")


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR: ``sf0.001``, ``sf0.01``, ``sf0.1`` or
    ``odd`` (a small copy with nulls, repeated rows and repeated keys)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_rows, sql_rows, digits: int = 6) -> None:
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
