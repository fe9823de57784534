"""Helpers that compare a Spark result with expected-result SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb


def duck(data_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str, tables: list[str]) -> None:
    cols, expected = duck(data_dir, sql, tables)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = as_bag(got), as_bag(expected)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
