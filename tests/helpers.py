"""Comparing DataFrames with SQL statements run by DuckDB."""

from __future__ import annotations

import decimal

import duckdb

TABLES = ("pr_events", "question_pairs", "post_messages", "post_archive", "track_rules", "tag_probes")


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(normalise(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def formatted_plan(df) -> str:
    """The ``explain("formatted")`` text of a DataFrame."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
