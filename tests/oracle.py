"""Compare a Spark result with DuckDB SQL over the same landed feeds."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
         "lap_times", "qualifying", "statuses", "sprint_results")
SQL_DIR = Path(__file__).resolve().parent.parent / "chequered" / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS "
                    f"SELECT * FROM read_parquet('{feed_dir}/{feed}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, feed_dir: str, sql: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    columns, expected = duckdb_rows(feed_dir, sql)
    assert spark_df.columns == columns
    actual = [tuple(r) for r in spark_df.collect()]
    got, want = normalise(actual), normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
    return len(actual)
