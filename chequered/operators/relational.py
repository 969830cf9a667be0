"""Generic relational building blocks, free of racing column names.

Each operator is a ``DataFrame -> DataFrame`` function, composable with
``DataFrame.transform``.  They only declare the logical plan; Catalyst picks
join strategies (broadcasting sides whose estimated size is under the
session threshold and re-planning at runtime under adaptive execution),
pushes filters into scans and prunes columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str | tuple[str, str | Column]]) -> DataFrame:
    """Keep, order and optionally rename or compute columns in one ``select``.

    Each entry is a column name or ``(output_name, source)``, where source is
    a column name or expression.  A missing source column fails at once.
    """
    exprs = []
    for entry in columns:
        if isinstance(entry, str):
            exprs.append(F.col(entry))
        else:
            out, source = entry
            expr = F.col(source) if isinstance(source, str) else source
            exprs.append(expr.alias(out))
    return df.select(*exprs)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; unlike ``withColumnsRenamed`` a missing name is an error."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns; unlike ``DataFrame.drop`` a missing name is an error."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return df.drop(*columns)


def stamp(df: DataFrame, column: str, value: Column) -> DataFrame:
    """Add or replace ``column`` with one value for every row (lineage stamps)."""
    return df.withColumn(column, value)


def where_equal(df: DataFrame, **equalities) -> DataFrame:
    """Keep rows whose columns equal the given values; ``None`` skips a test.

    Comparison is exact (case and blanks count); NULL column values never match.
    """
    for column, value in equalities.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def star_join(fact: DataFrame, dimensions: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to each ``(dimension, key)`` in turn, keeping one key column.

    Unmatched or NULL keys drop the fact row and repeated dimension keys
    multiply it, as in SQL.  Narrow each dimension to the columns the result
    needs before joining so that name clashes cannot arise.
    """
    out = fact
    for dim, key in dimensions:
        out = out.join(dim, on=key, how="inner")
    return out


def totals_and_wins(df: DataFrame, keys: Sequence[str], measure: str = "points",
                    win_flag: Column | None = None, total_name: str = "total_points",
                    wins_name: str = "wins") -> DataFrame:
    """Sum a measure and count winning rows per key in one aggregation.

    NULL keys form their own group, NULL measures are skipped (an all-NULL
    group sums to NULL) and a FLOAT measure sums as DOUBLE.  The count of
    winning rows is 0, never NULL, when no row wins.  Spark aggregates
    partially before the shuffle, so only one row per key and task moves.
    """
    flag = win_flag if win_flag is not None else F.col("position") == 1
    return df.groupBy(*keys).agg(
        F.sum(measure).alias(total_name),
        F.count_if(flag).alias(wins_name),
    )


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                descending: bool = True, name: str = "rank") -> DataFrame:
    """Competition rank inside each partition: full ties share a rank, then a gap.

    Rows are ordered by the ``order_by`` columns, each descending (NULL
    last) or ascending (NULL first).  The rank of a row is one plus the
    number of rows of its partition that come strictly before it, so it is
    computed from a histogram of the distinct ordering values: rows are
    counted per (partition, values) with partial aggregation, the small
    histogram is ranked, and ranks are joined back on the values (NULL-safe).
    No task ever holds a whole partition, however many rows share it.
    """
    keys = [*partition_by, *order_by]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    ordering = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()
                for c in order_by]
    earlier = Window.partitionBy(*partition_by).orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(
        *[F.col(c).alias(f"__k_{c}") for c in keys],
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) + 1).cast("int").alias(name))
    condition = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in keys]
    return df.join(ranks, condition, "inner").drop(*[f"__k_{c}" for c in keys])


def standings_order(points: str = "total_points", wins: str = "wins") -> list[str]:
    """Standings order: points, then wins, both descending (NULL points last)."""
    return [points, wins]


def sort_by(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Global ordering (range-partitioned sort)."""
    return df.orderBy(*order_by)


def distinct_values(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    """Distinct values of one column as text rows, NULL kept as one value."""
    return df.select(F.col(column).cast("string").alias(name)).distinct()


# Rows that one task sorts or aggregates at a time, whatever their compressed size.
ROWS_PER_TASK = 500_000


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` into as many partitions as its rows call for.

    Adaptive execution joins partitions by their compressed size, and narrow rows
    shrink so well that a task then holds many millions of them.  So a large frame gets
    a fixed number of partitions.  Its rows are counted first, which for Parquet
    reads footers only.
    """
    rows = df.count()
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    partitions = max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(partitions, *keys)


def dedupe(df: DataFrame, keys: Sequence[str],
           cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``; used where rows equal on ``keys`` are copies.

    With ``cluster_by`` (a subset of ``keys``) the rows are first
    hash-partitioned on those columns.  Later aggregations or windows keyed
    by a superset of ``cluster_by`` then reuse that partitioning instead of
    shuffling again.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    return df.dropDuplicates(list(keys))


def semi_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (never multiplied)."""
    return df.join(other, on=on, how="left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` without a match in ``other``."""
    return df.join(other, on=on, how="left_anti")
