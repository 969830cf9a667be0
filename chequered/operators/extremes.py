"""Rows that reach their group's least or greatest value (ties kept)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(df: DataFrame, keys: Sequence[str], value: str, how: str = "max",
                    few_groups: bool = False) -> DataFrame:
    """Keep the rows whose ``value`` equals the min or max of their ``keys`` group.

    NULL values never qualify.  With ``few_groups`` (a bounded number of
    groups such as seasons or circuits) the extreme is aggregated partially
    before the shuffle and joined back; the per-group table is tiny, so the
    join broadcasts it and the big side does not move.  Otherwise a window
    over ``keys`` is used, which reuses an existing partitioning on ``keys``.
    """
    agg = F.max if how == "max" else F.min
    rows = df.where(F.col(value).isNotNull())
    if few_groups:
        extremes = rows.groupBy(*keys).agg(agg(value).alias(value))
        return rows.join(extremes, on=[*keys, value], how="left_semi")
    window = Window.partitionBy(*keys)
    marker = "__extreme"
    return (rows.withColumn(marker, agg(value).over(window))
            .where(F.col(value) == F.col(marker)).drop(marker))
