"""Running totals in calendar order that stay bounded per task.

A running sum over a window partitioned by, say, (season, driver) puts all of
that driver's rows of the season in one task; when one driver enters every
race, that task grows with the data.  Calendar order allows two levels:

1. per (keys, day) totals, with a running sum over the days of the group -
   a season has at most 366 days however many races it holds;
2. within one (keys, day), a running sum ordered by the tie-breaker.

The running value of a row is the total of all earlier days plus its running
value within its own day.  Rows without a date sort after every dated row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = "__day"
_LAST = "__undated"


def running_totals(df: DataFrame, keys: Sequence[str], date: str, tie: str,
                   measures: dict[str, Column]) -> DataFrame:
    """Add one running column per ``measures`` entry (name -> per-row value).

    Rows are ordered by ``date`` (NULL last) then ``tie`` within each
    ``keys`` group; each output is the sum of the measure over the rows up to
    and including the current one.  ``(keys, date, tie)`` must identify a row
    and ``keys`` must not be NULL.
    """
    return _two_level(df, keys, date, tie, measures, "sum")


def running_max(df: DataFrame, keys: Sequence[str], date: str, tie: str,
                measures: dict[str, Column]) -> DataFrame:
    """Like :func:`running_totals`, with running maxima (NULL values skipped)."""
    return _two_level(df, keys, date, tie, measures, "max")


def _two_level(df: DataFrame, keys: Sequence[str], date: str, tie: str,
               measures: dict[str, Column], how: str) -> DataFrame:
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    base = df.withColumn(_LAST, F.col(date).isNull()).withColumn(
        _DAY, F.coalesce(F.col(date), F.lit("9999-12-31").cast("date")))
    for name, value in measures.items():
        base = base.withColumn(f"__v_{name}", value)
    day_keys = [*keys, _LAST, _DAY]
    per_day = base.groupBy(*day_keys).agg(
        *[agg(f"__v_{name}").alias(f"__d_{name}") for name in measures])
    days = Window.partitionBy(*keys).orderBy(_LAST, _DAY).rowsBetween(
        Window.unboundedPreceding, -1)
    before = per_day.select(*day_keys, *[
        agg(f"__d_{name}").over(days).alias(f"__b_{name}") for name in measures])
    within = Window.partitionBy(*day_keys).orderBy(tie).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = base.join(before, day_keys, "inner")
    if how == "sum":
        outputs = [(F.coalesce(F.col(f"__b_{name}"), F.lit(0))
                    + F.sum(f"__v_{name}").over(within)).alias(name) for name in measures]
    else:
        outputs = [F.greatest(F.col(f"__b_{name}"), F.max(f"__v_{name}").over(within))
                   .alias(name) for name in measures]
    return joined.select(*df.columns, *outputs)
