"""Stints: each car's race split at its pit stops, with pace and how it fades."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from chequered.operators.relational import clustered
from chequered.plans.tables import Feeds


def race_stints(feeds: Feeds) -> DataFrame:
    """One row per race, driver and stint that holds at least one lap.

    Pace (``mean_ms``) and its trend per lap (``trend_ms``, positive when the car
    gets slower) come from clean laps.
    """
    return laps_by_stint(feeds).groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                                        "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.count("clean_ms").alias("clean_laps"),
        F.avg("clean_ms").alias("mean_ms"),
        F.when(F.count("clean_ms") > 1, F.regr_slope("clean_ms", F.col("lap").cast("double")))
        .alias("trend_ms"))


def laps_by_stint(feeds: Feeds) -> DataFrame:
    """Every lap with its ``stint``, and ``clean_ms`` if it is clean.

    A stop's lap is the last lap of its stint, and several stops on one lap end
    one stint.  Races without any pit stop on record give no rows, because
    their stints are unknown.  Clean laps are timed, not the stint's first lap
    and without a stop.

    Laps and stops are put in one frame and clustered by race once; removing
    repeats, counting stops and the stints themselves all reuse that
    clustering, and a window holds one race at most.
    """
    laps = feeds.lap_times.select("raceId", "driverId", "lap", "milliseconds",
                                  F.lit(True).alias("driven"))
    stops = feeds.pit_stops.select("raceId", "driverId", "lap",
                                   F.lit(None).cast("int").alias("milliseconds"),
                                   F.lit(False).alias("driven"))
    events = (clustered(laps.unionByName(stops), "raceId")
              .groupBy("raceId", "driverId", "lap")
              .agg(F.max("milliseconds").alias("ms"), F.max("driven").alias("driven"),
                   F.max(~F.col("driven")).alias("stopped")))
    race = Window.partitionBy("raceId")
    before = (Window.partitionBy("raceId", "driverId").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, -1))
    ended = F.count_if(F.col("stopped") & F.col("lap").isNotNull()).over(before)
    split = (events.withColumn("stops_known", F.max("stopped").over(race))
             .withColumn("stint", (F.coalesce(ended, F.lit(0)) + 1).cast("int"))
             .where(F.col("driven") & F.col("stops_known")))
    stint = Window.partitionBy("raceId", "driverId", "stint")
    clean = (F.col("ms").isNotNull() & ~F.col("stopped")
             & (F.col("lap") > F.min("lap").over(stint)))
    return split.withColumn("clean_ms", F.when(clean, F.col("ms").cast("double")))


# Pace changes within a stint -------------------------------------------------------

LEAST_RUN = 3
# What another run must save in deviations from the median pace, in milliseconds.
RUN_COST = 3000


def pace_runs(times: np.ndarray, least: int = LEAST_RUN, run_cost: int = RUN_COST) -> list[int]:
    """Lengths of successive runs of even pace that cost least; none for fewer laps than ``least``.

    A run costs its times' deviations from their median and ``run_cost``.  Of equal
    cuts the one with fewest runs counts, then the one whose earlier runs are longer.
    """
    laps = len(times)
    cost = {}
    for length in range(least, laps + 1):
        ordered = np.sort(np.lib.stride_tricks.sliding_window_view(times, length), axis=1)
        half = length // 2
        cost[length] = (ordered[:, length - half:].sum(axis=1) - ordered[:, :half].sum(axis=1) + run_cost).tolist()
    # The best way to cut all laps from one on: cost, runs, and the first run's length, negative.
    best: list = [None] * laps + [(0, 0, 0)]
    for start in range(laps - least, -1, -1):
        best[start] = min(((cost[length][start] + rest[0], rest[1] + 1, -length)
                           for length in range(least, laps - start + 1) if (rest := best[start + length])), default=None)
    lengths, at = [], 0
    while at < laps and best[at]:
        lengths.append(-best[at][2])
        at += lengths[-1]
    return lengths


@F.pandas_udf(ArrayType(IntegerType()))
def _run_of_lap(stints: pd.Series) -> pd.Series:
    """The number of the run that each lap of a stint belongs to."""
    runs = [pace_runs(times.astype(np.int64)) for times in stints]
    return pd.Series([np.repeat(np.arange(1, len(lengths) + 1), lengths) for lengths in runs])


def stint_pace_changes(feeds: Feeds) -> DataFrame:
    """Runs of even pace within each stint, with the change from the run before.

    Only clean laps count; a stint with fewer than ``LEAST_RUN`` gives no rows.
    """
    stint = ["race_id", "driver_id", "stint"]
    laps = (laps_by_stint(feeds).where("clean_ms IS NOT NULL")
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint")
            .agg(F.array_sort(F.collect_list(F.struct("lap", F.col("clean_ms").cast("bigint").alias("ms")))).alias("laps"))
            .where(F.size("laps") >= LEAST_RUN))
    placed = laps.select(*stint, F.explode(F.arrays_zip("laps", _run_of_lap("laps.ms").alias("run"))).alias("at"))
    runs = placed.groupBy(*stint, F.col("at.run").alias("run")).agg(
        F.min("at.laps.lap").alias("first_lap"), F.max("at.laps.lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.median("at.laps.ms").alias("median_ms"))
    before = F.lag("median_ms").over(Window.partitionBy(*stint).orderBy("run"))
    return runs.withColumn("change_ms", F.col("median_ms") - before)


def stint_pace_changes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stint_pace_changes(Feeds(spark, feed_dir))


def race_stints_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return race_stints(Feeds(spark, feed_dir))
