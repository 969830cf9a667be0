"""Qualifying analytics: session times, poles and grid changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.functions.columns import lap_time_ms
from chequered.plans.common import unique_qualifying, unique_results
from chequered.plans.tables import Feeds


def qualifying_best_times(feeds: Feeds) -> DataFrame:
    """Valid session times and the best of them, in milliseconds, per entry."""
    entries = unique_qualifying(feeds)
    times = [lap_time_ms(s) for s in ("q1", "q2", "q3")]
    sessions = sum((t.isNotNull().cast("int") for t in times[1:]), times[0].isNotNull().cast("int"))
    return entries.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), sessions.alias("sessions"),
        F.least(*times).alias("best_ms"))


def pole_to_win_conversion(feeds: Feeds) -> DataFrame:
    """Races with a pole sitter per season and how many the pole sitter won."""
    poles = (unique_qualifying(feeds).where(F.col("position") == 1)
             .select("raceId", "driverId").distinct())
    winners = (feeds.results.where(F.col("position") == 1)
               .select("raceId", "driverId").distinct()
               .withColumn("won", F.lit(1)))
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    per_race = (poles.join(races, "raceId", "inner")
                .join(winners, ["raceId", "driverId"], "left")
                .groupBy("race_year", "raceId")
                .agg(F.max(F.coalesce("won", F.lit(0))).alias("pole_won")))
    return per_race.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("races_with_pole"),
        F.sum("pole_won").cast("bigint").alias("pole_wins")).withColumn(
        "conversion", F.col("pole_wins") / F.col("races_with_pole"))


def grid_vs_qualifying(feeds: Feeds) -> DataFrame:
    """Cars whose starting slot differs from their qualifying place."""
    results = unique_results(feeds).select("raceId", "driverId", "grid")
    places = (unique_qualifying(feeds).where(F.col("position").isNotNull())
              .select("raceId", "driverId", F.col("position").alias("qualifying_position")))
    pairs = results.join(places, ["raceId", "driverId"], "inner")
    return pairs.where(F.col("grid") != F.col("qualifying_position")).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "qualifying_position", "grid",
        (F.col("grid") - F.col("qualifying_position")).alias("slots_moved"))


def grid_penalty_history(feeds: Feeds) -> DataFrame:
    """Per season and driver: starts behind the qualifying place and places given up.

    Built on the grid-against-qualifying pairs of known races.  A start from
    the pit lane (grid 0) counts as ``pit_lane_starts``; any other start
    from a slot behind the qualifying place counts as ``penalised_starts``,
    and ``places_lost`` sums how far behind.  Only drivers with at least one
    such start in the season appear.
    """
    pairs = grid_vs_qualifying(feeds)
    races = feeds.races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    behind = (F.col("grid") > 0) & (F.col("slots_moved") > 0)
    return (pairs.join(races, "race_id", "inner")
            .where(behind | (F.col("grid") == 0))
            .groupBy("race_year", "driver_id").agg(
                F.count_if(behind).alias("penalised_starts"),
                F.coalesce(F.sum(F.when(behind, F.col("slots_moved"))), F.lit(0))
                .cast("bigint").alias("places_lost"),
                F.count_if(F.col("grid") == 0).alias("pit_lane_starts")))


# Jobs over raw feeds landed as Parquet under a folder.

def qualifying_best_times_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return qualifying_best_times(Feeds(spark, feed_dir))


def pole_to_win_conversion_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pole_to_win_conversion(Feeds(spark, feed_dir))


def grid_penalty_history_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return grid_penalty_history(Feeds(spark, feed_dir))


def grid_vs_qualifying_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return grid_vs_qualifying(Feeds(spark, feed_dir))
