"""Pit-stop analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.relational import dedupe
from chequered.plans.common import stops_of_race, unique_laps, unique_pit_stops
from chequered.plans.tables import Feeds


def pit_stop_summary(feeds: Feeds) -> DataFrame:
    """Stops, total and longest stop time and last stop lap per driver and race."""
    stops = unique_pit_stops(feeds)
    return stops.groupBy(F.col("raceId").alias("race_id"),
                         F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("stop").alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.max("lap").alias("last_stop_lap"))


def team_pit_stop_performance(feeds: Feeds) -> DataFrame:
    """Stop counts and times per team and season.

    A stop belongs to the team of the driver's result in that race.  Both
    sides are clustered on (race, driver) so the dedup and the join share
    one shuffle each; stops of unknown races or without a result drop out.
    """
    stops = dedupe(feeds.pit_stops.select("raceId", "driverId", "stop", "milliseconds"),
                   ["raceId", "driverId", "stop"], cluster_by=["raceId", "driverId"])
    entries = dedupe(feeds.results.select("raceId", "driverId", "constructorId"),
                     ["raceId", "driverId", "constructorId"],
                     cluster_by=["raceId", "driverId"])
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    owned = stops.join(entries, ["raceId", "driverId"], "inner").join(races, "raceId", "inner")
    return owned.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("milliseconds").alias("timed_stops"),
        F.avg("milliseconds").alias("avg_ms"),
        F.min("milliseconds").alias("best_ms"))


def pit_stop_position_change(feeds: Feeds) -> DataFrame:
    """Places gained or lost across each pit stop.

    For a stop at the end of lap L, compares the car's position at the end of
    lap L-1 with its position at the end of lap L+1 (the out-lap): positive
    ``places_change`` means places gained.  Positions are NULL where that
    lap has no positioned row.  The neighbouring laps are read with a window
    over one car's laps, inside the race clustering of the lap times; only the
    laps of stops leave it.
    """
    laps = unique_laps(feeds).select("raceId", "driverId", "lap", "position")
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    around = laps.select(
        "raceId", "driverId", "lap",
        F.when(F.lag("lap").over(car) == F.col("lap") - 1, F.lag("position").over(car))
        .alias("position_before"),
        F.when(F.lead("lap").over(car) == F.col("lap") + 1, F.lead("position").over(car))
        .alias("position_after"))
    stops = unique_pit_stops(feeds).select("raceId", "driverId", "stop", "lap", "milliseconds")
    around = (around.join(stops_of_race(stops), "raceId")
              .where(F.array_contains("stops", F.struct("driverId", "lap"))).drop("stops"))
    return stops.join(around, ["raceId", "driverId", "lap"], "left").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
        "milliseconds", "position_before", "position_after",
        (F.col("position_before") - F.col("position_after")).alias("places_change"))


UNDERCUT_WINDOW = 5


def pit_undercut_attempts(feeds: Feeds, window: int = UNDERCUT_WINDOW) -> DataFrame:
    """Undercut attempts: a car pits and the car directly ahead pits soon after.

    For a stop of car A at the end of lap L, the rival is the car one place
    ahead of A at the end of lap L-1.  If the rival's next stop comes at the
    end of a lap M with L < M <= L + ``window``, the attempt is reported with
    both cars' positions at the end of lap M+1 (after the rival's out-lap)
    and ``succeeded``: A is then ahead (NULL when a position is missing).
    Every join stays within one race and involves a handful of stops: of the
    laps only those right before or after a stop of the race are joined.
    """
    stops = unique_pit_stops(feeds).select("raceId", "driverId", "lap").distinct()
    laps = (unique_laps(feeds).where(F.col("position").isNotNull())
            .select("raceId", "driverId", "lap", "position").join(stops_of_race(stops), "raceId")
            .where(F.exists("stops", lambda stop: F.abs(stop["lap"] - F.col("lap")) == 1)).drop("stops"))
    before = laps.select("raceId", F.col("driverId").alias("driver_id"),
                         (F.col("lap") + 1).alias("stop_lap"),
                         F.col("position").alias("position_before"))
    ahead = laps.select("raceId", F.col("driverId").alias("rival_id"),
                        (F.col("lap") + 1).alias("stop_lap"),
                        (F.col("position") + 1).alias("position_before"))
    attempts = (stops.select("raceId", F.col("driverId").alias("driver_id"),
                             F.col("lap").alias("stop_lap"))
                .join(before, ["raceId", "driver_id", "stop_lap"], "inner")
                .join(ahead, ["raceId", "stop_lap", "position_before"], "inner"))
    rival_stops = stops.select("raceId", F.col("driverId").alias("rival_id"),
                               F.col("lap").alias("rival_stop_lap"))
    answered = (attempts.join(rival_stops, ["raceId", "rival_id"], "inner")
                .where((F.col("rival_stop_lap") > F.col("stop_lap"))
                       & (F.col("rival_stop_lap") <= F.col("stop_lap") + window))
                .groupBy("raceId", "driver_id", "stop_lap", "rival_id")
                .agg(F.min("rival_stop_lap").alias("rival_stop_lap")))
    after = laps.select("raceId", F.col("driverId").alias("driver_id"),
                        (F.col("lap") - 1).alias("rival_stop_lap"),
                        F.col("position").alias("position_after"))
    rival_after = laps.select("raceId", F.col("driverId").alias("rival_id"),
                              (F.col("lap") - 1).alias("rival_stop_lap"),
                              F.col("position").alias("rival_position_after"))
    return (answered.join(after, ["raceId", "driver_id", "rival_stop_lap"], "left")
            .join(rival_after, ["raceId", "rival_id", "rival_stop_lap"], "left")
            .select(F.col("raceId").alias("race_id"), "driver_id", "stop_lap", "rival_id",
                    "rival_stop_lap", "position_after", "rival_position_after",
                    (F.col("position_after") < F.col("rival_position_after"))
                    .alias("succeeded")))


# Jobs over raw feeds landed as Parquet under a folder.

def pit_stop_summary_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pit_stop_summary(Feeds(spark, feed_dir))


def pit_stop_position_change_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pit_stop_position_change(Feeds(spark, feed_dir))


def pit_undercut_attempts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pit_undercut_attempts(Feeds(spark, feed_dir))


def team_pit_stop_performance_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return team_pit_stop_performance(Feeds(spark, feed_dir))
