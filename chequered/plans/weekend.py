"""One stored table with everything known of each car's race weekend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.plans.common import (unique_laps, unique_pit_stops, unique_qualifying,
                                    unique_results, with_season)
from chequered.plans.reports import store_report
from chequered.plans.tables import Feeds


def race_weekend_facts(feeds: Feeds) -> DataFrame:
    """One row per result of a known race with its qualifying, laps and pit stops.

    Laps, stops and qualifying are reduced to one row per race and driver
    before they are joined, so no result is lost or multiplied and the laps
    move once.  Counts are 0 for a car absent from a feed.
    """
    car = ["raceId", "driverId"]
    ms = F.col("milliseconds")
    laps = unique_laps(feeds).groupBy(*car).agg(
        F.count(ms).alias("timed_laps"), F.min(ms).alias("best_lap_ms"),
        F.avg(ms).alias("mean_lap_ms"), F.count_if(F.col("position") == 1).alias("laps_led"))
    stops = unique_pit_stops(feeds).groupBy(*car).agg(
        F.count("stop").alias("stops"), F.sum(ms).alias("stop_ms"))
    qualifying = unique_qualifying(feeds).groupBy(*car).agg(
        F.min("position").alias("qualifying_position"))
    results = with_season(unique_results(feeds).select(
        "resultId", *car, "constructorId", "grid", "position", "points"), feeds)
    facts = (results.join(qualifying, car, "left").join(laps, car, "left")
             .join(stops, car, "left"))
    counted = {name: F.coalesce(name, F.lit(0)) for name in ("timed_laps", "laps_led", "stops")}
    return facts.withColumns(counted).select(
        F.col("resultId").alias("result_id"), "race_year", F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "qualifying_position", "grid", "position", "points", "timed_laps", "best_lap_ms",
        "mean_lap_ms", "laps_led", "stops", "stop_ms")


def race_weekend_facts_job(spark: SparkSession, feed_dir: str,
                           presentation_root: str | None = None) -> DataFrame:
    return store_report(spark, race_weekend_facts(Feeds(spark, feed_dir)), "race_weekend_facts",
                        presentation_root)
