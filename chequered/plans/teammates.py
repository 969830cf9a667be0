"""Teammate comparisons and teammate circles.

Head-to-head duels pair the cars of one team in one race.  A race fields a
bounded number of cars per team, so the self-join on (race, team) stays
small however large the data grows.  Teammate circles span seasons and
are found with label propagation over (season, team) groups instead of
driver pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.functions.columns import lap_time_ms
from chequered.operators.graph import min_label_components
from chequered.plans.common import unique_qualifying, unique_results, with_season
from chequered.plans.tables import Feeds


def head_to_head(entries: DataFrame, order_column: str) -> DataFrame:
    """Season head-to-head counts between cars of one team in the same race.

    ``entries`` holds ``race_year, raceId, constructorId, driverId`` and the
    column to compare (lower is better).  A driver with several entries in
    one race for one team is represented by their best one.
    """
    cars = (entries.groupBy("race_year", "raceId", "constructorId", "driverId")
            .agg(F.min(order_column).alias("place")))
    a = cars.select("race_year", "raceId", "constructorId",
                    F.col("driverId").alias("driver_a"), F.col("place").alias("place_a"))
    b = cars.select("raceId", "constructorId",
                    F.col("driverId").alias("driver_b"), F.col("place").alias("place_b"))
    meetings = (a.join(b, ["raceId", "constructorId"], "inner")
                .where(F.col("driver_a") < F.col("driver_b")))
    return meetings.groupBy("race_year", F.col("constructorId").alias("constructor_id"),
                            "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("place_a") < F.col("place_b")).alias("a_ahead"),
        F.count_if(F.col("place_b") < F.col("place_a")).alias("b_ahead"))


def teammate_race_duel(feeds: Feeds) -> DataFrame:
    """Who finished ahead (by classification order) between teammates, per season."""
    entries = with_season(
        unique_results(feeds).select("raceId", "driverId", "constructorId", "positionOrder")
        .where(F.col("driverId").isNotNull() & F.col("constructorId").isNotNull()), feeds)
    return head_to_head(entries, "positionOrder")


def teammate_qualifying_duel(feeds: Feeds) -> DataFrame:
    """Who qualified ahead between teammates, per season."""
    entries = with_season(
        unique_qualifying(feeds).select("raceId", "driverId", "constructorId", "position")
        .where(F.col("constructorId").isNotNull() & F.col("position").isNotNull()), feeds)
    return head_to_head(entries, "position")


def qualifying_teammate_gap(feeds: Feeds, accuracy: int = 10000) -> DataFrame:
    """Qualifying pace between teammates: per season, team and pair of drivers.

    Each entry's best valid session time (``M:SS.mmm`` in q1, q2 or q3) is
    compared with the teammate's in the same race; a driver with several
    entries in one race for one team counts with their best.  ``races`` is
    the number of races both set a time, ``median_gap_ms`` an approximate
    median (rank error at most ``1/accuracy`` of ``races``) and
    ``mean_gap_ms`` the mean of driver_a's time minus driver_b's, so a
    negative gap means driver_a was faster.
    """
    best = F.least(*[lap_time_ms(s) for s in ("q1", "q2", "q3")])
    entries = with_season(
        unique_qualifying(feeds).where(F.col("constructorId").isNotNull())
        .select("raceId", "driverId", "constructorId", best.alias("best_ms"))
        .where(F.col("best_ms").isNotNull()), feeds)
    cars = (entries.groupBy("race_year", "raceId", "constructorId", "driverId")
            .agg(F.min("best_ms").alias("best_ms")))
    a = cars.select("race_year", "raceId", "constructorId",
                    F.col("driverId").alias("driver_a"), F.col("best_ms").alias("ms_a"))
    b = cars.select("raceId", "constructorId",
                    F.col("driverId").alias("driver_b"), F.col("best_ms").alias("ms_b"))
    gaps = (a.join(b, ["raceId", "constructorId"], "inner")
            .where(F.col("driver_a") < F.col("driver_b"))
            .withColumn("gap", F.col("ms_a") - F.col("ms_b")))
    return gaps.groupBy("race_year", F.col("constructorId").alias("constructor_id"),
                        "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.percentile_approx("gap", 0.5, accuracy).alias("median_gap_ms"),
        F.avg("gap").alias("mean_gap_ms"))


def teammate_components(feeds: Feeds) -> DataFrame:
    """Connected circles of teammates (same team, same season) with their sizes."""
    memberships = with_season(
        feeds.results.select("raceId", "driverId", "constructorId")
        .where(F.col("driverId").isNotNull() & F.col("constructorId").isNotNull()), feeds)
    labels = min_label_components(memberships, "driverId", ["race_year", "constructorId"])
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id", "inner").select(
        F.col("driverId").alias("driver_id"), "component_id", "component_size")


# Jobs over raw feeds landed as Parquet under a folder.

def teammate_race_duel_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return teammate_race_duel(Feeds(spark, feed_dir))


def teammate_qualifying_duel_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return teammate_qualifying_duel(Feeds(spark, feed_dir))


def qualifying_teammate_gap_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return qualifying_teammate_gap(Feeds(spark, feed_dir))


def teammate_components_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return teammate_components(Feeds(spark, feed_dir))
