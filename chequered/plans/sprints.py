"""Season standings that count sprint races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.operators.relational import dedupe, rank_within
from chequered.plans.common import unique_results, with_season
from chequered.plans.tables import Feeds


def standings_with_sprints(feeds: Feeds) -> DataFrame:
    """Driver standings by race and sprint points, with the rank each driver has without sprints.

    Sprint wins are listed but never count as wins.
    """
    def totals(rows: DataFrame, sprint: bool) -> DataFrame:
        points, won = F.coalesce(F.col("points").cast("double"), F.lit(0.0)), (F.col("position") == 1).cast("int")
        won, none = F.coalesce(won, F.lit(0)), F.lit(0)
        return rows.select("raceId", F.col("driverId").alias("driver_id"),
                           (F.lit(0.0) if sprint else points).alias("race_points"),
                           (points if sprint else F.lit(0.0)).alias("sprint_points"),
                           (none if sprint else won).alias("wins"), (won if sprint else none).alias("sprint_wins"))

    sprints = dedupe(feeds.sprint_results, ["raceId", "sprintResultId"], cluster_by=["raceId"])
    # One row per result, so that neither feed can multiply the other's points.
    both = totals(unique_results(feeds), sprint=False).unionByName(totals(sprints, sprint=True))
    season = with_season(both, feeds).groupBy("race_year", "driver_id").agg(
        *(F.sum(name).alias(name) for name in ("race_points", "sprint_points", "wins", "sprint_wins")))
    season = season.withColumn("total_points", F.col("race_points") + F.col("sprint_points"))
    plain = rank_within(season, ["race_year"], ["race_points", "wins"], name="rank_without_sprints")
    return rank_within(plain, ["race_year"], ["total_points", "wins"]).select(
        "race_year", "driver_id", "race_points", "sprint_points", "total_points", "wins", "sprint_wins",
        "rank", "rank_without_sprints")


def standings_with_sprints_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return standings_with_sprints(Feeds(spark, feed_dir))
