"""When each championship was decided.

For every season: the champion (most points, then most wins, then lowest
driver id), and the first race after which no rival could catch them even by
scoring the most points awarded in each remaining race.

Everything is computed per race, not per driver and race: the best rival
after a race is the running maximum, over the calendar, of the best
non-champion running total in each race (running totals never fall), and the
champion's own total is carried over races they missed the same way.  Running
values use the two-level calendar operators, so no task holds a whole
season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.operators.running import running_max, running_totals
from chequered.plans.common import unique_results
from chequered.plans.tables import Feeds


def championship_decider(feeds: Feeds) -> DataFrame:
    """One row per season: champion, deciding race, races left and lead at that point.

    Points come from results with repeated deliveries removed (NULL points
    count as 0) in known races.  A title is decided after race r when the
    champion's points exceed the best rival's points plus the most points
    still available (the sum over later races of the most points any car
    scored in that race).  ``decider_race_id`` is NULL when the title was
    never beyond reach before the season ended (a tie on points).
    """
    races = feeds.races.select("raceId", F.col("year").alias("race_year"), "date")
    per_car = (unique_results(feeds)
               .groupBy("raceId", "driverId")
               .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0)).cast("double")).alias("pts"),
                    F.count_if(F.col("position") == 1).alias("won"))
               .join(races, "raceId", "inner"))
    champions = (per_car.groupBy("race_year", "driverId")
                 .agg(F.sum("pts").alias("total"), F.sum("won").alias("wins"))
                 .groupBy("race_year")
                 .agg(F.max_by("driverId", F.struct("total", "wins", -F.col("driverId")))
                      .alias("champion_id")))
    running = running_totals(per_car, ["race_year", "driverId"], "date", "raceId",
                             {"points_so_far": F.col("pts")})
    flagged = running.join(champions, "race_year", "inner").withColumn(
        "is_champion", F.col("driverId") == F.col("champion_id"))
    per_race = flagged.groupBy("race_year", "raceId", "date", "champion_id").agg(
        F.max(F.when(~F.col("is_champion"), F.col("points_so_far"))).alias("rival_here"),
        F.max(F.when(F.col("is_champion"), F.col("points_so_far"))).alias("champion_here"),
        F.max("pts").alias("most_points"))
    carried = running_max(per_race, ["race_year"], "date", "raceId",
                          {"best_rival": F.col("rival_here"),
                           "champion_points": F.col("champion_here")})
    counted = running_totals(carried, ["race_year"], "date", "raceId",
                             {"available_so_far": F.col("most_points"), "races_so_far": F.lit(1)})
    seasons = per_race.groupBy("race_year").agg(
        F.sum("most_points").alias("available"), F.count(F.lit(1)).alias("races"))
    standing = counted.join(seasons, "race_year", "inner").select(
        "race_year", "champion_id", "raceId", "date",
        (F.col("races") - F.col("races_so_far")).alias("races_left"),
        (F.coalesce("champion_points", F.lit(0.0))
         - F.coalesce("best_rival", F.lit(0.0))).alias("lead"),
        (F.col("available") - F.col("available_so_far")).alias("still_available"))
    decided = standing.where(F.col("lead") > F.col("still_available"))
    first = decided.groupBy("race_year").agg(F.min_by(
        F.struct(F.col("raceId").alias("decider_race_id"), "races_left",
                 F.col("lead").alias("lead_points")),
        F.struct(F.col("date").isNull(), "date", "raceId")).alias("first"))
    return champions.join(first, "race_year", "left").select(
        "race_year", F.col("champion_id").cast("bigint").alias("champion_id"),
        F.col("first.decider_race_id").alias("decider_race_id"),
        F.col("first.races_left").cast("bigint").alias("races_left"),
        F.col("first.lead_points").alias("lead_points"))


def championship_decider_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return championship_decider(Feeds(spark, feed_dir))
