"""Records and careers: winners, career totals, speed records, circuits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.operators.extremes import rows_at_extreme
from chequered.operators.relational import distinct_values
from chequered.plans.common import unique_results
from chequered.plans.tables import Feeds


def race_winners(feeds: Feeds) -> DataFrame:
    """The classified winner(s) of every known race; a dead heat gives two rows."""
    winners = (feeds.results.where(F.col("position") == 1)
               .select("raceId", "driverId", "constructorId", "points")
               .dropDuplicates(["raceId", "driverId"]))
    races = feeds.races.select("raceId", F.col("year").alias("race_year"),
                               F.col("name").alias("race_name"))
    return winners.join(races, "raceId", "inner").select(
        F.col("raceId").alias("race_id"), "race_year", "race_name",
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "points")


def driver_career_totals(feeds: Feeds) -> DataFrame:
    """Starts, points, wins, podiums and first and last season per driver id.

    Results are reduced to one row per (driver, race) inside the race
    clustering, then summed per driver with partial aggregation, so a driver
    present in every race never gathers raw rows in one task.
    """
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    per_race = (unique_results(feeds)
                .join(races, "raceId", "left")
                .groupBy("driverId", "raceId")
                .agg(F.sum("points").alias("pts"),
                     F.max((F.col("position") == 1).cast("int")).alias("won"),
                     F.max(F.col("position").between(1, 3).cast("int")).alias("podium"),
                     F.first("race_year", ignorenulls=True).alias("race_year")))
    return per_race.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("points"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce(F.sum("podium"), F.lit(0)).cast("bigint").alias("podiums"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))


def fastest_lap_speed_records(feeds: Feeds) -> DataFrame:
    """Highest fastest-lap speed at each circuit and every car that reached it.

    Circuits are few, so the per-circuit maximum is aggregated partially and
    joined back as a small table; the results do not shuffle for it.
    """
    races = feeds.races.select("raceId", "circuitId", F.col("year").alias("race_year"))
    facts = (feeds.results.select("raceId", "driverId", "fastestLapSpeed")
             .where(F.col("fastestLapSpeed").isNotNull())
             .join(races, "raceId", "inner"))
    best = rows_at_extreme(facts, ["circuitId"], "fastestLapSpeed", "max", few_groups=True)
    return best.select(
        F.col("circuitId").alias("circuit_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "race_year",
        F.col("fastestLapSpeed").alias("speed")).dropDuplicates(
            ["circuit_id", "race_id", "driver_id"])


def youngest_winners(feeds: Feeds) -> DataFrame:
    """Each season's youngest race winner(s) and age in days on race day."""
    races = feeds.races.where(F.col("date").isNotNull()).select(
        "raceId", F.col("year").alias("race_year"), "date")
    drivers = feeds.drivers.where(F.col("dob").isNotNull()).select("driverId", "dob")
    wins = (feeds.results.where(F.col("position") == 1).select("raceId", "driverId")
            .join(races, "raceId", "inner").join(drivers, "driverId", "inner")
            .select("race_year", F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"),
                    F.datediff("date", "dob").alias("age_days")))
    youngest = rows_at_extreme(wins, ["race_year"], "age_days", "min", few_groups=True)
    return (youngest.dropDuplicates(["race_year", "race_id", "driver_id"])
            .select("race_year", "race_id", "driver_id", "age_days"))


def circuit_history(feeds: Feeds) -> DataFrame:
    """Races hosted, seasons spanned and distinct winners for every circuit."""
    races = feeds.races.select("raceId", "circuitId", "year")
    hosted = races.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("year").alias("first_season"), F.max("year").alias("last_season"))
    winners = (feeds.results.where(F.col("position") == 1).select("raceId", "driverId")
               .join(races, "raceId", "inner")
               .groupBy("circuitId").agg(F.countDistinct("driverId").alias("winners")))
    return (feeds.circuits.select("circuitId", "name")
            .join(hosted, "circuitId", "left").join(winners, "circuitId", "left")
            .select(F.col("circuitId").alias("circuit_id"), "name",
                    F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
                    "first_season", "last_season",
                    F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners")))


def results_deduplicated(feeds: Feeds) -> DataFrame:
    """One row per result id; copies of a result are identical, so any copy is kept."""
    return unique_results(feeds).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "position", F.col("positionText").alias("position_text"), "points", "laps",
        "milliseconds")


def driver_distinct_values(feeds: Feeds, column: str = "nationality") -> DataFrame:
    """Distinct values of one drivers column as text, NULL included."""
    return distinct_values(feeds.drivers, column)


# Jobs over raw feeds landed as Parquet under a folder.

def race_winners_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return race_winners(Feeds(spark, feed_dir))


def driver_career_totals_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_career_totals(Feeds(spark, feed_dir))


def fastest_lap_speed_records_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return fastest_lap_speed_records(Feeds(spark, feed_dir))


def youngest_winners_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return youngest_winners(Feeds(spark, feed_dir))


def circuit_history_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return circuit_history(Feeds(spark, feed_dir))


def results_deduplicated_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return results_deduplicated(Feeds(spark, feed_dir))


def distinct_values_job(spark: SparkSession, feed_dir: str,
                        column: str = "nationality") -> DataFrame:
    return driver_distinct_values(Feeds(spark, feed_dir), column)

