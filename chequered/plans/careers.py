"""Careers: who drove for whom and when, and what the driver and the car each contribute."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.plans.common import unique_results, with_season
from chequered.plans.tables import Feeds
from chequered.session import new_work_dir

# Team history ----------------------------------------------------------------


def driver_team_history(feeds: Feeds) -> DataFrame:
    """Each driver's successive spells with a team, numbered from 1.

    A spell is a longest run of results with one team, in the order of season,
    race date (undated last), race id and result id.  Returning to an earlier
    team starts a new spell; missed races and seasons don't end one.

    """
    return _spells(feeds).select(
        F.col("driverId").alias("driver_id"), F.col("run").alias("spell"),
        F.col("constructorId").alias("constructor_id"),
        F.col("first.raceId").alias("first_race_id"), F.col("last.raceId").alias("last_race_id"),
        F.col("first.season").alias("first_season"), F.col("last.season").alias("last_season"),
        "results")


def _spells(feeds: Feeds) -> DataFrame:
    """Spells with their first and last result and the dates of their races.

    Runs are found in two steps, within each day and then over a driver's days,
    so that no window holds every result of a driver who enters every race.
    """
    races = feeds.races.select("raceId", F.col("year").alias("season"), "date")
    results = (unique_results(feeds).select("raceId", "resultId", "driverId", "constructorId")
               .join(races, "raceId", "inner"))
    at = F.struct("season", F.col("date").isNull().alias("undated"), "date", "raceId", "resultId")
    rows = results.select("driverId", "constructorId", at.alias("first"), at.alias("last"),
                          F.lit(1).alias("results"), F.col("date").alias("first_date"),
                          F.col("date").alias("last_date"))
    day = ["driverId", "first.season", "first.date"]
    daily = _merge_runs(rows, day)
    return _merge_runs(daily, ["driverId"])


def _merge_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbouring runs of one team inside each ``within`` group and number them."""
    keyed = runs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(within)],
                        "driverId", "constructorId", "first", "last", "results", "first_date", "last_date")
    keys = [f"k{i}" for i in range(len(within))]
    ordered = Window.partitionBy(*keys).orderBy("first")
    same_team = (F.lag("first").over(ordered).isNotNull()
                 & F.lag("constructorId").over(ordered).eqNullSafe(F.col("constructorId")))
    numbered = (keyed.withColumn("starts", F.when(same_team, 0).otherwise(1))
                .withColumn("run", F.sum("starts").over(ordered).cast("int")))
    return numbered.groupBy(*keys, "driverId", "constructorId", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("results").alias("results"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))


def team_colleagues(feeds: Feeds) -> DataFrame:
    """How many other drivers were with the same team during each spell, by its first and last date.

    Spells meet in the years they share, so those of a team that lie apart in time
    are never compared.  Spells without a dated race are left out.
    """
    spells = _spells(feeds).where("first_date IS NOT NULL").select(
        F.col("driverId").alias("driver_id"), F.col("run").alias("spell"),
        F.col("constructorId").alias("constructor_id"), "first_date", "last_date")
    yearly = spells.withColumn("year", F.explode(F.sequence(F.year("first_date"), F.year("last_date"))))
    own, other = yearly.alias("own"), yearly.alias("other")
    together = ((F.col("own.constructor_id") == F.col("other.constructor_id")) & (F.col("own.year") == F.col("other.year"))
                & (F.col("own.driver_id") != F.col("other.driver_id"))
                & (F.col("own.first_date") <= F.col("other.last_date"))
                & (F.col("other.first_date") <= F.col("own.last_date")))
    met = (own.join(other, together).groupBy("own.driver_id", "own.spell")
           .agg(F.count_distinct("other.driver_id").alias("colleagues")))
    return spells.join(met, ["driver_id", "spell"], "left").select(
        *spells.columns, F.coalesce("colleagues", F.lit(0)).alias("colleagues"))


def team_colleagues_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return team_colleagues(Feeds(spark, feed_dir))


# Driver and car effects --------------------------------------------------------

# Bound on the distance of the car effects from the exact solution.
TOLERANCE = 1e-5


def driver_and_car_effects(feeds: Feeds, work_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """How much of the finishing places is due to the driver and how much to the car.

    A result's place is ``positionOrder`` over the size of its race's field,
    less the mean of all results.  It is explained as the sum of a number for
    the driver's whole career and one for the car (a team in a season), by
    least squares with both sets of numbers squared as penalty.  Lower is better.

    Given the car effects, each driver's effect follows in closed form, so only
    the cars are searched, by conjugate gradients.  There are at most seasons
    times teams of them, whatever the number of races and drivers, so their
    effects fit on the driver; each step is one pass over the drivers, stored once
    under ``work_dir`` as one row each with results and places per car.  The
    penalty makes the residual's length a bound on the error, which is the stop
    rule.
    """
    spark = feeds.races.sparkSession
    root = work_dir.rstrip("/")
    results = with_season(unique_results(feeds).select(
        "raceId", "driverId", "constructorId", "positionOrder"), feeds)
    field = Window.partitionBy("raceId")
    places = results.withColumn("q", F.col("positionOrder") / F.count(F.lit(1)).over(field))
    (places.groupBy("race_year", "constructorId", "driverId")
     .agg(F.count(F.lit(1)).alias("results"), F.sum("q").alias("q"))
     .write.parquet(f"{root}/entries"))
    entries = spark.read.parquet(f"{root}/entries")
    mean = entries.agg(F.sum("q") / F.greatest(F.sum("results"), F.lit(1))).first()[0] or 0.0
    cars = entries.select("race_year", "constructorId").distinct().toPandas()
    cars["car"] = np.arange(len(cars))
    car_schema = "race_year INT, constructorId BIGINT, car INT"
    numbered = (entries.join(_frame(spark, cars, car_schema), ["race_year", "constructorId"])
                .withColumn("y", F.col("q") - F.col("results") * mean))
    (numbered.groupBy("driverId")
     .agg(F.collect_list(F.struct("car", "results", "y")).alias("drives"))
     .select(F.col("drives.car").alias("cars"), F.col("drives.results").alias("results"),
             F.col("drives.y").alias("y"))
     .write.parquet(f"{root}/drivers"))
    drivers = spark.read.parquet(f"{root}/drivers")
    cars["car_effect"] = _car_effects(drivers, len(cars), tolerance)

    rated = numbered.join(_frame(spark, cars[["car", "car_effect"]], "car INT, car_effect DOUBLE"),
                          "car")
    by_driver = rated.groupBy("driverId").agg(
        (F.sum(F.col("y") - F.col("results") * F.col("car_effect")) / (F.sum("results") + 1))
        .alias("driver_effect"))
    return rated.join(by_driver, "driverId").select(
        "race_year", F.col("constructorId").alias("constructor_id"),
        F.col("driverId").alias("driver_id"), "results", "driver_effect", "car_effect")


def _frame(spark: SparkSession, rows: pd.DataFrame, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows.itertuples(index=False, name=None)), schema)


def _car_effects(drivers: DataFrame, cars: int, tolerance: float) -> np.ndarray:
    """Conjugate gradients for the car effects, scaled by the cars' results."""
    effects = np.zeros(cars)
    target, weight = _unexplained(drivers, effects)
    residual, scale = target.copy(), 1.0 / (weight + 1.0)
    step = scale * residual
    size = residual @ (scale * residual)
    while np.linalg.norm(residual) > tolerance:
        image = target - _unexplained(drivers, step)[0]
        length = size / (step @ image)
        effects += length * step
        residual -= length * image
        previous, size = size, residual @ (scale * residual)
        step = scale * residual + (size / previous) * step
    return effects


def _unexplained(drivers: DataFrame, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per car: what its effect leaves unexplained once every driver's effect fits, and results."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, weight = np.zeros(len(effects)), np.zeros(len(effects))
        for batch in batches:
            for car, results, y in zip(batch["cars"], batch["results"], batch["y"]):
                rest = y - results * effects[car]
                left[car] += rest - results * (rest.sum() / (results.sum() + 1.0))
                weight[car] += results
        used = np.flatnonzero(weight)
        yield pd.DataFrame({"car": used, "rest": left[used], "results": weight[used]})

    sums = (drivers.mapInPandas(per_task, "car INT, rest DOUBLE, results DOUBLE")
            .groupBy("car").agg(F.sum("rest").alias("rest"), F.sum("results").alias("results"))
            .toPandas())
    left, weight = -effects, np.zeros(len(effects))
    left[sums["car"]] += sums["rest"]
    weight[sums["car"]] = sums["results"]
    return left, weight


# Jobs over raw feeds landed as Parquet under a folder.

def driver_team_history_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_team_history(Feeds(spark, feed_dir))


def driver_and_car_effects_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_and_car_effects(Feeds(spark, feed_dir), new_work_dir(spark, "effects"))
