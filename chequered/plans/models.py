"""Learned and rated views of the racing data, built with Spark ML and DataFrames.

* ``points_finish_classifier`` - logistic regression predicting a points
  finish from facts known before the start.
* ``driver_skill_ratings`` - Elo ratings from pairwise race outcomes, updated
  race by race in calendar order with one rating period per season.
* ``lap_time_forecast`` - linear regression forecasting a car's next lap time
  from its earlier laps, its pit stops and the race's pace.

Every feature is a DataFrame aggregation, join or bounded window (one car in
one race), so the feature pipelines scale with the data; model fitting uses
Spark ML's distributed optimisers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.running import running_totals
from chequered.plans.common import (stops_of_race, unique_laps, unique_pit_stops, unique_qualifying,
                                    unique_results)
from chequered.plans.tables import Feeds
from chequered.session import new_work_dir

# Points-finish classifier -------------------------------------------------

TRAIN_LAST_SEASON = 2015


def points_finish_features(feeds: Feeds) -> DataFrame:
    """One row per eligible result with its label and pre-race features.

    Eligible: known race, non-NULL points, grid > 0.  Features use only the
    grid slot, the qualifying place (grid when absent), the season and
    earlier races: the driver's and team's points-finish rates in the
    previous season and the driver's rate in earlier races of this season
    (calendar order, computed with bounded running totals).
    """
    races = feeds.races.select("raceId", F.col("year").alias("race_year"), "date")
    results = unique_results(feeds).join(races, "raceId", "inner")
    quali = (unique_qualifying(feeds).where(F.col("position").isNotNull())
             .groupBy("raceId", "driverId").agg(F.min("position").alias("quali_position")))

    scored = results.where(F.col("points").isNotNull())
    in_points = (F.col("points") > 0).cast("double")
    driver_form = (scored.groupBy("driverId", (F.col("race_year") + 1).alias("race_year"))
                   .agg(F.avg(in_points).alias("driver_prev_rate")))
    team_form = (scored.groupBy("constructorId", (F.col("race_year") + 1).alias("race_year"))
                 .agg(F.avg(in_points).alias("team_prev_rate")))
    per_race = scored.groupBy("raceId", "driverId", "race_year", "date").agg(
        F.max(in_points).alias("scored_here"))
    season_so_far = running_totals(per_race, ["race_year", "driverId"], "date", "raceId",
                                   {"finishes": F.col("scored_here"), "starts": F.lit(1)})
    earlier = season_so_far.select(
        "raceId", "driverId",
        ((F.col("finishes") - F.col("scored_here")) / F.greatest(F.col("starts") - 1, F.lit(1)))
        .alias("season_rate"),
        (F.col("starts") - 1).cast("double").alias("season_starts"))

    rows = (scored.where(F.col("grid") > 0)
            .join(quali, ["raceId", "driverId"], "left")
            .join(earlier, ["raceId", "driverId"], "left")
            .join(driver_form, ["driverId", "race_year"], "left")
            .join(team_form, ["constructorId", "race_year"], "left"))
    grid = F.col("grid").cast("double")
    quali_place = F.coalesce(F.col("quali_position").cast("double"), grid)
    return rows.select(
        F.col("resultId").alias("result_id"), "race_year",
        (F.col("points") > 0).alias("label"),
        grid.alias("grid"), quali_place.alias("quali_place"),
        F.log(grid).alias("log_grid"), F.log(quali_place).alias("log_quali"),
        F.col("race_year").cast("double").alias("season"),
        F.coalesce("season_rate", F.lit(0.0)).alias("season_rate"),
        F.coalesce("season_starts", F.lit(0.0)).alias("season_starts"),
        F.coalesce("driver_prev_rate", F.lit(-1.0)).alias("driver_prev_rate"),
        F.col("driver_prev_rate").isNull().cast("double").alias("driver_new"),
        F.coalesce("team_prev_rate", F.lit(-1.0)).alias("team_prev_rate"),
        F.col("team_prev_rate").isNull().cast("double").alias("team_new"))


CLASSIFIER_FEATURES = ["grid", "quali_place", "log_grid", "log_quali", "season", "season_rate",
                       "season_starts", "driver_prev_rate", "driver_new", "team_prev_rate",
                       "team_new"]


def points_finish_classifier(feeds: Feeds, train_last_season: int = TRAIN_LAST_SEASON
                             ) -> DataFrame:
    """Train on seasons up to ``train_last_season``; score later seasons.

    Returns ``result_id, label, score`` with ``score`` the predicted
    probability of a points finish.
    """
    # Materialised once: the fit and the scoring both read it.
    data = points_finish_features(feeds).withColumn("y", F.col("label").cast("double")).checkpoint()
    train = data.where(F.col("race_year") <= train_last_season)
    test = data.where(F.col("race_year") > train_last_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=1e-4),
    ]).fit(train)
    scaler, classifier = model.stages[1], model.stages[2]
    weights = [c / s if s else 0.0 for c, s in zip(classifier.coefficients, scaler.std)]
    z = _linear(CLASSIFIER_FEATURES, weights, classifier.intercept)
    return test.select("result_id", "label", (1 / (1 + F.exp(-z))).alias("score"))


def _linear(features: list[str], weights: Iterable[float], intercept: float) -> Column:
    """A fitted linear model as a column, so that plans carry numbers and no model object."""
    return sum((F.col(name) * float(weight) for name, weight in zip(features, weights)),
               F.lit(float(intercept)))


# Skill ratings --------------------------------------------------------------

BASE_RATING = 1500.0
K_FACTOR = 32.0


def _race_deltas(rated: DataFrame, k_factor: float) -> DataFrame:
    """Elo change of every car in every race, from ``raceId, driverId, place, rating``.

    A car's score against each rival of the same race is 1 for finishing
    ahead, 0.5 level, 0 behind; its change is ``k / (n - 1)`` times the sum of
    score minus expected score.  The pairs stay inside one race, whose field
    is bounded.
    """
    a = rated.select("raceId", "driverId", F.col("place").alias("place_a"),
                     F.col("rating").alias("rating_a"))
    b = rated.select(F.col("raceId").alias("rival_race"), F.col("driverId").alias("rival"),
                     F.col("place").alias("place_b"), F.col("rating").alias("rating_b"))
    # Left join: a car alone in its race keeps a row, with no change.
    pairs = a.join(b, (F.col("raceId") == F.col("rival_race"))
                   & (F.col("driverId") != F.col("rival")), "left")
    score = (F.when(F.col("place_a") < F.col("place_b"), 1.0)
             .when(F.col("place_a") == F.col("place_b"), 0.5).otherwise(0.0))
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("rating_b") - F.col("rating_a")) / 400.0))
    rivals = F.count("rival")
    return pairs.groupBy("raceId", "driverId").agg(
        F.when(rivals > 0, F.lit(k_factor) * F.sum(F.when(F.col("rival").isNotNull(),
                                                         score - expected)) / rivals)
        .otherwise(F.lit(0.0)).alias("delta"),
        F.first("rating_a").alias("season_start"))


def _with_rating(cars: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    return (cars.join(ratings, keys, "left")
            .withColumn("rating", F.coalesce("rating", F.lit(BASE_RATING))))


def driver_skill_ratings(feeds: Feeds, work_dir: str, k_factor: float = K_FACTOR) -> DataFrame:
    """Elo ratings after every race a driver started, in calendar order.

    Seasons are rating periods: all races of a season are rated against the
    ratings held at the start of the season (so they run in parallel), and a
    driver's rating after each race is the season-start rating plus the
    changes of their races so far, by date then race id.  The next season
    starts from the season-end ratings.

    Only the season-end ratings are carried from season to season, one small
    job per season; the step count is the number of seasons and does not grow
    with the data.  Each season's starting ratings are written under
    ``work_dir`` (shared by the cluster) and read back, cutting the lineage
    between seasons.  The race-by-race history of all seasons is then
    computed in one parallel pass.  Returns ``race_id, driver_id, race_year,
    season_races, rating_before, rating_after``, where ``season_races`` counts
    the driver's races of the season so far.
    """
    spark = feeds.races.sparkSession
    root = work_dir.rstrip("/")
    races = feeds.races.select("raceId", F.col("year").alias("race_year"), "date")
    cars = (unique_results(feeds).where(F.col("driverId").isNotNull())
            .groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("place"))
            .join(races, "raceId", "inner"))
    # Stored by season, so that each step below reads its own season only.
    cars.repartition("race_year").write.partitionBy("race_year").parquet(f"{root}/cars")
    cars = spark.read.parquet(f"{root}/cars")
    years = [r.race_year for r in cars.select("race_year").distinct()
             .orderBy("race_year").collect()]
    start_schema = "driverId BIGINT, rating DOUBLE"
    ratings = spark.createDataFrame([], start_schema)
    for year in years:
        ratings.write.parquet(f"{root}/start/race_year={year}")
        ratings = spark.read.schema(start_schema).parquet(f"{root}/start/race_year={year}")
        season_cars = cars.where(F.col("race_year") == year).select("raceId", "driverId", "place")
        deltas = _race_deltas(_with_rating(season_cars, ratings, ["driverId"]), k_factor)
        season_end = deltas.groupBy("driverId").agg(
            (F.first("season_start") + F.sum("delta")).alias("season_end"))
        ratings = (ratings.join(season_end, "driverId", "full")
                   .select("driverId", F.coalesce("season_end", "rating").alias("rating")))
    starts = spark.read.schema(f"{start_schema}, race_year INT").parquet(f"{root}/start")
    deltas = _race_deltas(_with_rating(cars, starts, ["race_year", "driverId"]), k_factor)
    calendar = cars.select("raceId", "race_year", "date").distinct()
    steps = running_totals(deltas.join(calendar, "raceId"), ["race_year", "driverId"], "date",
                           "raceId", {"season_change": F.col("delta"), "season_races": F.lit(1)})
    return steps.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "race_year",
        F.col("season_races").cast("int").alias("season_races"),
        (F.col("season_start") + F.col("season_change") - F.col("delta")).alias("rating_before"),
        (F.col("season_start") + F.col("season_change")).alias("rating_after"))


# Lap-time forecast -----------------------------------------------------------

FORECAST_FEATURES = ["prev_ms", "prev3_ms", "best_so_far", "race_pace", "lap_f", "out_lap",
                     "stops_before"]


def lap_forecast_features(feeds: Feeds) -> DataFrame:
    """Per timed lap from the second on: target and features from earlier laps only.

    Features: previous lap time, mean of the three previous laps, best lap so
    far, the race's median lap time on the previous lap (its pace), lap
    number, whether the car pitted at the end of the previous lap (so this is
    its out-lap) and how many stops it made before this lap.
    """
    laps = unique_laps(feeds).where(F.col("milliseconds").isNotNull()).select(
        "raceId", "driverId", "lap", F.col("milliseconds").cast("double").alias("ms"))
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    lagged = laps.select(
        "raceId", "driverId", "lap", "ms",
        F.lag("ms", 1).over(car).alias("prev_ms"),
        F.avg("ms").over(car.rowsBetween(-3, -1)).alias("prev3_ms"),
        F.min("ms").over(car.rowsBetween(Window.unboundedPreceding, -1)).alias("best_so_far"))
    # A race has few laps and stops.  Joined by race alone, they leave the laps clustered as they are.
    pace = (laps.where(F.col("lap").isNotNull()).groupBy("raceId", "lap")
            .agg(F.percentile_approx("ms", 0.5, 1000).alias("race_pace"))
            .groupBy("raceId").agg(F.map_from_entries(F.collect_list(F.struct("lap", "race_pace"))).alias("paces")))
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    own_stops = F.transform(F.filter(F.col("stops"), lambda stop: stop["driverId"] == F.col("driverId")),
                            lambda stop: stop["lap"])
    rows = (lagged.where(F.col("lap") >= 2)
            .join(pace, "raceId", "left")
            .join(stops_of_race(unique_pit_stops(feeds)), "raceId", "left")
            .join(races, "raceId", "inner")
            .withColumns({"race_pace": F.try_element_at("paces", F.col("lap") - 1), "stop_laps": own_stops}))
    out_lap = F.when(F.array_contains("stop_laps", F.col("lap") - 1), F.lit(1.0))
    stops_before = F.size(F.filter(F.coalesce("stop_laps", F.array().cast("array<int>")),
                                   lambda x: x < F.col("lap")))
    return rows.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "race_year", F.col("ms").alias("actual_ms"), "prev_ms",
        F.coalesce("prev3_ms", "prev_ms").alias("prev3_ms"), "best_so_far",
        F.coalesce("race_pace", "prev_ms").alias("race_pace"),
        F.col("lap").cast("double").alias("lap_f"),
        F.coalesce(out_lap, F.lit(0.0)).alias("out_lap"),
        stops_before.cast("double").alias("stops_before")
    ).where(F.col("prev_ms").isNotNull())


def lap_time_forecast(feeds: Feeds, train_last_season: int = TRAIN_LAST_SEASON) -> DataFrame:
    """Forecast each lap time of later seasons from a model fit on earlier ones.

    The fit uses the Huber loss, so that stoppages, which no pre-lap fact can
    foresee, pull little on it.  Returns ``race_id, driver_id, lap, race_year,
    actual_ms, forecast_ms, previous_ms`` for every scored lap; the previous
    lap time is the naive forecast to compare against.
    """
    # Materialised once: the fit and the scoring both read it.
    data = lap_forecast_features(feeds).checkpoint()
    train = data.where(F.col("race_year") <= train_last_season)
    test = data.where(F.col("race_year") > train_last_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual_ms", loss="huber",
                         maxIter=100),
    ]).fit(train)
    fitted = model.stages[1]
    forecast = _linear(FORECAST_FEATURES, fitted.coefficients, fitted.intercept)
    return test.select("race_id", "driver_id", "lap", "race_year", "actual_ms",
                       forecast.alias("forecast_ms"), F.col("prev_ms").alias("previous_ms"))


# Jobs over raw feeds landed as Parquet under a folder.

def points_finish_classifier_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return points_finish_classifier(Feeds(spark, feed_dir))


def driver_skill_ratings_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_skill_ratings(Feeds(spark, feed_dir), new_work_dir(spark, "skill_ratings"))


def lap_time_forecast_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lap_time_forecast(Feeds(spark, feed_dir))
