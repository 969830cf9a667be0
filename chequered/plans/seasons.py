"""Season-level analytics over results and races.

Aggregations run with Spark's partial (map-side) aggregation, so a season or
a driver that holds a large share of the rows still moves only one partial
row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.operators.relational import rank_within, standings_order, totals_and_wins
from chequered.operators.running import running_totals
from chequered.plans import reports
from chequered.plans.common import unique_results, with_season
from chequered.plans.tables import Feeds, landed


def standings_by_id(feeds: Feeds, key: str, out_key: str) -> DataFrame:
    """Season points, wins and rank per id, counting repeats as the standings do."""
    facts = with_season(feeds.results.select("raceId", key, "points", "position"), feeds)
    totals = totals_and_wins(facts.withColumnRenamed(key, out_key), ["race_year", out_key])
    return rank_within(totals, ["race_year"], standings_order()).select(
        "race_year", out_key, "total_points", "wins", "rank")


def driver_standings_by_id(feeds: Feeds) -> DataFrame:
    """Driver standings per driver id: namesakes stay apart, team changes do not split."""
    return standings_by_id(feeds, "driverId", "driver_id")


def constructor_standings_by_id(feeds: Feeds) -> DataFrame:
    """Team standings per team id: teams sharing a name stay apart."""
    return standings_by_id(feeds, "constructorId", "constructor_id")


# Points for the first ten places, whatever the season.
ERA_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def era_normalised_standings(feeds: Feeds) -> DataFrame:
    """Season driver standings with one points scale for every era.

    Every result of a known race scores by its position; the feed's own points
    are ignored, so drivers of different eras can be compared.
    """
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    scale = F.array(*[F.lit(points) for points in ERA_POINTS])
    placed = F.col("position").between(1, len(ERA_POINTS))
    totals = (unique_results(feeds).join(races, "raceId")
              .groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("raceId").alias("races"),
        F.sum(F.when(placed, F.get(scale, F.col("position") - 1)).otherwise(0)).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins")))
    ranked = rank_within(totals, ["race_year"], ["total_points", "wins"])
    return ranked.select("race_year", "driver_id", "races", "total_points",
                         (F.col("total_points") / F.col("races")).alias("points_per_race"), "wins",
                         F.col("rank").cast("int").alias("rank"))


def points_by_nationality_season(wide: DataFrame) -> DataFrame:
    """Points, wins and distinct drivers per season and driver nationality."""
    return wide.groupBy("race_year", "driver_nationality").agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.countDistinct("driver_name").alias("drivers"))


def constructor_points_share(team_standings: DataFrame) -> DataFrame:
    """Each team's share of the season's points.

    Season totals come from a partial aggregation joined back (one row per
    season), not from a window holding every team of a season.
    """
    totals = team_standings.groupBy("race_year").agg(
        F.sum("total_points").alias("__season_total"))
    season_total = F.col("__season_total")
    share = F.when((season_total != 0) & F.col("total_points").isNotNull(),
                   F.col("total_points") / season_total)
    return (team_standings.join(totals, "race_year", "left")
            .select("race_year", "team", "total_points", share.alias("share")))


def standings_reconciliation(wide: DataFrame, driver_table: DataFrame,
                             team_table: DataFrame) -> DataFrame:
    """Per season, compare points and wins of the wide table and both standings."""
    source = wide.groupBy("race_year").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("source_points"),
        F.count_if(F.col("position") == 1).alias("source_wins"))
    drivers = driver_table.groupBy("race_year").agg(
        F.coalesce(F.sum("total_points"), F.lit(0.0)).alias("driver_points"),
        F.coalesce(F.sum("wins"), F.lit(0)).alias("driver_wins"))
    teams = team_table.groupBy("race_year").agg(
        F.coalesce(F.sum("total_points"), F.lit(0.0)).alias("team_points"),
        F.coalesce(F.sum("wins"), F.lit(0)).alias("team_wins"))
    joined = source.join(drivers, "race_year", "left").join(teams, "race_year", "left")
    filled = joined.select(
        "race_year", "source_points",
        F.coalesce("driver_points", F.lit(0.0)).alias("driver_points"),
        F.coalesce("team_points", F.lit(0.0)).alias("team_points"),
        "source_wins",
        F.coalesce("driver_wins", F.lit(0)).cast("bigint").alias("driver_wins"),
        F.coalesce("team_wins", F.lit(0)).cast("bigint").alias("team_wins"))
    consistent = ((F.abs(F.col("source_points") - F.col("driver_points")) <= 1e-6)
                  & (F.abs(F.col("source_points") - F.col("team_points")) <= 1e-6)
                  & (F.col("source_wins") == F.col("driver_wins"))
                  & (F.col("source_wins") == F.col("team_wins")))
    return filled.withColumn("consistent", consistent)


def season_points_progression(feeds: Feeds) -> DataFrame:
    """Running season points and races started after each race, in calendar order.

    Points are first summed per (race, driver); the running totals are then
    taken per day and within a day (see :mod:`chequered.operators.running`),
    so a driver who enters every race never puts a whole season in one task.
    """
    races = feeds.races.select("raceId", F.col("year").alias("race_year"), "date")
    per_race = (unique_results(feeds)
                .groupBy("raceId", "driverId")
                .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0)).cast("double")).alias("pts"))
                .join(races, "raceId", "inner"))
    running = running_totals(per_race, ["race_year", "driverId"], "date", "raceId",
                             {"season_points": F.col("pts"), "races_so_far": F.lit(1)})
    return running.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "race_year",
        "season_points", F.col("races_so_far").cast("bigint").alias("races_so_far"))


def season_calendar(feeds: Feeds) -> DataFrame:
    """Races, circuits used and first and last race date per season."""
    return feeds.races.groupBy(F.col("year").alias("race_year")).agg(
        F.count(F.lit(1)).alias("races"),
        F.countDistinct("circuitId").alias("circuits"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def approx_distinct_drivers_per_season(feeds: Feeds, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per season (HyperLogLog++, relative error ``rsd``)."""
    facts = with_season(feeds.results.select("raceId", "driverId")
                        .where(F.col("driverId").isNotNull()), feeds)
    return facts.groupBy("race_year").agg(
        F.approx_count_distinct("driverId", rsd).alias("drivers"))


def driver_team_changes(feeds: Feeds) -> DataFrame:
    """Driver seasons with results for two or more teams."""
    facts = with_season(feeds.results.select("raceId", "driverId", "constructorId")
                        .where(F.col("constructorId").isNotNull()), feeds)
    per_season = facts.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("constructorId").alias("teams"),
        F.countDistinct("raceId").alias("races"))
    return per_season.where(F.col("teams") >= 2)


def team_reliability_by_season(feeds: Feeds) -> DataFrame:
    """Share of each team's starts per season that ended unclassified."""
    facts = with_season(unique_results(feeds).select("raceId", "constructorId", "position")
                        .where(F.col("constructorId").isNotNull()), feeds)
    counts = facts.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position").isNull()).alias("unclassified"))
    return counts.withColumn("unclassified_share",
                             F.col("unclassified") / F.col("starts"))


def places_gained_by_driver_season(feeds: Feeds) -> DataFrame:
    """Mean and best places gained from grid to finish per driver and season."""
    facts = with_season(
        unique_results(feeds).select("raceId", "driverId", "grid", "position")
        .where(F.col("position").isNotNull() & (F.col("grid") > 0)), feeds)
    gain = F.col("grid") - F.col("position")
    return facts.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("classified_starts"),
        F.avg(gain).alias("avg_places_gained"),
        F.max(gain).alias("best_gain"))


def team_form(feeds: Feeds, races_back: int = 5) -> DataFrame:
    """Each team's points in every race it entered and over its previous races.

    ``form_points`` sums the team's points over its previous ``races_back``
    races (calendar order across seasons, NULL points as 0) and
    ``races_counted`` says how many there were.  A rolling window over a
    team's whole history would put the busiest team in one task, so the
    form is the difference of two running totals: the team's total before
    this race minus its total ``races_back`` races earlier, found by joining
    on (team, race ordinal), which spreads evenly.
    """
    races = feeds.races.select("raceId", F.col("year").alias("race_year"), "date")
    per_race = (unique_results(feeds).where(F.col("constructorId").isNotNull())
                .groupBy("raceId", "constructorId")
                .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0)).cast("double"))
                     .alias("race_points"))
                .join(races, "raceId", "inner"))
    running = running_totals(per_race, ["constructorId"], "date", "raceId",
                             {"total": F.col("race_points"), "ordinal": F.lit(1)})
    shifted = [
        running.select("constructorId", (F.col("ordinal") + lag).alias("ordinal"),
                       F.col("total").alias(name))
        for lag, name in ((1, "before"), (races_back + 1, "window_start"))
    ]
    form = (running.join(shifted[0], ["constructorId", "ordinal"], "left")
            .join(shifted[1], ["constructorId", "ordinal"], "left"))
    return form.select(
        F.col("raceId").alias("race_id"), F.col("constructorId").alias("constructor_id"),
        "race_year", "race_points",
        (F.coalesce("before", F.lit(0.0)) - F.coalesce("window_start", F.lit(0.0)))
        .alias("form_points"),
        F.least(F.col("ordinal") - 1, F.lit(races_back)).cast("bigint").alias("races_counted"))


# Jobs over raw feeds landed as Parquet under a folder.

def driver_standings_by_id_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_standings_by_id(Feeds(spark, feed_dir))


def era_normalised_standings_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return era_normalised_standings(Feeds(spark, feed_dir))


def constructor_standings_by_id_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return constructor_standings_by_id(Feeds(spark, feed_dir))


def points_by_nationality_season_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return points_by_nationality_season(reports.race_results(landed(spark, feed_dir)))


def constructor_points_share_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return constructor_points_share(
        reports.constructor_standings(reports.race_results(landed(spark, feed_dir))))


def standings_reconciliation_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    wide = reports.race_results(landed(spark, feed_dir))
    return standings_reconciliation(wide, reports.driver_standings(wide),
                                    reports.constructor_standings(wide))


def season_points_progression_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return season_points_progression(Feeds(spark, feed_dir))


def team_form_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return team_form(Feeds(spark, feed_dir))


def season_calendar_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return season_calendar(Feeds(spark, feed_dir))


def approx_distinct_drivers_per_season_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_distinct_drivers_per_season(Feeds(spark, feed_dir))


def driver_team_changes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_team_changes(Feeds(spark, feed_dir))


def team_reliability_by_season_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return team_reliability_by_season(Feeds(spark, feed_dir))


def places_gained_by_driver_season_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return places_gained_by_driver_season(Feeds(spark, feed_dir))

