"""Presentation reports: the wide results table and the championships.

``race_results`` denormalises a result with its race, circuit, driver and
team; the standings aggregate it per season and rank within the season.
The standings aggregate before ranking, so the window that ranks a season
sees one row per driver (or team), never the raw results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.functions.columns import run_time_column
from chequered.operators.relational import (rank_within, sort_by, standings_order,
                                            star_join, totals_and_wins, where_equal)
from chequered.plans.tables import RacingTables, landed
from chequered.session import new_work_dir
from chequered.sources import readers, writers
from chequered.sources.versions import VersionedDataset

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "created_date",
]
RACE_RESULTS_SCHEMA = (
    "race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
    "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
    "grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, "
    "created_date TIMESTAMP"
)
DRIVER_STANDINGS_COLUMNS = [
    "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank",
]
CONSTRUCTOR_STANDINGS_COLUMNS = ["race_year", "team", "total_points", "wins", "rank"]


def race_results(t: RacingTables, run_time: dt.datetime | None = None) -> DataFrame:
    """One row per result whose race, circuit, driver and team all exist.

    Each side is narrowed and renamed before joining, so no column names
    clash.  The fixed-size dimensions (circuits, teams) fall under the
    broadcast threshold; races and drivers grow with the data and are left
    to the planner, which can re-plan at runtime from actual sizes.
    """
    races = t.races.select(
        "race_id", "race_year", "circuit_id",
        F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"))
    circuits = t.circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    race_dim = races.join(circuits, "circuit_id", "inner").drop("circuit_id")
    drivers = t.drivers.select(
        "driver_id", F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"))
    teams = t.constructors.select("constructor_id", F.col("name").alias("team"))
    facts = t.results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position")
    wide = star_join(facts, [(race_dim, "race_id"), (drivers, "driver_id"),
                             (teams, "constructor_id")])
    return wide.select(*RACE_RESULTS_COLUMNS[:-1],
                       run_time_column(run_time).alias("created_date"))


def driver_standings(wide: DataFrame) -> DataFrame:
    """Season points and wins per driver name, nationality and team, ranked per season."""
    totals = totals_and_wins(
        wide, ["race_year", "driver_name", "driver_nationality", "team"])
    return rank_within(totals, ["race_year"], standings_order()).select(
        *DRIVER_STANDINGS_COLUMNS)


def constructor_standings(wide: DataFrame) -> DataFrame:
    """Season points and wins per team name, ranked per season."""
    totals = totals_and_wins(wide, ["race_year", "team"])
    return rank_within(totals, ["race_year"], standings_order()).select(
        *CONSTRUCTOR_STANDINGS_COLUMNS)


def race_classification(wide: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race (all races of that name in the season), most points first.

    Ties on points are broken by finishing position, then driver name, NULLs last.
    """
    rows = where_equal(wide, race_year=year, race_name=race_name)
    return sort_by(rows, [F.col("points").desc_nulls_last(),
                          F.col("position").asc_nulls_last(),
                          F.col("driver_name").asc_nulls_last()])


def season(standings: DataFrame, year: int) -> DataFrame:
    """The published standings of one season, ranks unchanged."""
    return standings.where(F.col("race_year") == F.lit(year))


def championship_leaders(standings: DataFrame) -> DataFrame:
    """The rank-one rows of each season (several on a full tie)."""
    return standings.where(F.col("rank") == 1)


def team_results(t: RacingTables, team: str | None = None) -> DataFrame:
    """Every result whose team exists, with the team's id, nationality and name.

    Races and drivers are not checked.  With ``team`` only that exact name remains;
    the filter reaches the teams scan and the join then prunes the results.
    """
    teams = t.constructors.select("constructor_id", "nationality",
                                  F.col("name").alias("team"))
    teams = where_equal(teams, team=team)
    facts = t.results.select("constructor_id", "position", "points")
    return facts.join(teams, "constructor_id", "inner").select(
        "constructor_id", "nationality", "team", "position", "points")


def team_all_time_points(t: RacingTables, team: str | None = None) -> DataFrame:
    """All-time points per team name (teams sharing a name merge), unranked."""
    return (team_results(t, team).groupBy("team")
            .agg(F.sum("points").alias("points")))


def publish_reports(spark: SparkSession, t: RacingTables, presentation_root: str,
                    run_time: dt.datetime | None = None,
                    race_results_by_season: bool = False, versioned: bool = False) -> DataFrame:
    """Rebuild and store race_results, driver_standings and constructor_standings.

    The standings read the stored race_results, so the joins run once.  Each
    table is replaced whole; the result lists each table with its row count.
    With ``race_results_by_season`` the wide table is stored in one folder
    per season, so readers filtering on a season skip the other folders.  With
    ``versioned`` the tables are :class:`~chequered.sources.versions.VersionedDataset`:
    readers see the old table until the new one is complete.
    """
    def store(report: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        path = f"{presentation_root.rstrip('/')}/{name}"
        if versioned:
            dataset = VersionedDataset(spark, path, partition_by)
            dataset.publish(report)
            return dataset.read()
        writers.write_dataset(report, path, partition_by)
        return readers.read_parquet(spark, path, report.schema).select(*report.columns)

    wide = store(race_results(t, run_time), "race_results", "race_year" if race_results_by_season else None)
    stored = {"race_results": wide, "driver_standings": store(driver_standings(wide), "driver_standings"),
              "constructor_standings": store(constructor_standings(wide), "constructor_standings")}
    return spark.createDataFrame([(name, table.count()) for name, table in stored.items()],
                                 "dataset string, rows bigint")


# Jobs over raw feeds landed as Parquet under a folder.

def store_report(spark: SparkSession, report: DataFrame, name: str,
                 presentation_root: str | None = None) -> DataFrame:
    """Replace the presentation table ``name`` whole and return what is stored.

    Without ``presentation_root`` it goes to a fresh folder of the shared root.
    """
    root = presentation_root or new_work_dir(spark, "presentation")
    path = f"{root.rstrip('/')}/{name}"
    writers.write_dataset(report, path)
    return readers.read_parquet(spark, path, report.schema).select(*report.columns)


def race_results_job(spark: SparkSession, feed_dir: str,
                     presentation_root: str | None = None) -> DataFrame:
    return store_report(spark, race_results(landed(spark, feed_dir)), "race_results",
                        presentation_root)


def driver_standings_job(spark: SparkSession, feed_dir: str,
                         presentation_root: str | None = None) -> DataFrame:
    return store_report(spark, driver_standings(race_results(landed(spark, feed_dir))),
                        "driver_standings", presentation_root)


def constructor_standings_job(spark: SparkSession, feed_dir: str,
                              presentation_root: str | None = None) -> DataFrame:
    return store_report(spark, constructor_standings(race_results(landed(spark, feed_dir))),
                        "constructor_standings", presentation_root)


def race_classification_job(spark: SparkSession, feed_dir: str, year: int = 2020,
                            race_name: str = "Estrava Grand Prix") -> DataFrame:
    return race_classification(race_results(landed(spark, feed_dir)), year, race_name)


def season_driver_standings_job(spark: SparkSession, feed_dir: str,
                                year: int = 2020) -> DataFrame:
    return season(driver_standings(race_results(landed(spark, feed_dir))), year)


def season_constructor_standings_job(spark: SparkSession, feed_dir: str,
                                     year: int = 2020) -> DataFrame:
    return season(constructor_standings(race_results(landed(spark, feed_dir))), year)


def championship_leaders_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return championship_leaders(driver_standings(race_results(landed(spark, feed_dir))))


def team_results_job(spark: SparkSession, feed_dir: str, team: str | None = None) -> DataFrame:
    return team_results(landed(spark, feed_dir), team)


def team_all_time_points_job(spark: SparkSession, feed_dir: str,
                             team: str | None = None) -> DataFrame:
    return team_all_time_points(landed(spark, feed_dir), team)


def publish_reports_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the three presentation tables into a fresh folder of the shared root."""
    return publish_reports(spark, landed(spark, feed_dir),
                           new_work_dir(spark, "presentation"))
