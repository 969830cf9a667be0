"""Shared preparation of the raw facts for the analytics jobs.

Facts are clustered by race: a race holds a bounded number of rows (one
field of cars, a few dozen laps each) however large the data grows, so
hash-partitioning on ``raceId`` spreads work evenly even when one driver or
team appears in every race.  Removing delivery repeats on a key that
includes ``raceId`` then needs no further shuffle, and later aggregations
or windows keyed by ``raceId`` (plus anything else) reuse the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.operators.relational import clustered, dedupe
from chequered.plans.tables import Feeds


def unique_results(feeds: Feeds) -> DataFrame:
    """Results with repeated deliveries removed (copies share ``resultId``)."""
    return dedupe(feeds.results, ["raceId", "resultId"], cluster_by=["raceId"])


def unique_laps(feeds: Feeds) -> DataFrame:
    """Lap times, one row per (race, driver, lap), clustered by race."""
    return dedupe(clustered(feeds.lap_times, "raceId"), ["raceId", "driverId", "lap"])


def unique_pit_stops(feeds: Feeds) -> DataFrame:
    """Pit stops, one row per (race, driver, stop)."""
    return dedupe(feeds.pit_stops, ["raceId", "driverId", "stop"], cluster_by=["raceId"])


def stops_of_race(stops: DataFrame) -> DataFrame:
    """Per race, its few pit stops as an array ``stops`` of driver and lap.

    Laps joined to it by race alone stay clustered as they are, while a join by
    race, driver and lap would shuffle them all again.
    """
    known = stops.where(F.col("driverId").isNotNull() & F.col("lap").isNotNull())
    return known.groupBy("raceId").agg(F.collect_set(F.struct("driverId", "lap")).alias("stops"))


def unique_qualifying(feeds: Feeds) -> DataFrame:
    """Qualifying entries, one row per ``qualifyId``."""
    return dedupe(feeds.qualifying, ["raceId", "qualifyId"], cluster_by=["raceId"])


def seasons(feeds: Feeds) -> DataFrame:
    """``raceId -> race_year`` for every known race."""
    return feeds.races.select("raceId", F.col("year").alias("race_year"))


def with_season(facts: DataFrame, feeds: Feeds) -> DataFrame:
    """Attach the season; facts of unknown races drop out."""
    return facts.join(seasons(feeds), "raceId", "inner")
