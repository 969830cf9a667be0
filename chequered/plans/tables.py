"""Access to the conformed racing tables, whatever their storage layout.

Reports take conformed (snake_case) frames.  They can come from

* the processed zone written by the ingest jobs (``from_processed``), or
* raw feeds landed as Parquet files ``<root>/<name>.parquet``, conformed on
  the fly with the same specs the ingest jobs use (``from_landed``).

Frames are lazy: nothing is read until a report runs, and Catalyst prunes
every scan to the columns that report needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chequered.plans.datasets import SPECS, conform, read_landed, read_processed
from chequered.sources.readers import read_parquet
from chequered.sources.schemas import RAW_SCHEMAS


class RacingTables:
    """The eight conformed datasets, built on first use."""

    def __init__(self, loader):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_landed(cls, spark: SparkSession, root: str, label: str = "",
                    run_time: dt.datetime | None = None) -> "RacingTables":
        def load(name: str) -> DataFrame:
            spec = SPECS[name]
            return conform(spec, read_landed(spark, spec, root), label, run_time)
        return cls(load)

    @classmethod
    def from_processed(cls, spark: SparkSession, processed_root: str) -> "RacingTables":
        return cls(lambda name: read_processed(spark, SPECS[name], processed_root))

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "RacingTables":
        return cls(lambda name: frames[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    circuits = property(lambda self: self["circuits"])
    races = property(lambda self: self["races"])
    constructors = property(lambda self: self["constructors"])
    drivers = property(lambda self: self["drivers"])
    results = property(lambda self: self["results"])
    pit_stops = property(lambda self: self["pit_stops"])
    lap_times = property(lambda self: self["lap_times"])
    qualifying = property(lambda self: self["qualifying"])


def landed(spark: SparkSession, root: str) -> RacingTables:
    """Conformed tables over raw feeds landed as Parquet under ``root``."""
    return RacingTables.from_landed(spark, root)


class Feeds:
    """Raw feeds (camelCase, every field as delivered) landed as Parquet.

    Analytics that need fields the processed datasets drop (race ``date``,
    ``statusId``) or that validate the feed as sent read these frames.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_parquet(
                self._spark, f"{self._root.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name])
        return self._frames[name]

    circuits = property(lambda self: self["circuits"])
    races = property(lambda self: self["races"])
    constructors = property(lambda self: self["constructors"])
    drivers = property(lambda self: self["drivers"])
    results = property(lambda self: self["results"])
    pit_stops = property(lambda self: self["pit_stops"])
    lap_times = property(lambda self: self["lap_times"])
    qualifying = property(lambda self: self["qualifying"])
    statuses = property(lambda self: self["statuses"])
    sprint_results = property(lambda self: self["sprint_results"])
