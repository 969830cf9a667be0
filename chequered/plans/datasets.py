"""Declarative specs of the eight racing datasets.

A spec says where a raw feed lies in the raw zone and in which format, its
declared schema, how its columns are conformed (snake_case names, derived
values, lineage) and how the processed dataset is laid out.  One generic
loader (:mod:`chequered.plans.ingest`) runs every spec, and the reports read
conformed frames built by the same :func:`conform` so that both paths agree.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chequered.functions.columns import (date_and_clock_to_timestamp, full_name,
                                         label_column, run_time_column)
from chequered.operators.relational import project
from chequered.sources import readers, schemas
from chequered.sources.json_arrays import read_json_arrays

# Placeholders in a spec's column list for the two lineage columns.
LABEL = "<label>"
RUN_TIME = "<run_time>"


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed is read, conformed and stored."""

    name: str
    raw_path: str
    fmt: str                      # "csv" or "json"
    schema: str
    header: bool = False          # CSV: skip the first line of every file
    multiline: bool = False       # JSON: whole documents instead of lines
    # Each entry: a name, or (output, source name | LABEL | RUN_TIME | Column factory).
    columns: tuple = ()
    partition_by: str | None = None
    output_schema: str = ""
    options: dict = field(default_factory=dict)

    @property
    def output_columns(self) -> list[str]:
        return [c if isinstance(c, str) else c[0] for c in self.columns]


def _cols(*entries):
    return tuple(entries)


CIRCUITS = FeedSpec(
    name="circuits", raw_path="circuits.csv", fmt="csv", header=True,
    schema=schemas.CIRCUITS,
    columns=_cols(("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), "name",
                  "location", "country", ("latitude", "lat"), ("longitude", "lng"),
                  ("altitude", "alt"), ("data_source", LABEL), ("ingestion_date", RUN_TIME)),
    output_schema=("circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, "
                   "country STRING, latitude DOUBLE, longitude DOUBLE, altitude INT, "
                   "data_source STRING, ingestion_date TIMESTAMP"),
)

RACES = FeedSpec(
    name="races", raw_path="races.csv", fmt="csv", header=True,
    schema=schemas.RACES,
    columns=_cols(("race_id", "raceId"), ("race_year", "year"), "round",
                  ("circuit_id", "circuitId"), "name", ("ingestion_date", RUN_TIME),
                  ("race_timestamp", lambda: date_and_clock_to_timestamp("date", "time")),
                  ("data_source", LABEL)),
    partition_by="race_year",
    output_schema=("race_id BIGINT, round INT, circuit_id BIGINT, name STRING, "
                   "ingestion_date TIMESTAMP, race_timestamp TIMESTAMP, "
                   "data_source STRING, race_year INT"),
)

CONSTRUCTORS = FeedSpec(
    name="constructors", raw_path="constructors.json", fmt="json",
    schema=schemas.CONSTRUCTORS,
    columns=_cols(("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
                  "name", "nationality", ("data_source", LABEL), ("ingestion_date", RUN_TIME)),
    output_schema=("constructor_id BIGINT, constructor_ref STRING, name STRING, "
                   "nationality STRING, data_source STRING, ingestion_date TIMESTAMP"),
)

DRIVERS = FeedSpec(
    name="drivers", raw_path="drivers.json", fmt="json",
    schema=schemas.DRIVERS,
    columns=_cols(("driver_id", "driverId"), ("driver_ref", "driverRef"), "number", "code",
                  ("name", lambda: full_name("name")), "dob", "nationality",
                  ("ingestion_date", RUN_TIME), ("data_source", LABEL)),
    output_schema=("driver_id BIGINT, driver_ref STRING, number INT, code STRING, "
                   "name STRING, dob DATE, nationality STRING, "
                   "ingestion_date TIMESTAMP, data_source STRING"),
)

RESULTS = FeedSpec(
    name="results", raw_path="results.json", fmt="json",
    schema=schemas.RESULTS,
    columns=_cols(("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                  ("constructor_id", "constructorId"), "number", "grid", "position",
                  ("position_text", "positionText"), ("position_order", "positionOrder"),
                  "points", "laps", "time", "milliseconds", ("fastest_lap", "fastestLap"),
                  "rank", ("fastest_lap_time", "fastestLapTime"),
                  ("fastest_lap_speed", "fastestLapSpeed"),
                  ("data_source", LABEL), ("ingestion_date", RUN_TIME)),
    partition_by="race_id",
    output_schema=("result_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
                   "grid INT, position INT, position_text STRING, position_order INT, "
                   "points FLOAT, laps INT, time STRING, milliseconds INT, fastest_lap INT, "
                   "rank INT, fastest_lap_time STRING, fastest_lap_speed FLOAT, "
                   "data_source STRING, ingestion_date TIMESTAMP, race_id BIGINT"),
)

PIT_STOPS = FeedSpec(
    name="pit_stops", raw_path="pit_stops.json", fmt="json", multiline=True,
    schema=schemas.PIT_STOPS,
    columns=_cols(("race_id", "raceId"), ("driver_id", "driverId"), "stop", "lap", "time",
                  "duration", "milliseconds", ("ingestion_date", RUN_TIME),
                  ("data_source", LABEL)),
    output_schema=("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, "
                   "duration STRING, milliseconds INT, ingestion_date TIMESTAMP, "
                   "data_source STRING"),
)

LAP_TIMES = FeedSpec(
    name="lap_times", raw_path="lap_times", fmt="csv", header=False,
    schema=schemas.LAP_TIMES,
    columns=_cols(("race_id", "raceId"), ("driver_id", "driverId"), "lap", "position",
                  "time", "milliseconds", ("ingestion_date", RUN_TIME), ("data_source", LABEL)),
    output_schema=("race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
                   "milliseconds INT, ingestion_date TIMESTAMP, data_source STRING"),
)

QUALIFYING = FeedSpec(
    name="qualifying", raw_path="qualifying", fmt="json", multiline=True,
    schema=schemas.QUALIFYING,
    columns=_cols(("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                  ("constructor_id", "constructorId"), "number", "position", "q1", "q2", "q3",
                  ("ingestion_date", RUN_TIME), ("data_source", LABEL)),
    output_schema=("qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, "
                   "constructor_id BIGINT, number INT, position INT, q1 STRING, q2 STRING, "
                   "q3 STRING, ingestion_date TIMESTAMP, data_source STRING"),
)

# Load order of a full refresh.
ALL_SPECS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
SPECS = {spec.name: spec for spec in ALL_SPECS}


def conform(spec: FeedSpec, raw: DataFrame, label: str | None = "",
            run_time: dt.datetime | None = None, tag_source: bool = True) -> DataFrame:
    """Apply a spec's column mapping to a raw frame in a single projection.

    With ``tag_source=False`` the ``data_source`` column is left out, for
    loads that carry no source label.
    """
    entries: list = []
    for entry in spec.columns:
        if isinstance(entry, str):
            entries.append(entry)
            continue
        out, source = entry
        if isinstance(source, str) and source == LABEL and not tag_source:
            continue
        if isinstance(source, str) and source == LABEL:
            source = label_column(label)
        elif isinstance(source, str) and source == RUN_TIME:
            source = run_time_column(run_time)
        elif callable(source):
            source = source()
        entries.append((out, source))
    return project(raw, entries)


def read_raw(spark: SparkSession, spec: FeedSpec, raw_root: str) -> DataFrame:
    """Read a raw feed (CSV or JSON file or folder) with its declared schema."""
    path = f"{raw_root.rstrip('/')}/{spec.raw_path}"
    if spec.fmt == "csv":
        return readers.read_csv(spark, path, spec.schema, header=spec.header,
                                options=spec.options)
    if spec.fmt == "json" and spec.multiline:
        return read_json_arrays(spark, path, spec.schema, spec.options)
    if spec.fmt == "json":
        return readers.read_json(spark, path, spec.schema, options=spec.options)
    raise ValueError(f"unknown feed format {spec.fmt!r}")


def read_processed(spark: SparkSession, spec: FeedSpec, processed_root: str) -> DataFrame:
    """Read a stored processed dataset back in the spec's column order and types."""
    path = f"{processed_root.rstrip('/')}/{spec.name}"
    df = readers.read_parquet(spark, path, spec.output_schema)
    return df.select(*spec.output_columns)


def read_landed(spark: SparkSession, spec: FeedSpec, landing_root: str) -> DataFrame:
    """Read a raw feed landed as Parquet (``<root>/<name>.parquet``), camelCase as sent."""
    path = f"{landing_root.rstrip('/')}/{spec.name}.parquet"
    return readers.read_parquet(spark, path, spec.schema)

