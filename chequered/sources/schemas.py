"""Declared schemas of the raw racing feeds.

Feeds are always read with these schemas, never inferred: inference costs a
full extra pass over the input and silently changes types when a file holds
unexpected values.  Field order matters for CSV, which binds by position.
Identifiers are 64-bit; clock times, durations, ``stop`` and ``statusId``
arrive as text and stay text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CIRCUITS = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
    "country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)

RACES = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
    "date DATE, time STRING, url STRING"
)

CONSTRUCTORS = (
    "constructorId BIGINT, constructorRef STRING, name STRING, "
    "nationality STRING, url STRING"
)

DRIVERS = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, "
    "nationality STRING, url STRING"
)

RESULTS = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
    "number INT, grid INT, position INT, positionText STRING, "
    "positionOrder INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed FLOAT, statusId STRING"
)

PIT_STOPS = (
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
    "duration STRING, milliseconds INT"
)

LAP_TIMES = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
    "milliseconds INT"
)

QUALIFYING = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
    "number INT, position INT, q1 STRING, q2 STRING, q3 STRING"
)

STATUSES = "statusId BIGINT, status STRING"

SPRINT_RESULTS = (
    "sprintResultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
    "grid INT, position INT, positionOrder INT, points FLOAT, laps INT, milliseconds INT"
)

RAW_SCHEMAS = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
    "statuses": STATUSES,
    "sprint_results": SPRINT_RESULTS,
}


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)
