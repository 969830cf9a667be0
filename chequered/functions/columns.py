"""Column expressions shared by the loaders and reports.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_column(label: str | None) -> Column:
    """The ``data_source`` lineage value: the run's label, empty by default."""
    return F.lit("" if label is None else label).cast("string")


def run_time_column(run_time: dt.datetime | None = None) -> Column:
    """One audit timestamp for every row of a run.

    ``current_timestamp()`` is fixed once per query by the optimizer, so all
    rows of one write share it.  A caller can pin the value to make a run
    reproducible.
    """
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")


def full_name(name: str | Column = "name") -> Column:
    """Forename, one blank, surname from a ``STRUCT<forename, surname>``.

    NULL when either part is NULL; parts are copied exactly, blanks included.
    """
    struct = F.col(name) if isinstance(name, str) else name
    return F.concat(struct.getField("forename"), F.lit(" "), struct.getField("surname"))


_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def date_and_clock_to_timestamp(date: str | Column, clock: str | Column) -> Column:
    """Combine a DATE and an ``HH:mm:ss`` text into a UTC timestamp.

    NULL when the date is NULL or the clock is NULL, ``\\N``, empty, not
    exactly two-digit ``HH:mm:ss`` or out of range.  The result does not
    depend on the session time zone.
    """
    d = F.col(date) if isinstance(date, str) else date
    c = F.col(clock) if isinstance(clock, str) else clock
    valid = c.rlike(_CLOCK)
    return F.when(
        valid,
        F.try_make_timestamp(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(c, 1, 2).try_cast("int"),
            F.substring(c, 4, 2).try_cast("int"),
            F.substring(c, 7, 2).try_cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


# Lap and session times: minutes, ':', two-digit seconds below 60, '.', three digits.
_LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` text, NULL for anything else.

    Empty strings, ``\\N`` and NULL all give NULL.  Minutes of any length are
    accepted; seconds must be two digits below 60 and the fraction three
    digits.  A minutes value too large for a 64-bit millisecond count gives
    NULL.  One pattern test guards plain substring arithmetic, which is much
    cheaper per row than extracting regular-expression groups.
    """
    t = F.col(text) if isinstance(text, str) else text
    minutes = F.substring_index(t, ":", 1).try_cast("bigint")
    rest = F.substring_index(t, ":", -1)
    seconds = F.substring(rest, 1, 2).cast("bigint")
    millis = F.substring(rest, 4, 3).cast("bigint")
    fits = minutes <= F.lit(_MAX_MINUTES)
    return F.when(t.rlike(_LAP_TIME) & fits, minutes * 60000 + seconds * 1000 + millis)


# Largest minutes value whose millisecond count fits in a signed 64-bit integer.
_MAX_MINUTES = (2 ** 63 - 1 - 59_999) // 60_000


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality that treats two NULLs as equal (``<=>``)."""
    return left.eqNullSafe(right)
