"""The stored output of keyed streams: a log of batches that is kept short as it grows.

Every batch adds a folder with its rows.  Once ``MOST`` folders of about the same
size lie side by side, the newest row of every key in them is written as one folder in
their place.  Joined folders are joined again in the same way, so a row is
rewritten a few times in all, and readers open a few folders however many
batches have arrived.

Which folders count is written in a list.  A batch adds its line; joining starts a
new list, in a single file that is there or isn't.  Readers use the latest list,
and nothing that an older one names is removed.  So they find the same rows before,
during and after, and joining that was cut short is simply done again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST = 4
BATCH = "__batch"
_LINE = "first_batch BIGINT, last_batch BIGINT, folder STRING"


def start_with_trigger(writer, available_now: bool, interval: str):
    """Start a stream that drains what is available and stops, or runs on ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


def newest_per_key(rows: DataFrame, keys: Sequence[str], newest: Column) -> DataFrame:
    """Of rows that share ``keys`` the one with the greatest ``newest``."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), newest).alias("__row")).select(*keys, "__row.*")


class _Line(NamedTuple):
    """A folder that counts, and the batches in it."""

    first_batch: int
    last_batch: int
    folder: str


def _size_class(line: _Line) -> int:
    """0 for less than ``MOST`` batches, 1 for less than their square and so on."""
    size, found = line.last_batch - line.first_batch + 1, 0
    while size >= MOST:
        size, found = size // MOST, found + 1
    return found


def _due(lines: list[_Line]) -> int | None:
    """Where the newest ``MOST`` neighbours of one size class begin, if there are so many."""
    classes = list(map(_size_class, lines))
    return next((at for at in range(len(lines) - MOST, -1, -1) if len(set(classes[at:at + MOST])) == 1), None)


class BatchLog:
    """The newest row per key of a stream, stored under ``root``.

    ``schema`` lists the columns of the rows, ``keys`` included.  Of rows with the
    same key the latest batch's counts, or that with the greatest ``newest``.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str,
                 newest: Column | None = None):
        self._spark, self._keys, self._schema = spark, list(keys), schema
        self._newest = F.col(BATCH) if newest is None else newest
        self._rows, self._lists = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/lists"

    def writer(self, order: str | None = None) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` function that stores each batch and joins folders where that is due.

        With ``order`` a batch may hold several rows of a key; the greatest by that
        column counts, which isn't stored itself.  A batch that is run again after a failure adds
        its rows once more, which changes nothing.
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            if order:
                batch = newest_per_key(batch, self._keys, F.col(order)).drop(order)
            self.append(batch, batch_id)
        return write

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch, and join folders where that is due."""
        number, lines = self._latest_list()
        line = self._stored(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id, batch_id)
        self._list([line], number)
        lines = sorted([*lines, line])
        while (at := _due(lines)) is not None:
            due = lines[at:at + MOST]
            joined = self._stored(self._read(due), due[0].first_batch, max(line.last_batch for line in due))
            lines = [*lines[:at], joined, *lines[at + MOST:]]
            number += 1
            self._list(lines, number)

    def folders(self) -> list[str]:
        """The folders that a reader opens now."""
        return [line.folder for line in self._latest_list()[1]]

    def read(self) -> DataFrame:
        """The newest row of every key."""
        return self._read(self._latest_list()[1]).drop(BATCH)

    def _latest_list(self) -> tuple[int, list[_Line]]:
        """The number of the latest list and its lines, in order of their batches."""
        try:
            # Only names are read here, however many lists there are.
            files = self._spark.read.schema(_LINE).parquet(self._lists).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, []
        number = max(int(re.search(r"/list=(\d+)/", file)[1]) for file in files)
        lines = self._spark.read.schema(_LINE).parquet(f"{self._lists}/list={number}").collect()
        return number, sorted(_Line(*line) for line in lines)

    def _list(self, lines: list[_Line], number: int) -> None:
        (self._spark.createDataFrame(lines, _LINE).coalesce(1).write.mode("append")
         .parquet(f"{self._lists}/list={number}"))

    def _stored(self, rows: DataFrame, first: int, last: int) -> _Line:
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self._rows}/{folder}")
        return _Line(first, last, folder)

    def _read(self, lines: list[_Line]) -> DataFrame:
        schema = f"{self._schema}, {BATCH} BIGINT"
        if not lines:
            return self._spark.createDataFrame([], schema)
        rows = self._spark.read.schema(schema).parquet(*(f"{self._rows}/{line.folder}" for line in lines))
        return newest_per_key(rows, self._keys, self._newest)
