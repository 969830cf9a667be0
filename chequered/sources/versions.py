"""Datasets published in complete versions.

Every load writes new files beside the old ones.  When all are written, one row
is added to the dataset's log, which names the load that holds each partition;
only then do readers see them.  So a load that fails leaves no trace, a reader
keeps its version while the next is written, loads in one session don't affect each
other, and an earlier version comes back without loading its data again.

Nothing is ever deleted: leave old loads to the storage's own retention rules.
One process at a time may change a dataset.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chequered.sources.writers import dealt_to_writers

_LOG = ("version BIGINT, published_at TIMESTAMP, columns STRING, "
        "parts ARRAY<STRUCT<value: STRING, load: STRING>>")
_LOAD = "__load"
_DELIVERY = "__delivery"


class VersionedDataset:
    """The dataset under the folder ``root``, with a folder per value of ``partition_by`` if given.

    The log holds a small entry per partition, about what Spark keeps of their files anyway.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self._spark, self._partition_by = spark, partition_by
        self._data, self._log = f"{root.rstrip('/')}/data", f"{root.rstrip('/')}/versions"

    def publish(self, df: DataFrame) -> int:
        """Make ``df`` the whole dataset; returns the number of the new version."""
        return self._commit(self._write(df), df.schema.json())

    def replace(self, df: DataFrame, partitions: Iterable | None = None) -> int:
        """Replace the partitions that ``df`` has rows for, and those listed in ``partitions``.

        Listed partitions without rows are emptied; all others stay as they are.
        """
        latest = self._entry()
        parts = {part.value: part.load for part in latest.parts} if latest else {}
        for value in partitions or ():
            parts.pop(_text(value), None)
        return self._commit(parts | self._write(df), df.schema.json())

    def restore(self, version: int) -> int:
        """Make an earlier version the latest again."""
        entry = self._entry(version)
        return self._commit({part.value: part.load for part in entry.parts}, entry.columns)

    def versions(self) -> DataFrame:
        """All versions with the time of their publication."""
        return self._read_log().select("version", "published_at")

    def read(self, version: int | None = None) -> DataFrame:
        """The latest or a given version; later changes don't affect the returned frame."""
        entry = self._entry(version)
        if entry is None:
            raise ValueError(f"nothing has been published at {self._data}")
        schema = StructType.fromJson(json.loads(entry.columns))
        loads: dict[str, list[str]] = {}
        for part in entry.parts:
            loads.setdefault(part.load, []).append(part.value)
        if not loads:
            return self._spark.createDataFrame([], schema)
        rows = (self._spark.read.schema(StructType(schema.fields).add(_LOAD, "string"))
                .option("basePath", self._data).parquet(*(f"{self._data}/{_LOAD}={load}" for load in loads)))
        if self._partition_by:
            # Conditions on folders alone, so that replaced partitions aren't read.
            value = F.coalesce(F.col(self._partition_by).cast("string"), F.lit(""))
            rows = rows.where(reduce(or_, [(F.col(_LOAD) == load) & value.isin(values)
                                           for load, values in loads.items()]))
        return rows.select(*schema.names)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Store ``df`` as a new load; returns its partitions."""
        load = uuid.uuid4().hex
        path = f"{self._data}/{_LOAD}={load}"
        if not self._partition_by:
            df.write.parquet(path)
            return {"": load}
        dealt_to_writers(df, self._partition_by).write.partitionBy(self._partition_by).parquet(path)
        values = self._spark.read.schema(df.schema).parquet(path).select(self._partition_by).distinct()
        return {_text(value): load for value, in values.select(F.col(self._partition_by).cast("string")).collect()}

    def _commit(self, parts: Mapping[str, str], columns: str) -> int:
        latest = self._read_log().agg(F.max("version")).first()[0] or 0
        entry = self._spark.createDataFrame([(latest + 1, None, columns, list(parts.items()))], _LOG)
        # One row in one file: it is there or it isn't.
        (entry.withColumn("published_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").parquet(self._log))
        return latest + 1

    def _entry(self, version: int | None = None):
        log = self._read_log()
        if version is None:
            return log.orderBy(F.desc("version")).first()
        entry = log.where(F.col("version") == version).first()
        if entry is None:
            raise ValueError(f"there is no version {version} at {self._data}")
        return entry

    def _read_log(self) -> DataFrame:
        try:
            return self._spark.read.schema(_LOG).parquet(self._log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], _LOG)


class KeyedDataset:
    """Deliveries under the folder ``root``, each of which replaces the rows of the keys it holds.

    This is for keys that are too many for a folder each.  Every delivery is
    stored by itself, and a small versioned table says which one holds the rows of each key.
    So readers see a change whole or not at all, and the rows of other keys stay untouched.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str):
        self._spark, self._key, self._schema = spark, key, schema
        self._data = f"{root.rstrip('/')}/data"
        self._holders = VersionedDataset(spark, f"{root.rstrip('/')}/holders")

    def replace(self, df: DataFrame) -> None:
        """Replace the rows of every key that ``df`` has rows for; those of other keys stay."""
        delivery = uuid.uuid4().hex
        df.write.parquet(f"{self._data}/{_DELIVERY}={delivery}")
        keys = self._deliveries().where(F.col(_DELIVERY) == delivery).select(self._key, _DELIVERY).distinct()
        self._holders.publish(self._held_without(keys).unionByName(keys))

    def remove(self, keys: DataFrame) -> None:
        """Remove the rows of all ``keys``."""
        self._holders.publish(self._held_without(keys))

    def read(self) -> DataFrame:
        """The rows now; later changes don't affect the returned frame."""
        holders = self._holders.read().withColumnsRenamed({self._key: "__key", _DELIVERY: "__holder"})
        rows = self._deliveries()
        held = F.col(self._key).eqNullSafe(F.col("__key")) & (F.col(_DELIVERY) == F.col("__holder"))
        return rows.join(holders, held, "left_semi").drop(_DELIVERY)

    def _deliveries(self) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, {_DELIVERY} STRING").parquet(self._data)

    def _held_without(self, keys: DataFrame) -> DataFrame:
        """The delivery that holds each key, without ``keys``."""
        if self._holders.versions().isEmpty():
            return self._deliveries().select(self._key, _DELIVERY).limit(0)
        gone = keys.select(F.col(self._key).alias("__key"))
        return self._holders.read().join(gone, F.col(self._key).eqNullSafe(F.col("__key")), "left_anti")


def _text(value) -> str:
    """A partition value as its folder has it, where NULL and an empty text are the same."""
    return "" if value is None else str(value)
