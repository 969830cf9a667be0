"""Typed readers for raw feeds and stored datasets.

All readers take an explicit schema.  Spark's default permissive parsing is
kept on purpose: a malformed value becomes NULL (or a malformed JSON line an
all-NULL row) instead of failing a whole load, and text such as ``\\N`` in a
string column stays text.  Callers that want stricter behaviour pass reader
options such as ``mode`` or ``nullValue``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chequered.session import folders_listed_by_core


def read_csv(spark: SparkSession, path: str, schema: str | StructType, *,
             header: bool = True, options: Mapping[str, str] | None = None) -> DataFrame:
    """CSV file or folder of CSV files, columns bound to ``schema`` by position.

    With ``header`` the first line of every file is skipped; its names are not
    checked.  A folder is read as the union of its visible files, which also
    gives one input split per file (or per block of a large file).
    """
    reader = spark.read.schema(schema).option("header", header)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: str | StructType, *,
              multiline: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    """JSON lines, or with ``multiline`` whole JSON documents.

    A document holding an array yields one row per element, and each document
    is read by one task.  :func:`chequered.sources.json_arrays.read_json_arrays`
    reads large arrays of records by many tasks.
    """
    reader = spark.read.schema(schema).option("multiLine", multiline)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str,
                 schema: str | StructType | None = None) -> DataFrame:
    """Stored Parquet dataset; partition columns are recovered from folder names.

    Passing the dataset's schema keeps partition column types stable and makes
    an empty partitioned dataset readable.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    with folders_listed_by_core(spark):
        return reader.parquet(path)


def read_columns_in_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Reselect ``columns`` in the given order (partition columns read back last)."""
    return df.select(*columns)
