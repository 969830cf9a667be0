"""Parquet sinks: full refresh, partitioned refresh and partition-level upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.session import folders_listed_by_core, session_setting

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


# A partition folder gets a further file, from a task of its own, for each so many input tasks.
INPUTS_PER_FILE = 64

# On a local disk Hadoop starts a process for every folder and file it makes, and puts a checksum
# file beside each file.  Parquet pages carry checksums of their own, so datasets of many small
# partitions are written without those files.  Other file systems ignore these options.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                     "fs.file.impl.disable.cache": "true"}


def dealt_to_writers(df: DataFrame, partition_by: str, inputs_per_file: int = INPUTS_PER_FILE) -> DataFrame:
    """Deal rows to writing tasks by partition, so that each folder gets one file.

    Rows are hash-partitioned on the key into ``spark.sql.shuffle.partitions``
    tasks: many small folders are then written by all tasks in parallel rather
    than by the single task adaptive coalescing would leave for a small input.
    Rows that come from input tasks far apart go to different writers, so a key
    that holds much of a large dataset is split over several files.
    """
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = F.floor(F.spark_partition_id() / inputs_per_file)
    return df.withColumn("__source", source).repartition(writers, partition_by, "__source").drop("__source")


def write_dataset(df: DataFrame, path: str, partition_by: str | None = None,
                  inputs_per_file: int = INPUTS_PER_FILE) -> None:
    """Replace the dataset at ``path`` whole.

    With ``partition_by`` one folder is written per key value and folders of
    keys absent from ``df`` are removed (static overwrite, whatever the
    session default is).  The old dataset goes before the new one is complete;
    :mod:`chequered.sources.versions` keeps it until then.
    """
    if partition_by:
        df = dealt_to_writers(df, partition_by, inputs_per_file)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = (writer.partitionBy(partition_by).options(**NO_CHECKSUM_FILES)
                  .option("partitionOverwriteMode", "static"))
    writer.save(path)


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Keep the other columns in order and put ``column`` last.

    Spark stores partition columns after the data columns, so a frame in this
    shape matches a partitioned table's column order.
    """
    return df.select(*[c for c in df.columns if c != column], column)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str,
                         partition_column: str, location: str | None = None) -> None:
    """Load a batch into a partitioned catalog table.

    The first load creates the table (Parquet, partitioned by
    ``partition_column``, optionally stored at ``location``).  Later loads
    replace only the partitions present in the batch, add new ones and keep
    all others.  Columns are matched by name, never by position: a batch with
    a different column set is rejected instead of silently shifting values.
    """
    if "." in table:
        database = table.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if not spark.catalog.tableExists(table):
        batch = dealt_to_writers(move_column_last(df, partition_column), partition_column)
        # The table keeps these options, so later loads write in the same way.
        writer = (batch.write.format("parquet")
                  .partitionBy(partition_column).options(**NO_CHECKSUM_FILES)
                  .option("partitionOverwriteMode", "dynamic"))
        if location:
            writer = writer.option("path", location)
        with folders_listed_by_core(spark):
            writer.saveAsTable(table)
        return
    target_columns = spark.table(table).columns
    if sorted(target_columns) != sorted(df.columns):
        raise ValueError(
            f"batch columns {sorted(df.columns)} differ from {table} columns "
            f"{sorted(target_columns)}")
    batch = dealt_to_writers(df.select(*target_columns), partition_column)
    with session_setting(spark, _OVERWRITE_MODE, "dynamic"), folders_listed_by_core(spark):
        batch.write.insertInto(table, overwrite=True)
