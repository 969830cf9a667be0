"""Streaming results jobs: keyed upsert and continuously updated standings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chequered.operators.relational import rank_within, standings_order, totals_and_wins
from chequered.plans.datasets import RESULTS, conform
from chequered.plans.reports import DRIVER_STANDINGS_COLUMNS, race_results
from chequered.plans.tables import RacingTables
from chequered.sources.versions import VersionedDataset
from chequered.streaming.sinks import BatchLog, start_with_trigger

DELIVERY = "__delivery"
UPSERT_SCHEMA = ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                 "position INT, position_text STRING, points FLOAT, laps INT, milliseconds INT")


def _results_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None):
    stream = spark.readStream.schema(RESULTS.schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source_dir)


def start_results_upsert(spark: SparkSession, source_dir: str, table_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         interval: str = "10 seconds",
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Merge arriving results into a table keyed by result id.

    A redelivered result replaces the stored row instead of adding one.  The
    stream itself is stateless; within a batch the row delivered last, by the
    file's time and name and the row's place in it, wins.  Batches are stored in a
    :class:`~chequered.streaming.sinks.BatchLog`, which stays short by itself.
    """
    rows = _results_stream(spark, source_dir, files_per_batch).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "position", F.col("positionText").alias("position_text"), "points", "laps",
        "milliseconds",
        F.struct("_metadata.file_modification_time", "_metadata.file_name",
                 "_metadata.row_index").alias(DELIVERY))
    writer = (rows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(results_log(spark, table_dir).writer(DELIVERY)))
    return start_with_trigger(writer, available_now, interval)


def results_log(spark: SparkSession, table_dir: str) -> BatchLog:
    """The stored results table, keyed by result id."""
    return BatchLog(spark, table_dir, ["result_id"], UPSERT_SCHEMA)


def read_upserted_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed results table: one row per result id, latest delivery wins."""
    return results_log(spark, table_dir).read()


def standings_writer(dataset: VersionedDataset) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that publishes each batch's ranked standings as a version.

    A batch that is run again only adds an identical version.
    """
    def write(totals: DataFrame, batch_id: int) -> None:
        ranked = rank_within(totals, ["race_year"], standings_order())
        dataset.publish(ranked.select(*DRIVER_STANDINGS_COLUMNS))
    return write


def start_standings(spark: SparkSession, source_dir: str, static_tables: RacingTables,
                    table_dir: str, checkpoint_dir: str, available_now: bool = True,
                    interval: str = "30 seconds",
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Keep season driver standings current as results arrive.

    Each result is joined to the static races, circuits, drivers and teams
    exactly as the wide results table does, and season totals accumulate in
    the checkpointed state store, so a restart neither loses nor recounts
    rows.  Every batch re-ranks the totals (one row per driver and season)
    and replaces the standings table.
    """
    raw = _results_stream(spark, source_dir, files_per_batch)
    streamed = RacingTables.from_frames({
        "results": conform(RESULTS, raw),
        "races": static_tables.races, "circuits": static_tables.circuits,
        "drivers": static_tables.drivers, "constructors": static_tables.constructors,
    })
    wide = race_results(streamed)
    totals = totals_and_wins(wide, ["race_year", "driver_name", "driver_nationality", "team"])
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(standings_writer(VersionedDataset(spark, table_dir))))
    return start_with_trigger(writer, available_now, interval)


def read_stream_standings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The standings as the stream last published them."""
    return VersionedDataset(spark, table_dir).read()
