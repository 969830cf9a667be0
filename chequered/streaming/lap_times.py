"""Streaming lap-time jobs: continuous ingest and live race positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chequered.plans.datasets import LAP_TIMES, conform
from chequered.streaming.sinks import BatchLog, start_with_trigger


def start_lap_times_ingest(spark: SparkSession, watch_dir: str, processed_dir: str,
                           checkpoint_dir: str, label: str = "",
                           available_now: bool = True, interval: str = "1 minute",
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Append lap-time CSV files arriving in ``watch_dir`` to a processed dataset.

    Files are headerless CSV bound to the declared schema and conformed as
    the batch loader does; ``ingestion_date`` is the time of the micro-batch
    that took the file.  The checkpoint records which files were taken and
    the Parquet file sink commits each batch atomically, so a restart takes
    every file exactly once.
    """
    raw = spark.readStream.schema(LAP_TIMES.schema).option("header", False)
    if files_per_batch:
        raw = raw.option("maxFilesPerTrigger", files_per_batch)
    conformed = conform(LAP_TIMES, raw.csv(watch_dir), label)
    writer = (conformed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", processed_dir))
    return start_with_trigger(writer, available_now, interval)


def read_ingested_lap_times(spark: SparkSession, processed_dir: str) -> DataFrame:
    """The committed rows of a streamed lap-time dataset."""
    return spark.read.schema(LAP_TIMES.output_schema).parquet(processed_dir).select(
        *LAP_TIMES.output_columns)


# A batch of the live positions takes so many files for each core.
FILES_PER_CORE = 2
POSITIONS_SCHEMA = "race_id BIGINT, driver_id BIGINT, last_lap INT, position INT, milliseconds INT"


def latest_lap_per_car(laps: DataFrame) -> DataFrame:
    """Greatest lap seen per car with that lap's position and time (batch form).

    ``max`` over ``struct(lap, ...)`` is an order-independent merge, so late
    rows for earlier laps and repeated rows cannot change the result; the
    live stream converges to this table over the rows it has seen.
    """
    latest = laps.groupBy(F.col("raceId").alias("race_id"),
                          F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", "position", "milliseconds")).alias("latest"))
    return latest.select("race_id", "driver_id", F.col("latest.lap").alias("last_lap"),
                         F.col("latest.position").alias("position"),
                         F.col("latest.milliseconds").alias("milliseconds"))


def start_live_positions(spark: SparkSession, source_dir: str, table_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         interval: str = "10 seconds",
                         files_per_batch: int | None = None, state_window: str = "1 day",
                         state_retention: str = "1 hour") -> StreamingQuery:
    """Track each car's latest lap from lap-time Parquet files arriving in ``source_dir``.

    Per-car state lives in the checkpointed state store, keyed by car and by
    the processing-time ``state_window`` in which its rows arrived; a
    watermark drops the state of windows closed for longer than
    ``state_retention``, so state stays bounded by the cars seen recently.
    Every batch emits the cars it changed (update mode) into a log that keeps
    each car's greatest lap, so a car's rows split over two windows still give
    one row.

    Without ``files_per_batch`` a batch takes ``FILES_PER_CORE`` files for each core, so
    the laps that a task sorts don't grow with the files that are waiting.
    """
    files = files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    arrivals = (spark.readStream.schema(LAP_TIMES.schema).option("maxFilesPerTrigger", files).parquet(source_dir)
                .withColumn("__seen", F.current_timestamp())
                .withWatermark("__seen", state_retention))
    latest = arrivals.groupBy(F.window("__seen", state_window),
                              F.col("raceId").alias("race_id"),
                              F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", "position", "milliseconds")).alias("latest"))
    positions = latest.select("race_id", "driver_id", F.col("latest.lap").alias("last_lap"),
                              F.col("latest.position").alias("position"),
                              F.col("latest.milliseconds").alias("milliseconds"))
    writer = (positions.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_positions_log(spark, table_dir).writer()))
    return start_with_trigger(writer, available_now, interval)


def read_live_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current position table: for every car the row of its greatest lap."""
    return _positions_log(spark, table_dir).read()


def _positions_log(spark: SparkSession, table_dir: str) -> BatchLog:
    """Rows by greatest lap rather than by latest batch, so a late row can't set a car back."""
    return BatchLog(spark, table_dir, ["race_id", "driver_id"], POSITIONS_SCHEMA,
                    newest=F.struct("last_lap", "position", "milliseconds"))
