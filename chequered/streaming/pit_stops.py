"""Pit stops matched with the laps they happened on, while both feeds arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chequered.sources.schemas import LAP_TIMES, PIT_STOPS
from chequered.streaming.sinks import BatchLog, start_with_trigger

MATCH_SCHEMA = ("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, position INT, lap_ms INT, stop_ms INT, "
                "driving_ms BIGINT")


def start_live_pit_stops(spark: SparkSession, stops_dir: str, laps_dir: str, table_dir: str,
                         checkpoint_dir: str, available_now: bool = True, interval: str = "10 seconds",
                         files_per_batch: int | None = None, wait: str = "1 day") -> StreamingQuery:
    """Match pit stops and laps from Parquet files that arrive in two folders.

    Either side may come first.  The laps and stops of a car's race wait together
    as one row of the checkpointed state for others to come, at least for ``wait`` after
    they arrived; the watermark on arrival then drops them, so the state holds recent
    races only.  Repeated rows match again and fall together in the stored table.
    """
    def arrivals(schema: str, folder: str) -> DataFrame:
        stream = spark.readStream.schema(schema)
        if files_per_batch:
            stream = stream.option("maxFilesPerTrigger", files_per_batch)
        return stream.parquet(folder).where("raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL")

    car = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]
    now = F.current_timestamp()
    laps = arrivals(LAP_TIMES, laps_dir).select(
        *car, now.alias("seen"), F.struct("lap", "position", F.col("milliseconds").alias("lap_ms"), now.alias("seen")).alias("driven"))
    # Laps belong to the period in which they arrive; the few stops also join the periods before and after.
    periods = F.expr(f"explode(array(current_timestamp() - INTERVAL {wait}, current_timestamp(), "
                     f"current_timestamp() + INTERVAL {wait}))")
    stops = arrivals(PIT_STOPS, stops_dir).select(
        *car, periods.alias("seen"), F.struct("stop", "lap", F.col("milliseconds").alias("stop_ms")).alias("stopped"))
    together = (laps.unionByName(stops, allowMissingColumns=True).withWatermark("seen", f"{wait} {wait}")
                .groupBy(F.window("seen", wait), "race_id", "driver_id")
                .agg(F.collect_set("driven").alias("laps"), F.collect_set("stopped").alias("stops")))
    matches = (together.select("race_id", "driver_id", "laps", F.explode("stops").alias("stopped"))
               .select("race_id", "driver_id", "stopped", F.explode(
                   F.filter("laps", lambda lap: lap["lap"] == F.col("stopped.lap"))).alias("driven"))
               .select("race_id", "driver_id", "stopped.stop", "stopped.lap", "driven.position", "driven.lap_ms",
                       "stopped.stop_ms", (F.col("driven.lap_ms").cast("bigint") - F.col("stopped.stop_ms")).alias("driving_ms"),
                       "driven.seen"))
    writer = (matches.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_matches_log(spark, table_dir).writer(order="seen")))
    return start_with_trigger(writer, available_now, interval)


def read_live_pit_stops(spark: SparkSession, table_dir: str) -> DataFrame:
    """The matches so far, one row per stop."""
    return _matches_log(spark, table_dir).read()


def _matches_log(spark: SparkSession, table_dir: str) -> BatchLog:
    return BatchLog(spark, table_dir, ["race_id", "driver_id", "stop"], MATCH_SCHEMA)
