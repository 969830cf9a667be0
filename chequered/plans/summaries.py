"""Stored lap summaries per season, from which any range of seasons is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.plans.common import with_season
from chequered.plans.tables import Feeds
from chequered.session import new_work_dir
from chequered.sources.versions import VersionedDataset

# Sizes of the sketches: distinct drivers within about 1%, ranks of lap times within 0.4%.
DRIVERS_LOG2_SLOTS = 14
TIMES_K = 800


def season_summaries(feeds: Feeds) -> DataFrame:
    """Per season the number of timed laps and mergeable sketches of their drivers and times.

    Every row of a known race with a time counts, repeats included.
    """
    timed = with_season(feeds.lap_times.where("milliseconds IS NOT NULL"), feeds)
    return timed.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("laps"), F.hll_sketch_agg("driverId", DRIVERS_LOG2_SLOTS).alias("drivers"),
        F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), TIMES_K).alias("times"))


def season_ranges(summaries: DataFrame) -> DataFrame:
    """Laps, distinct drivers, median and 90th percentile of lap times for every range of seasons.

    Reads summaries alone.  For each first season the sketches are merged season by season.
    """
    years = [row.race_year for row in summaries.select("race_year").distinct().collect()]
    firsts = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda year: year <= F.col("race_year"))
    so_far = Window.partitionBy("first_season").orderBy("race_year")
    merged = summaries.withColumn("first_season", F.explode(firsts)).select(
        "first_season", F.col("race_year").alias("last_season"), F.sum("laps").over(so_far).alias("laps"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers").over(so_far)).alias("drivers"),
        F.kll_merge_agg_bigint("times").over(so_far).alias("times"))
    quantile = {name: F.kll_sketch_get_quantile_bigint("times", F.lit(rank)).cast("int")
                for name, rank in (("median_ms", 0.5), ("p90_ms", 0.9))}
    return merged.select("first_season", "last_season", "laps", "drivers",
                         *(value.alias(name) for name, value in quantile.items()))


def season_ranges_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the summaries of all seasons, each in its own partition, and answer every range from them."""
    stored = VersionedDataset(spark, new_work_dir(spark, "season_summaries"), "race_year")
    stored.replace(season_summaries(Feeds(spark, feed_dir)))
    return season_ranges(stored.read())
