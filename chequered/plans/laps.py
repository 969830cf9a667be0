"""Lap-time analytics.

``lap_times`` is by far the largest feed.  Every job here removes delivery
repeats inside a hash partitioning on ``raceId`` and then keeps all further
aggregations and windows keyed by ``raceId`` (plus driver or lap), so each job
shuffles the laps once.  A race holds a bounded number of laps, which keeps
tasks even although one driver owns a large share of all laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.extremes import rows_at_extreme
from chequered.plans.common import stops_of_race, unique_laps, unique_pit_stops
from chequered.plans.tables import Feeds


def fastest_lap_per_race(feeds: Feeds) -> DataFrame:
    """The fastest timed lap(s) of every race: driver, lap and milliseconds."""
    laps = unique_laps(feeds).select("raceId", "driverId", "lap", "milliseconds")
    best = rows_at_extreme(laps, ["raceId"], "milliseconds", "min")
    return best.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "lap", "milliseconds")


def driver_race_lap_stats(feeds: Feeds) -> DataFrame:
    """Laps, timed laps and best, mean and total lap time per driver and race."""
    laps = unique_laps(feeds)
    return laps.groupBy(F.col("raceId").alias("race_id"),
                        F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.sum("milliseconds").alias("total_ms"))


def lap_position_changes(feeds: Feeds) -> DataFrame:
    """Places won and lost lap by lap, and the net change from first to last lap.

    Only consecutive laps (L-1, L) that both carry a position form a pair.
    """
    laps = (unique_laps(feeds).where(F.col("position").isNotNull())
            .select("raceId", "driverId", "lap", "position"))
    window = Window.partitionBy("raceId", "driverId").orderBy("lap")
    paired = laps.select(
        "raceId", "driverId", "lap", "position",
        F.when(F.lag("lap").over(window) == F.col("lap") - 1,
               F.lag("position").over(window) - F.col("position")).alias("gain"))
    return paired.groupBy(F.col("raceId").alias("race_id"),
                          F.col("driverId").alias("driver_id")).agg(
        F.coalesce(F.sum(F.greatest("gain", F.lit(0))), F.lit(0)).cast("bigint")
        .alias("places_won"),
        F.coalesce(F.sum(F.greatest(-F.col("gain"), F.lit(0))), F.lit(0)).cast("bigint")
        .alias("places_lost"),
        (F.min_by("position", "lap") - F.max_by("position", "lap")).alias("net_change"))


def circuit_overtaking_difficulty(feeds: Feeds) -> DataFrame:
    """Per circuit: how much the running order changes from lap to lap.

    Over the circuit's races with lap data: ``races``, ``lap_pairs`` (pairs
    of consecutive positioned laps of one car) and ``position_changes`` (the
    places won plus lost over those pairs); ``changes_per_lap_pair`` is their
    ratio, small where overtaking is hard.  Pairs are formed within one
    car's laps of one race, and circuits are few, so the final aggregation is
    partial.
    """
    laps = (unique_laps(feeds).where(F.col("position").isNotNull())
            .select("raceId", "driverId", "lap", "position"))
    window = Window.partitionBy("raceId", "driverId").orderBy("lap")
    pairs = laps.select(
        "raceId",
        F.when(F.lag("lap").over(window) == F.col("lap") - 1,
               F.abs(F.lag("position").over(window) - F.col("position"))).alias("change"))
    per_race = (pairs.where(F.col("change").isNotNull()).groupBy("raceId")
                .agg(F.count(F.lit(1)).alias("lap_pairs"),
                     F.sum("change").alias("position_changes")))
    races = feeds.races.select("raceId", F.col("circuitId").alias("circuit_id"))
    return (per_race.join(races, "raceId", "inner").groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("lap_pairs").alias("lap_pairs"),
        F.sum("position_changes").cast("bigint").alias("position_changes"))
        .withColumn("changes_per_lap_pair", F.col("position_changes") / F.col("lap_pairs")))


def overtakes_per_race(feeds: Feeds) -> DataFrame:
    """On-track overtakes of every timed race, with the mean of the circuit's races.

    A car overtakes another when it is behind it after one lap and ahead after
    the next, unless the other stopped in the pits on either lap.  The cars of one
    lap are compared inside one row, as a field is small.  Races without any
    recorded stop can't tell such gains apart and are averaged by themselves.
    """
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    steps = unique_laps(feeds).select(
        "raceId", "driverId", "lap", "position", F.lag("lap").over(car).alias("lap_before"),
        F.lag("position").over(car).alias("before"))
    stops = unique_pit_stops(feeds).select("raceId", "driverId", "lap")
    counted = ((F.col("lap_before") == F.col("lap") - 1) & F.col("position").isNotNull()
               & F.col("before").isNotNull())
    fields = (steps.groupBy("raceId", "lap")
              .agg(F.collect_list(F.when(counted, F.struct("driverId", "before", "position"))).alias("cars"))
              .join(stops_of_race(stops), "raceId", "left"))
    # Who stopped on this lap or the one before.
    slowed = F.transform(F.filter("stops", lambda stop: stop["lap"].isin(F.col("lap"), F.col("lap") - 1)),
                         lambda stop: stop["driverId"])
    passed = F.transform(
        F.filter("cars", lambda car: ~F.coalesce(F.array_contains(F.col("slowed"), car["driverId"]), F.lit(False))),
        lambda car: F.size(F.filter("cars", lambda other: (other["before"] > car["before"])
                                    & (other["position"] < car["position"]))))
    races = feeds.races.select("raceId", F.col("circuitId").alias("circuit_id"))
    recorded = stops.select("raceId").distinct().withColumn("stops_recorded", F.lit(True))
    per_race = (fields.withColumn("slowed", slowed).groupBy("raceId").agg(
        F.sum(F.aggregate(passed, F.lit(0), lambda total, n: total + n)).alias("overtakes"))
        .join(races, "raceId", "left").join(recorded, "raceId", "left")
        .withColumn("stops_recorded", F.coalesce("stops_recorded", F.lit(False))))
    means = (per_race.where(F.col("circuit_id").isNotNull()).groupBy("circuit_id", "stops_recorded")
             .agg(F.avg("overtakes").alias("circuit_mean")))
    return per_race.join(means, ["circuit_id", "stops_recorded"], "left").select(
        F.col("raceId").alias("race_id"), "circuit_id", "overtakes", "stops_recorded", "circuit_mean")


def laps_led(feeds: Feeds) -> DataFrame:
    """Laps led per driver and race, with the driver's total over the season.

    Races without a known season count alone.
    """
    # Both branches below then have equal filters, so the laps are read and shuffled once.
    known = F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
    led = (unique_laps(feeds).where(known & (F.col("position") == 1))
           .groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("laps_led")))
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    with_year = led.join(races, "raceId", "left")
    # Season totals by partial aggregation, joined back: no window has to hold
    # every race of a driver who leads in many of them.
    season = (with_year.where(F.col("race_year").isNotNull())
              .groupBy("race_year", "driverId")
              .agg(F.sum("laps_led").alias("season_laps_led")))
    return with_year.join(season, ["race_year", "driverId"], "left").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "race_year",
        "laps_led",
        F.coalesce("season_laps_led", "laps_led").cast("bigint").alias("season_laps_led"))


def gap_to_leader(feeds: Feeds) -> DataFrame:
    """Each car's cumulative race time and its gap to the leader after every lap.

    A car's cumulative time after lap L is the sum of its laps 1..L and is
    known only while every one of those laps is present and timed.  The
    leader after lap L is the car with the least cumulative time among cars
    with one; the gap is the difference in milliseconds (0 for the leader,
    NULL when the car's own time is unknown).  Both windows are bounded: one
    car's laps, and the cars of one race on one lap.
    """
    laps = unique_laps(feeds).select("raceId", "driverId", "lap", "milliseconds")
    car = (Window.partitionBy("raceId", "driverId").orderBy("lap")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    complete = (F.count("milliseconds").over(car) == F.col("lap"))
    cumulative = laps.select(
        "raceId", "driverId", "lap",
        F.when(complete, F.sum(F.col("milliseconds").cast("bigint")).over(car))
        .alias("cumulative_ms"))
    leader = F.min("cumulative_ms").over(Window.partitionBy("raceId", "lap"))
    return cumulative.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "cumulative_ms", (F.col("cumulative_ms") - leader).alias("gap_ms"))


def driver_consistency(feeds: Feeds, accuracy: int = 10000) -> DataFrame:
    """How steady each driver's lap times are over a season.

    Every timed lap is divided by the median of all timed laps of its race
    (its relative pace).  Per season and driver: ``laps`` counted,
    approximate quartiles of the relative pace, and ``spread``, the
    interquartile range (smaller is more consistent).  The quartiles are
    mergeable sketches aggregated partially before the shuffle, so a driver
    with laps in every race never gathers them in one task.
    """
    timed = unique_laps(feeds).where(F.col("milliseconds").isNotNull())
    race_median = timed.groupBy("raceId").agg(F.median("milliseconds").alias("race_median"))
    races = feeds.races.select("raceId", F.col("year").alias("race_year"))
    relative = (timed.join(race_median, "raceId", "inner").join(races, "raceId", "inner")
                .select("race_year", "driverId",
                        (F.col("milliseconds") / F.col("race_median")).alias("pace")))
    quartiles = F.percentile_approx("pace", [0.25, 0.75], accuracy)
    return (relative.groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("laps"), quartiles.alias("q"))
            .select("race_year", "driver_id", "laps", F.col("q")[0].alias("pace_q1"),
                    F.col("q")[1].alias("pace_q3"),
                    (F.col("q")[1] - F.col("q")[0]).alias("spread")))


NEUTRALISED_FACTOR = 1.3


def neutralised_laps(feeds: Feeds, factor: float = NEUTRALISED_FACTOR) -> DataFrame:
    """Per race and lap: the field's median lap time against the race's, and a flag.

    A lap is ``neutralised`` (safety car, stoppage) when the median time of
    the cars on it is at least ``factor`` times the median of all the race's
    timed laps.  Medians are exact: their groups are one race or one race lap,
    bounded however large the data, and both aggregations reuse the laps'
    race clustering.
    """
    timed = unique_laps(feeds).where(F.col("milliseconds").isNotNull())
    per_lap = timed.groupBy("raceId", "lap").agg(
        F.count(F.lit(1)).alias("cars"), F.median("milliseconds").alias("lap_median_ms"))
    per_race = timed.groupBy("raceId").agg(F.median("milliseconds").alias("race_median_ms"))
    return per_lap.join(per_race, "raceId", "inner").select(
        F.col("raceId").alias("race_id"), "lap", "cars", "lap_median_ms", "race_median_ms",
        (F.col("lap_median_ms") >= F.lit(factor) * F.col("race_median_ms")).alias("neutralised"))


def approx_lap_time_quantiles(feeds: Feeds, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race (every row counts).

    ``percentile_approx`` keeps a mergeable sketch per race, so it aggregates
    partially before the shuffle; ``accuracy`` bounds the rank error to
    ``1/accuracy`` of the race's laps.
    """
    timed = feeds.lap_times.where(F.col("milliseconds").isNotNull())
    quantiles = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (timed.groupBy(F.col("raceId").alias("race_id"))
            .agg(F.count(F.lit(1)).alias("laps"), quantiles.alias("q"))
            .select("race_id", "laps", F.col("q")[0].alias("median_ms"),
                    F.col("q")[1].alias("p90_ms")))


# Jobs over raw feeds landed as Parquet under a folder.

def fastest_lap_per_race_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return fastest_lap_per_race(Feeds(spark, feed_dir))


def driver_race_lap_stats_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_race_lap_stats(Feeds(spark, feed_dir))


def lap_position_changes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lap_position_changes(Feeds(spark, feed_dir))


def circuit_overtaking_difficulty_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return circuit_overtaking_difficulty(Feeds(spark, feed_dir))


def overtakes_per_race_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return overtakes_per_race(Feeds(spark, feed_dir))


def laps_led_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return laps_led(Feeds(spark, feed_dir))


def gap_to_leader_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return gap_to_leader(Feeds(spark, feed_dir))


def driver_consistency_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return driver_consistency(Feeds(spark, feed_dir))


def neutralised_laps_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return neutralised_laps(Feeds(spark, feed_dir))


def approx_lap_time_quantiles_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_lap_time_quantiles(Feeds(spark, feed_dir))
