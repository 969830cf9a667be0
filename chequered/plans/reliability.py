"""Why cars didn't finish: mechanical failures apart from accidents and other reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.plans.common import unique_results, with_season
from chequered.plans.tables import Feeds

# Status texts in lower case; every other text but those of finishers is a mechanical failure.
CAUSES = {
    "accident": ("accident", "collision", "spun off"),
    "other": ("disqualified", "withdrawn", "driver unwell"),
}
KINDS = ("finished", "accident", "mechanical", "other", "unknown")


def retirement_causes(feeds: Feeds) -> DataFrame:
    """Per season and team the starts by how they ended, and laps driven per mechanical failure.

    A status code without a text counts as ``unknown``.
    """
    text = F.lower(F.trim("status"))
    cause = (F.when(text.isNull(), "unknown").when((text == "finished") | text.startswith("+"), "finished"))
    for kind, texts in CAUSES.items():
        cause = cause.when(text.isin(*texts), kind)
    statuses = feeds.statuses.select(F.col("statusId").cast("string").alias("statusId"),
                                     cause.otherwise("mechanical").alias("cause"))
    results = with_season(unique_results(feeds), feeds).select("race_year", "constructorId", "statusId", "laps")
    ended = results.join(statuses, "statusId", "left").withColumn("cause", F.coalesce("cause", F.lit("unknown")))
    counted = ended.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("starts"), *(F.count_if(F.col("cause") == kind).alias(kind) for kind in KINDS),
        F.sum("laps").alias("laps"))
    return counted.withColumn("laps_per_failure", F.when(F.col("mechanical") > 0, F.col("laps") / F.col("mechanical")))


def retirement_causes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retirement_causes(Feeds(spark, feed_dir))
