"""Column profile of the raw feeds, to notice a broken or thinned delivery before loading it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chequered.plans.datasets import SPECS
from chequered.plans.tables import Feeds

# Size of a distinct-value sketch as a power of two: a standard error of about 0.8%.
SKETCH_BITS = 14


def profile(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column: rows, NULLs, blank texts and estimated distinct values.

    The parts of a nested column get a row each, named ``column.part``.  Blank
    texts are empty, only spaces, or ``\\N``.  One pass over the data computes
    everything; an empty frame gives zeros.
    """
    rows = []
    for field in df.schema.fields:
        parts = ([(f"{field.name}.{part.name}", F.col(field.name)[part.name], part.dataType)
                  for part in field.dataType.fields]
                 if isinstance(field.dataType, StructType)
                 else [(field.name, F.col(f"`{field.name}`"), field.dataType)])
        rows += [_column_profile(*part) for part in parts]
    columns = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*rows).alias("columns"))
    return columns.select("rows", F.inline("columns")).select(
        F.lit(dataset).alias("dataset"), "column_name", "rows", "nulls", "blanks",
        "distinct_values")


def _column_profile(name: str, value: Column, kind) -> Column:
    blank = ((F.trim(value) == "") | (value == "\\N") if isinstance(kind, StringType)
             else F.lit(False))
    # Hashes are counted because the sketch passes over empty texts.
    sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(SKETCH_BITS))
    return F.struct(F.lit(name).alias("column_name"), F.count_if(value.isNull()).alias("nulls"),
                    F.count_if(blank).alias("blanks"),
                    F.hll_sketch_estimate(sketch).alias("distinct_values"))


def feed_profile(feeds: Feeds) -> DataFrame:
    """The profile of every column of the eight feeds as delivered."""
    return reduce(DataFrame.unionByName, [profile(feeds[name], name) for name in SPECS])


def feed_profile_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feed_profile(Feeds(spark, feed_dir))
