"""Quality rules: robust outliers among the statistics of texts.

Every text gets five statistics.  For each language and source the minimum
covariance determinant estimate, the mean and covariance of the three quarters
of documents that lie closest together, describes what is usual there.  A text
whose transformed statistics lie too far from that, by Mahalanobis distance, is
rejected.  The estimate is reached by concentration steps over all documents:
measure distances, keep the closest, estimate again.

Every language has such an estimate too, and each source's is drawn towards it
as if ``PRIOR`` typical documents of the language had joined the source.  Large
sources hardly notice; small ones are judged mostly by their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import span_hashes, text_slices, utf8, word_shingles, words
from chequered.session import new_work_dir

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Share of a group that the estimate rests on, the matching quantile of the
# chi-squared distribution with five degrees of freedom, and the distance beyond
# which a text is rejected (that distribution exceeds it once in 2,000).
CLOSEST = 0.75
CHI_SQUARED_AT_CLOSEST = 6.626
FARTHEST = 22.1
STEPS = 6
# Number of documents that the estimate of a language counts for in each of its sources.
PRIOR = 50
# Spread added to each transformed statistic, so that statistics which are zero
# in nearly all texts of a group don't make every other value an outlier.
LEAST_SPREAD = [0.5, 0.5, 0.15, 0.15, 0.15]
# Places of a covariance matrix that its symmetry leaves.
TRIANGLE = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether an equal one comes before it and whether any equal one exists in its text."""
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, any_equal = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order] = same[:-1]
    any_equal[order] = same[:-1] | same[1:]
    return later, any_equal


def statistics(column: pa.Array) -> list[np.ndarray]:
    """The five statistics of each text, in the order of ``STATISTICS``."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    counts = np.diff(first)
    leading = (data & 0xC0) != 0x80
    inked = np.zeros(len(data) + 1, np.int8)
    inked[starts] = 1
    inked[ends] -= 1
    word_chars = _per_text(leading & (np.cumsum(inked)[:-1] > 0), offsets)

    edges = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10), np.flatnonzero(data == 10) + 1]))
    line_starts, line_ends = edges[:-1], edges[1:]
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    later, _ = _repeats(span_hashes(data, line_starts, line_ends), line_text)
    dup_lines = np.bincount(line_text[later], minlength=len(column))

    hashes, text, begins = word_shingles(span_hashes(data, starts, ends), first, WINDOW)
    _, twice = _repeats(hashes, text)
    covered = np.zeros(len(starts) + WINDOW + 1, np.int64)
    np.add.at(covered, begins[twice], 1)
    np.add.at(covered, begins[twice] + WINDOW, -1)
    repeated = _per_text(np.cumsum(covered)[:len(starts)] > 0, first)
    return [counts, word_chars, _per_text(_SYMBOL[data], offsets), dup_lines, repeated]


def text_statistics(text: str | Column) -> Column:
    """A struct of the five statistics of each text; a NULL text has none of anything."""
    kind = pa.struct([(name, pa.int64()) for name in STATISTICS])

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in statistics(part.column("text"))],
                                                fields=list(kind))
                     for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])])]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, ", ".join(f"{name} bigint" for name in STATISTICS))(text)


def _transformed() -> Column:
    """Statistics on scales where usual texts spread evenly: logarithms, and roots of shares."""
    each = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(F.log1p("n_words"), F.col("word_chars") / each, F.sqrt(F.col("n_symbols") / each),
                   F.sqrt(F.col("n_dup_lines") / each), F.sqrt(F.col("n_repeat_words") / each))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` by the inverse covariance ``inverse``."""
    off = [F.col("x")[k] - F.col("center")[k] for k in range(len(STATISTICS))]
    size = len(off)
    return sum(off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size))


def _estimate(rows: DataFrame) -> DataFrame:
    """Number, mean and covariance of ``x`` for every group; the covariance as its upper triangle."""
    return rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("x")[k]) for k in range(len(STATISTICS))]).alias("center"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in TRIANGLE]).alias("spread"))


def _inverse(spread: str) -> Column:
    """The inverse of each covariance, after ``LEAST_SPREAD`` is added to it."""
    size = len(STATISTICS)

    def invert(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(TRIANGLE))
        full = np.zeros((len(values), size, size))
        for k, (i, j) in enumerate(TRIANGLE):
            full[:, i, j] = full[:, j, i] = values[:, k]
        inverse = np.linalg.inv(full + np.diag(np.square(LEAST_SPREAD)))
        return pa.array(list(inverse.reshape(len(values), -1)), pa.list_(pa.float64()))

    invert.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(invert, "array<double>")(spread)


def _concentrated(rows: DataFrame, root: str) -> DataFrame:
    """The minimum covariance determinant estimate of every group of ``group`` and ``x``.

    Estimates and cuts are stored and read again, so that Spark knows their size
    and joins them without moving the documents wherever they are few.
    """
    spark = rows.sparkSession
    _estimate(rows).write.parquet(f"{root}/estimates/0")
    for step in range(STEPS):
        known = spark.read.parquet(f"{root}/estimates/{step}").select(
            "group", "center", _inverse("spread").alias("inverse"))
        measured = rows.join(known, "group").select("group", "x", _distance().alias("distance"))
        _cuts(measured, "distance").write.parquet(f"{root}/cuts/{step}")
        closest = measured.join(spark.read.parquet(f"{root}/cuts/{step}"), "group").where("distance <= cut")
        _estimate(closest).write.parquet(f"{root}/estimates/{step + 1}")
    return spark.read.parquet(f"{root}/estimates/{STEPS}")


def _cuts(rows: DataFrame, distance: str) -> DataFrame:
    return rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"),
                                     F.percentile_approx(distance, CLOSEST, 1000).alias("cut"))


def _of_source_and_language(found: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows of ``found`` for each source and its language, as structs ``s`` and ``l``."""
    both = found.select("group", F.struct(*[c for c in found.columns if c != "group"]).alias("found"))
    return (sources.join(both.select(F.col("group").alias("source_key"), F.col("found").alias("s")), "source_key")
            .join(both.select(F.col("group").alias("language_key"), F.col("found").alias("l")), "language_key"))


def _drawn_to_language(estimates: DataFrame, sources: DataFrame) -> DataFrame:
    """Mean and inverse covariance of each source joined by ``PRIOR`` documents of its language."""
    own = F.col("s.n") / (F.col("s.n") + PRIOR)
    apart = [F.col("s.center")[k] - F.col("l.center")[k] for k in range(len(STATISTICS))]
    return _of_source_and_language(estimates, sources).select(
        "source_key",
        F.array(*[F.col("l.center")[k] + own * apart[k] for k in range(len(apart))]).alias("center"),
        F.array(*[own * F.col("s.spread")[k] + (1 - own) * F.col("l.spread")[k] + own * (1 - own) * apart[i] * apart[j]
                  for k, (i, j) in enumerate(TRIANGLE)]).alias("spread")
    ).select("source_key", "center", _inverse("spread").alias("inverse"))


def _scales(cuts: DataFrame, sources: DataFrame) -> DataFrame:
    """What distances are divided by, so that the usual share of a source lies within the usual distance."""
    own = F.col("s.rows") / (F.col("s.rows") + PRIOR)

    def excess(cut: str) -> Column:
        return F.log(F.greatest(F.col(cut) / CHI_SQUARED_AT_CLOSEST, F.lit(1.0)))

    return _of_source_and_language(cuts, sources).select(
        "source_key", F.exp(own * excess("s.cut") + (1 - own) * excess("l.cut")).alias("scale"))


def robust_outliers(documents: DataFrame) -> DataFrame:
    """Judge every document by fixed rules and against others of its language and source.

    ``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; NULL is a
    language or source of its own.  Returns a row per row: ``doc_id``, the five
    statistics, ``base_failed`` (too few words, or too many of them in repeated
    passages), ``distance`` (NULL for those) and ``kept``.  Documents that fail
    the fixed rules don't enter the estimates.  A language with a single document
    has nothing to compare it with and keeps it.  An empty table gives none.
    """
    spark = documents.sparkSession
    root = new_work_dir(spark, "outliers")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    (documents.select("doc_id", "lang", "source", text_statistics("text").alias("found"))
     .select("doc_id", "lang", "source", "found.*").withColumn("base_failed", failed)
     .write.parquet(f"{root}/statistics"))
    rows = spark.read.parquet(f"{root}/statistics")

    (rows.where(~F.col("base_failed"))
     .select("doc_id", *STATISTICS, _transformed().alias("x"), F.to_json(F.array("lang")).alias("language_key"),
             F.to_json(F.array("lang", "source")).alias("source_key"))
     .write.parquet(f"{root}/usual"))
    usual = spark.read.parquet(f"{root}/usual")
    usual.select("language_key", "source_key").distinct().write.parquet(f"{root}/sources")
    sources = spark.read.parquet(f"{root}/sources")
    group = F.explode(F.array("language_key", "source_key")).alias("group")

    estimates = _concentrated(usual.select(group, "x"), root)
    _drawn_to_language(estimates, sources).write.parquet(f"{root}/final")
    measured = usual.join(spark.read.parquet(f"{root}/final"), "source_key").withColumn("raw", _distance())
    _cuts(measured.select(group, "raw"), "raw").write.parquet(f"{root}/final_cuts")
    _scales(spark.read.parquet(f"{root}/final_cuts"), sources).write.parquet(f"{root}/scales")
    judged = measured.join(spark.read.parquet(f"{root}/scales"), "source_key").select(
        "doc_id", *STATISTICS, F.lit(False).alias("base_failed"), (F.col("raw") / F.col("scale")).alias("distance"))
    rejected = rows.where("base_failed").select("doc_id", *STATISTICS, "base_failed",
                                                F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(rejected).withColumn(
        "kept", F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)))


def robust_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the table ``documents``."""
    return robust_outliers(spark.read.parquet(f"{folder}/documents.parquet"))
