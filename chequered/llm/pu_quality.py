"""A quality classifier learned from trusted good texts and unlabelled web text.

No text needs to be marked as bad.  With the share of good texts in the corpus,
the class prior, the risk on bad texts equals the risk on all texts less the
prior's part of the good ones.  Estimated that way it may fall below zero, which
is a sign of overfitting; steps that lead there are taken back by half.

A linear model is fitted by Newton steps.  A step sums a fixed number of values
over all documents, so nothing else reaches the driver, and every document of
the corpus takes part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import list_column, span_hashes, text_slices, utf8, words
from chequered.session import new_work_dir

GOOD_FROM = 0.3
STEPS = 10
RIDGE = 2e-5
# The prior is read off above thresholds that leave these shares of the good texts below.
_BELOW = [0.02, 0.05, 0.1, 0.2, 0.3, 0.5]

# Kinds of bytes whose shares describe a text: each ASCII sign by itself, and
# small letters, capitals, digits, white space and all other bytes together.
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND = np.full(256, len(_SIGNS), np.int64)
_KIND[list(_SIGNS)] = np.arange(len(_SIGNS))
for _number, _span in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32)), 1):
    _KIND[list(_span)] = len(_SIGNS) + _number
_KINDS = len(_SIGNS) + 5
FEATURES = _KINDS + 4


def features(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: roots of byte shares, length, word length, repeated words, one."""
    data, offsets = utf8(column)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(column)), sizes)
    found = np.ones((len(column), FEATURES))
    counts = np.bincount(text * _KINDS + _KIND[data], minlength=len(column) * _KINDS)
    found[:, :_KINDS] = np.sqrt(counts.reshape(-1, _KINDS) / np.maximum(sizes, 1)[:, None])
    starts, ends, first = words(data, offsets)
    number = np.diff(first)
    hashes = span_hashes(data, starts, ends)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) else 0
    found[:, _KINDS] = np.log1p(number) / 10
    found[:, _KINDS + 1] = np.minimum(sizes / np.maximum(number, 1), 50) / 10
    found[:, _KINDS + 2] = np.sqrt(np.clip(np.diff(again[first]), 0, None) / np.maximum(number, 1))
    return found


def _features(text: str | Column) -> Column:
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [features(part.column("text")).astype(np.float32)
                     for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=1 << 21)]
            yield list_column(np.concatenate(found or [np.zeros(0, np.float32)]).ravel(),
                              np.arange(len(column) + 1) * FEATURES)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<float>")(text)


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    """What a Newton step needs, summed over all texts and over the trusted ones."""
    shapes = {"all": 1, "good": 1, "bad_risk_all": 1, "bad_risk_good": 1, "z_good": 1,
              "x_good": FEATURES, "slope": FEATURES, "curve": FEATURES ** 2}
    ends = np.cumsum(list(shapes.values()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1])
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES).astype(float)
            good = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            z = x @ weights
            chance = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            risk = np.logaddexp(0, z)
            total += np.concatenate([
                [len(z), good.sum(), risk.sum(), risk[good].sum(), z[good].sum()], x[good].sum(axis=0),
                chance @ x, ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["slot", "value"])

    found = (rows.select("x", "trusted").mapInArrow(add, "slot bigint, value double")
             .groupBy("slot").agg(F.sum("value").alias("value")).toPandas())
    values = np.zeros(ends[-1])
    values[found["slot"]] = found["value"]
    return dict(zip(shapes, np.split(values, ends[:-1])))


def _fit(rows: DataFrame, prior: float, weights: np.ndarray) -> np.ndarray:
    """Minimise the non-negative risk for a class prior, from ``weights`` on."""
    accepted, lowest = weights, np.inf
    for _ in range(STEPS):
        s = _sums(rows, weights)
        bad_risk = s["bad_risk_all"][0] / s["all"][0] - prior * s["bad_risk_good"][0] / s["good"][0]
        risk = (s["bad_risk_all"][0] / s["all"][0] - prior * s["z_good"][0] / s["good"][0]
                + RIDGE / 2 * weights @ weights)
        if bad_risk < 0 or risk > lowest + 1e-9:
            weights = (weights + accepted) / 2
            continue
        done = lowest - risk < 1e-5
        accepted, lowest = weights, risk
        if done:
            break
        slope = s["slope"] / s["all"] - prior * s["x_good"] / s["good"] + RIDGE * weights
        curve = s["curve"].reshape(FEATURES, -1) / s["all"] + RIDGE * np.eye(FEATURES)
        weights = weights - np.linalg.solve(curve, slope)
    return accepted


def _z(weights: np.ndarray) -> Column:
    return sum(F.col("x")[k] * float(weight) for k, weight in enumerate(weights))


def class_prior(rows: DataFrame, weights: np.ndarray) -> float:
    """The share of good texts among all.

    Above any threshold the share of all texts is at least the prior times the
    share of good texts, and equal where no bad text scores that high.
    """
    scored = rows.select(_z(weights).alias("z"), "trusted")
    cuts = scored.where("trusted").agg(F.percentile_approx("z", _BELOW, 10_000)).first()[0]
    shares = [F.avg((F.col("z") >= cut).cast("double")) for cut in cuts]
    everything = scored.agg(*shares).first()
    trusted = scored.where("trusted").agg(*shares).first()
    return float(np.clip(min(a / g for a, g in zip(everything, trusted)), 0.01, 0.99))


def score_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The chance that each text is a good one.

    ``documents`` has ``doc_id`` and ``text``, ``trusted`` the ``doc_id`` of known
    good texts; all other documents count as unlabelled.  Returns a row per row:
    ``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.3).  NULL counts as
    an empty text.  Without any trusted text every score is 0.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "quality")
    marked = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    (documents.select("doc_id", _features("text").alias("x")).join(marked, "doc_id", "left")
     .withColumn("trusted", F.coalesce("trusted", F.lit(False))).write.parquet(path))
    rows = spark.read.parquet(path)
    if not rows.where("trusted").limit(1).count():
        score = F.lit(0.0)
    else:
        first = _fit(rows, 0.5, np.zeros(FEATURES))
        weights = _fit(rows, class_prior(rows, first), first)
        score = 1 / (1 + F.exp(-_z(weights)))
    return rows.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def held_out(doc_id: str | Column) -> Column:
    """Documents whose labels are set aside from learning, about a fifth."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the table ``documents``, trusting those that ``labels`` marks as good and that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                           labels.where((F.col("quality") == 1) & ~held_out("doc_id")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
