"""Mix a corpus to target weights when documents belong to several domains at once.

A classifier learned from a labelled table gives every document its domain
posteriors, so a document counts towards each domain by its share.  Each
document then gets a rate, how often training should see it, such that the
expected tokens of all domains come to their targets.  The rates solve a least
squares problem by projected gradient steps.  A step changes a document's rate
by its posteriors times one number per domain, so the few vectors of the steps
so far stand for the rates of all documents and nothing per document is kept
between steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import SLICE_BYTES, byte_grams, letters, list_column, mix, text_slices, utf8
from chequered.llm.sampling import bounded_sample
from chequered.session import new_work_dir

GRAM_BYTES = 4
SLOTS = 1 << 16
# Learning reads about this many documents of each domain at most.
LEARN_DOCUMENTS = 2_000
# A document's posteriors are the mean over passages of this many n-grams.
PASSAGE = 256
STEPS = 40
TOLERANCE = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed n-grams: ``weights`` has log likelihoods by slot and domain."""

    domains: list[str]
    weights: np.ndarray

    def posteriors(self, column: pa.Array) -> np.ndarray:
        """Share of each domain in each text; equal shares for texts without letters."""
        grams, offsets = byte_grams(column, GRAM_BYTES)
        shares = np.full((len(column), len(self.domains)), 1 / max(len(self.domains), 1))
        sizes = np.diff(offsets)
        if not shares.size or not len(grams):
            return shares
        passages = -(-sizes // PASSAGE)
        text = np.repeat(np.arange(len(column)), passages)
        number = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        starts = offsets[text] + number * PASSAGE
        scores = np.add.reduceat(self.weights[_slots(grams)], starts, axis=0)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        scores *= (np.minimum(sizes[text] - number * PASSAGE, PASSAGE) / scores.sum(axis=1))[:, None]
        some = np.flatnonzero(sizes)
        shares[some] = np.add.reduceat(scores, np.searchsorted(text, some), axis=0) / sizes[some, None]
        return shares


def _slots(grams: np.ndarray) -> np.ndarray:
    return (mix(grams.astype(np.uint64) + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64)


def learn_domains(labelled: DataFrame) -> DomainClassifier:
    """A classifier from rows of ``doc_id``, ``text`` and ``domain``; rows without domain are left out."""
    rows = bounded_sample(labelled.select("doc_id", "text", "domain"), "doc_id", "domain", LEARN_DOCUMENTS)

    def count(batches):
        for part in text_slices(batches):
            names = part.column("domain").dictionary_encode()
            grams, offsets = byte_grams(part.column("text"), GRAM_BYTES)
            owner = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            found, counts = np.unique(owner * SLOTS + _slots(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(found // SLOTS)), pa.array(found % SLOTS), pa.array(counts)],
                ["domain", "slot", "n"])

    counts = (rows.select(F.col("domain").cast("string"), letters("text").alias("text"))
              .mapInArrow(count, "domain string, slot bigint, n bigint")
              .groupBy("domain", "slot").agg(F.sum("n").alias("n")).toPandas())
    domains = sorted(counts["domain"].unique())
    table = np.full((SLOTS, len(domains)), 0.5)
    table[counts["slot"], pd.Index(domains).get_indexer(counts["domain"])] += counts["n"]
    return DomainClassifier(domains, np.log(table / table.sum(axis=0)))


def measured(text: str | Column, classifier: DomainClassifier, spark: SparkSession) -> Column:
    """A struct for each text: ``n_tokens``, its words of letters, and ``shares``, its posteriors."""
    shared = spark.sparkContext.broadcast(classifier)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _measure(column, shared.value)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "n_tokens bigint, shares array<double>")(letters(text))


def measure_documents(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``shares`` of every row, stored so that no later step reads texts.

    NULL counts as an empty text; texts without letters have no tokens and equal shares.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "mixture")
    (documents.select("doc_id", measured("text", classifier, spark).alias("found"))
     .select("doc_id", "found.*").write.parquet(path))
    return spark.read.parquet(path)


@dataclass
class Mixture:
    """The steps that lead to each document's rate."""

    classifier: DomainClassifier
    least_rate: float
    steps: list[np.ndarray] = field(default_factory=list)

    def rate(self, shares: str) -> Column:
        """The rate of a document with these posteriors."""
        rate = F.lit(1.0)
        for step in self.steps:
            change = sum((F.col(shares)[k] * float(move) for k, move in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(float(self.least_rate)), rate - change)
        return rate


_MEASURED = pa.struct([("n_tokens", pa.int64()), ("shares", pa.list_(pa.float64()))])


def _measure(column: pa.Array, classifier: DomainClassifier) -> pa.Array:
    """Measure texts in small slices, since the scores of all their n-grams take far more memory than they do."""
    parts = text_slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=SLICE_BYTES // 4)
    found = [_measure_slice(part.column("text"), classifier) for part in parts]
    return pa.concat_arrays(found) if found else pa.array([], _MEASURED)


def _measure_slice(column: pa.Array, classifier: DomainClassifier) -> pa.Array:
    data, offsets = utf8(column)
    blanks = np.diff(np.concatenate([[0], np.cumsum(data == 32)])[offsets])
    shares = list_column(classifier.posteriors(column).ravel(),
                         np.arange(len(column) + 1) * len(classifier.domains))
    return pa.StructArray.from_arrays([pa.array(blanks - 1, pa.int64()), shares], fields=list(_MEASURED))


def fit_mixture(rows: DataFrame, classifier: DomainClassifier, targets: dict[str, float] | None = None,
                flatten: float = 0.7, least_rate: float = 0.0) -> Mixture:
    """Find the rates that bring documents, as :func:`measure_documents` returns them, to target weights.

    ``targets`` gives weights by domain, 0 for those not named.  Without it each
    domain's own share is raised to the power ``flatten``, which lifts small
    domains.  The total is the least for which no domain has to shrink.
    No rate falls below ``least_rate``.
    """
    mixture = Mixture(classifier, least_rate)
    if not classifier.domains:
        return mixture
    width = len(classifier.domains)
    share = [F.col("shares")[k] for k in range(width)]

    def totals(values: list[Column]) -> np.ndarray:
        found = rows.agg(*[F.sum(F.col("n_tokens") * value).alias(str(k)) for k, value in enumerate(values)])
        return np.array([value or 0.0 for value in found.first()])

    natural = totals(share)
    if not natural.sum():
        return mixture
    overlap = totals([a * b for a in share for b in share]).reshape(width, width)
    weights = (np.array([targets.get(domain, 0.0) for domain in classifier.domains]) if targets
               else natural ** flatten)
    weights = weights / weights.sum()
    wanted = weights * (natural[weights > 0] / weights[weights > 0]).max()
    solve = np.linalg.pinv(overlap)
    reached, near = natural, TOLERANCE * wanted.sum()
    while len(mixture.steps) < STEPS and np.abs(reached - wanted).max() > near:
        mixture.steps.append(solve @ (reached - wanted))
        before, rate = reached, mixture.rate("shares")
        reached = totals([part * rate for part in share])
        if np.abs(reached - before).max() < near / 10:
            break  # the least rate keeps the targets out of reach
    return mixture


def mixing_rates(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """The rate of every document that :func:`measure_documents` returned, repeated rows too.

    Returns ``doc_id``, ``n_tokens``, ``rate`` and ``shares`` (domain to
    posterior).  Where no domain was learned, every rate is 1.
    """
    names = F.array(*[F.lit(domain) for domain in mixture.classifier.domains]).cast("array<string>")
    return rows.select("doc_id", "n_tokens", mixture.rate("shares").alias("rate"),
                       F.map_from_arrays(names, "shares").alias("shares"))


def repeat_by_rate(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document as often as its rate says; a hash of doc_id settles the fraction."""
    fraction = F.pmod(F.xxhash64(F.lit("mixture"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (documents.withColumn("__shares", measured("text", mixture.classifier, documents.sparkSession)["shares"])
            .withColumn("__times", F.floor(mixture.rate("__shares") + fraction).cast("int"))
            .withColumn("__time", F.explode(F.array_repeat(F.lit(0), F.col("__times"))))
            .select(*[F.col(f"`{name}`") for name in documents.columns]))


def mixing_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that lift the smaller languages of ``documents``, whose ``lang`` is the labelled domain."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    classifier = learn_domains(documents.withColumn("domain", F.col("lang")))
    rows = measure_documents(documents, classifier)
    return mixing_rates(rows, fit_mixture(rows, classifier))
