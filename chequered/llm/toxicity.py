"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words, and beginnings of words, that tell
toxic examples from others.  The nearest examples by exact cosine are found in
an inverted index whose postings lie in blocks of examples, with the greatest
weight of each term in each block.  Those bounds rule out most blocks without
reading them.  The votes of the nearest examples, weighted by similarity, give
the score; their documents are returned as its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import letters, list_column, span_hashes, text_slices, utf8, words
from chequered.llm.sampling import bounded_sample
from chequered.session import new_work_dir

# Learning reads about this many examples at most, the same share of every label.
LEARN_DOCUMENTS = 8_000
# Terms are whole words and their beginnings of these many bytes.
BEGINNINGS = (6, 8)
# A term counts if the examples' labels differ by this many standard errors, and
# at most so many of the strongest terms are used.
LEAST_DIFFERENCE = 4.0
MOST_TERMS = 20_000
NEIGHBOURS = 15
BLOCK = 64
TOXIC_FROM = 0.5
# Weight of the share of toxic examples without any term, against the votes.
PRIOR_WEIGHT = 0.5


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of each text, with their text's index."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    found, owner = [span_hashes(data, starts, ends)], [text]
    for size in BEGINNINGS:
        longer = ends - starts > size
        found.append(span_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size))
        owner.append(text[longer])
    return np.concatenate(found).view(np.int64), np.concatenate(owner)


def _counted(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in ``known`` and count of every known term, in order of text."""
    terms, text = _terms(column)
    if not len(known):
        return text[:0], text[:0], text[:0]
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[at] == terms
    pairs, counts = np.unique(text[hit] * len(known) + at[hit], return_counts=True)
    return pairs // len(known), pairs % len(known), counts


@dataclass
class ExampleIndex:
    """Distinct vectors of labelled examples, by term.

    Examples whose vectors are equal share an entry: ``size`` examples, of which
    ``toxic`` are toxic, with one ``doc_id`` for all.  ``idle_share`` is the share
    of toxic ones among examples without any term.
    """

    terms: np.ndarray
    idf: np.ndarray
    doc_ids: np.ndarray
    size: np.ndarray
    toxic: np.ndarray
    idle_share: float
    entries: np.ndarray
    weights: np.ndarray
    begins: np.ndarray
    most: np.ndarray

    @staticmethod
    def of(terms: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], doc_ids: np.ndarray,
           toxic: np.ndarray) -> "ExampleIndex":
        """Index examples by ``terms``, which are sorted; ``found`` has what :func:`_counted` returns."""
        text, term, counts = found
        idf = np.log1p(len(doc_ids) / np.maximum(np.bincount(term, minlength=len(terms)), 1))
        weights = counts * idf[term]
        weights = weights / np.sqrt(np.bincount(text, weights ** 2, len(doc_ids)))[text]
        vectors: dict[bytes, list[int]] = {}
        bounds = np.searchsorted(text, np.arange(len(doc_ids) + 1))
        for row in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[row], bounds[row + 1])
            vectors.setdefault(term[span].tobytes() + weights[span].round(6).tobytes(), []).append(row)

        def strongest(rows: list[int]) -> list[int]:
            span = slice(bounds[rows[0]], bounds[rows[0] + 1])
            return term[span][np.argsort(-weights[span], kind="stable")].tolist()

        # Examples with the same strongest terms share blocks, which keeps the bounds of others low.
        groups = sorted(vectors.values(), key=strongest)
        blocks = -(-len(groups) // BLOCK)
        spans = [np.arange(bounds[rows[0]], bounds[rows[0] + 1]) for rows in groups]
        at = np.concatenate(spans or [np.zeros(0, np.int64)])
        entry = np.repeat(np.arange(len(groups)), [len(span) for span in spans])
        order = np.lexsort((entry, term[at]))
        at, entry = at[order], entry[order]
        cell = term[at] * blocks + entry // BLOCK
        most = np.zeros(len(terms) * blocks)
        np.maximum.at(most, cell, weights[at])
        idle = toxic[np.diff(bounds) == 0]
        return ExampleIndex(
            terms, idf, np.array([doc_ids[rows].min() for rows in groups]), np.array([len(rows) for rows in groups]),
            np.array([toxic[rows].sum() for rows in groups]), float(idle.mean()) if len(idle) else 0.0,
            entry, weights[at], np.searchsorted(cell, np.arange(len(terms) * blocks + 1)),
            most.reshape(len(terms), blocks))

    def nearest(self, term: np.ndarray, weights: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries of greatest cosine with a vector, and the cosines; ties go to the lower entry."""
        bounds = weights @ self.most[term]
        order = np.argsort(-bounds, kind="stable")
        read = order[:1 + number // BLOCK]
        found = self._cosines(term, weights, read)
        least = np.partition(found, -number)[-number] if len(found) >= number else 0.0
        rest = order[len(read):]
        rest = rest[(bounds[rest] >= least - 1e-9) & (bounds[rest] > 0)]
        if len(rest):
            found = np.maximum(found, self._cosines(term, weights, rest))
        least = np.partition(found, -number)[-number] if len(found) >= number else 0.0
        best = np.flatnonzero((found >= least - 1e-9) & (found > 0))
        best = best[np.argsort(-found[best].round(9), kind="stable")[:number]]
        return best, found[best]

    def _cosines(self, term: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        cells = (term[:, None] * self.most.shape[1] + blocks).ravel()
        lengths = self.begins[cells + 1] - self.begins[cells]
        ends = np.cumsum(lengths)
        at = np.repeat(self.begins[cells] - ends + lengths, lengths) + np.arange(ends[-1])
        each = np.repeat(np.repeat(weights, len(blocks)), lengths)
        return np.bincount(self.entries[at], each * self.weights[at], len(self.size))

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list]]:
        """The score of each text, and the documents of its nearest examples, nearest first."""
        text, term, counts = _counted(column, self.terms)
        weights = counts * self.idf[term]
        scores, evidence = np.full(len(column), self.idle_share), [[] for _ in range(len(column))]
        bounds = np.searchsorted(text, np.arange(len(column) + 1))
        for row in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[row], bounds[row + 1])
            length = np.sqrt((weights[span] ** 2).sum())
            near, cosine = self.nearest(term[span], weights[span] / length, NEIGHBOURS)
            votes = cosine ** 2 * self.size[near]
            toxic = (cosine ** 2 * self.toxic[near]).sum()
            scores[row] = (toxic + PRIOR_WEIGHT * self.idle_share) / (votes.sum() + PRIOR_WEIGHT)
            evidence[row] = self.doc_ids[near].tolist()
        return scores, evidence


def learn_examples(documents: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index from ``documents`` (``doc_id``, ``text``) that ``labels`` marks ``toxic`` (0 or 1) by ``doc_id``.

    Labels are sampled before they meet the texts, so that they fit into every
    task's memory and no text moves; rows without label are left out.  The sample
    keeps the share of toxic examples, on which the scores rest.
    """
    labelled = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic", F.lit(0).alias("all"))
    chosen = bounded_sample(labelled, "doc_id", "all", LEARN_DOCUMENTS).drop("all")
    path = new_work_dir(documents.sparkSession, "toxicity")
    (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
     .select("doc_id", letters("text").alias("text"), F.col("toxic").cast("double").alias("toxic"))
     .write.parquet(path))
    rows = documents.sparkSession.read.parquet(path)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            toxic = part.column("toxic").to_numpy()
            terms, text = _terms(part.column("text"))
            order = np.lexsort((text, terms))
            terms, text = terms[order], text[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
            found, inverse = np.unique(terms[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(inverse, minlength=len(found)), pa.int64()),
                 pa.array(np.bincount(inverse, toxic[text[new]], len(found)))], ["term", "n", "toxic"])

    totals = rows.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    share = (totals[1] or 0.0) / max(totals[0], 1)
    counts = (rows.mapInArrow(present, "term bigint, n bigint, toxic double")
              .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    expected = F.col("n") * share
    difference = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1e-9)
    strongest = (counts.withColumn("difference", difference).where(F.col("difference") >= LEAST_DIFFERENCE)
                 .orderBy(F.desc("difference"), "term").limit(MOST_TERMS).select("term").toPandas())
    terms = np.sort(strongest["term"].to_numpy(np.int64))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, term, counts = _counted(part.column("text"), terms)
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"), list_column(term, offsets), list_column(counts, offsets)],
                ["doc_id", "toxic", "terms", "counts"])

    # Only the few known terms of each example come here, not its text.
    examples = rows.mapInArrow(vectors, "doc_id bigint, toxic double, terms array<bigint>, counts array<bigint>") \
        .toPandas().sort_values("doc_id", kind="stable")
    lengths = [len(row) for row in examples["terms"]]
    found = [np.concatenate([np.zeros(0, np.int64), *examples[name]]).astype(np.int64) for name in ("terms", "counts")]
    return ExampleIndex.of(terms, (np.repeat(np.arange(len(examples)), lengths), *found),
                           examples["doc_id"].to_numpy(), examples["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, examples: ExampleIndex) -> DataFrame:
    """The chance that each text is toxic, with the examples that say so.

    ``documents`` has ``doc_id`` and ``text``.  Returns a row per row: ``doc_id``,
    ``score``, ``predicted`` (1 from a score of 0.5) and ``evidence``, the doc_ids of
    the nearest examples.  A text without any known term, a NULL or empty one
    too, gets the share of toxic examples among those without any.
    """
    shared = documents.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores, evidence = shared.value.score(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", letters("text").alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, score double, evidence array<bigint>")
            .select("doc_id", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"))


def held_out(doc_id: str | Column) -> Column:
    """Documents whose labels are set aside from learning, about a fifth."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the table ``documents`` by examples from ``labels`` that aren't held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id")).select("doc_id", "toxic")
    examples = learn_examples(documents, labels)
    return score_toxicity(documents, examples).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "evidence")
