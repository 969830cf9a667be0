"""Language identification with one Bloom filter that answers for all languages.

Each slot of the filter is a bitmask with a bit per language.  Combining the
slots of an n-gram's hashes bit by bit gives every language that has it.  A text
goes to the language that knows most of its n-grams, after taking off the hits
that the filter's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import SLICE_BYTES, byte_grams, letters, mix, text_slices, utf8
from chequered.llm.sampling import bounded_sample

UNKNOWN = "und"
GRAM_BYTES = 4
HASHES = 3
# Learning reads about this many documents of each language at most.
LEARN_DOCUMENTS = 2_000
# A language has an n-gram that makes up at least this share of its text, which
# bounds the n-grams of a language by the share's inverse.
LEAST_SHARE = 5e-5
_SLOTS_PER_GRAM = 16


@dataclass(frozen=True)
class LanguageFilter:
    """The filter: ``masks`` has a row of bits per slot, ``false_hits`` a rate per language."""

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray

    @staticmethod
    def of(grams: dict[str, np.ndarray]) -> "LanguageFilter":
        """Build a filter from the n-grams of each language."""
        languages = sorted(grams)
        most = max((len(values) for values in grams.values()), default=0)
        masks = np.zeros((1 << int(most * _SLOTS_PER_GRAM).bit_length(), len(languages) + 7 >> 3), np.uint8)
        for number, language in enumerate(languages):
            for slots in _slots(grams[language], len(masks)):
                masks[slots, number >> 3] |= np.uint8(1 << (number & 7))
        filled = np.array([(masks[:, n >> 3] >> (n & 7) & 1).mean() for n in range(len(languages))])
        return LanguageFilter(languages, masks, filled ** HASHES)

    def coverage(self, column: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language has, corrected for false positives."""
        grams, offsets = byte_grams(column, GRAM_BYTES)
        known = np.full((len(grams), self.masks.shape[1]), 255, np.uint8)
        for slots in _slots(grams, len(self.masks)):
            known &= self.masks[slots]
        shares = np.empty((len(column), len(self.languages)))
        for number in range(len(self.languages)):
            hits = np.concatenate([[0], np.cumsum(known[:, number >> 3] >> (number & 7) & 1, dtype=np.int64)])
            shares[:, number] = np.diff(hits[offsets]) / np.maximum(np.diff(offsets), 1)
        return np.clip((shares - self.false_hits) / (1 - self.false_hits), 0, 1)


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = mix(grams.astype(np.uint64) + np.uint64(1))
    for k in range(HASHES):
        yield (mixed >> np.uint64(21 * k)) & np.uint64(size - 1)


def learn(labelled: DataFrame) -> LanguageFilter:
    """A filter from rows of ``doc_id``, ``text`` and ``lang``; rows without lang are left out."""
    rows = bounded_sample(labelled.select("doc_id", "text", "lang"), "doc_id", "lang", LEARN_DOCUMENTS)

    def count(batches):
        for part in text_slices(batches):
            langs = part.column("lang").dictionary_encode()
            grams, offsets = byte_grams(part.column("text"), GRAM_BYTES)
            owner = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                values, counts = np.unique(grams[owner == number], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)],
                    ["lang", "gram", "n"])

    counts = (rows.select("lang", letters("text").alias("text"))
              .mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    table = common.select("lang", "gram").toPandas()
    return LanguageFilter.of({lang: part.to_numpy() for lang, part in table.groupby("lang")["gram"]})


def language(text: str | Column, model: LanguageFilter, spark: SparkSession) -> Column:
    """A struct for each text: ``lang_pred``, ``score`` and ``coverage``.

    ``score`` is the winner's part of all languages' coverage; ``coverage`` is
    the share of n-grams that the winner has.  A NULL text, one without letters,
    or any text where no language was learned, is ``und`` with scores of 0.
    Of languages that tie, the first in alphabetical order wins.
    """
    shared = spark.sparkContext.broadcast(model)

    def decide(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [_decide(part.column("text"), shared.value) for part in
                     text_slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=SLICE_BYTES // 4)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _KIND)

    decide.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decide, "lang_pred string, score double, coverage double")(letters(text))


_KIND = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("coverage", pa.float64())])


def _decide(column: pa.Array, model: LanguageFilter) -> pa.Array:
    if not model.languages:
        nothing = np.zeros(len(column))
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(column)), nothing, nothing],
                                          fields=list(_KIND))
    shares = model.coverage(column)
    best = shares.argmax(axis=1)
    top = shares[np.arange(len(shares)), best]
    empty = np.diff(utf8(column)[1]) < 2
    names = np.where(empty, UNKNOWN, np.array(model.languages, object)[best])
    score = top / np.maximum(shares.sum(axis=1), 1e-9)
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(score), pa.array(top)], fields=list(_KIND))


def held_out(doc_id: str | Column) -> Column:
    """Documents set aside from learning, about a quarter, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identify_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every row of ``documents``, having learned from those not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(documents.where(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"),
                             language("text", model, spark).alias("found"))
            .select("doc_id", "held_out", "found.*"))
