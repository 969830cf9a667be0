"""Near-duplicates by SimHash: groups of texts whose fingerprints differ in few bits.

Fingerprints within three bits of each other are linked without comparing
pairs.  Between two of them lies a value one flip from one and two flips from the
other.  So every fingerprint names all values around it, and those that name
the same value meet there.  Where one of them is a single flip away, all others
are within three of it; so a meeting links its members through that one, and
its size is bounded by the number of values around a fingerprint.

Two facts keep the values few.  Fingerprints three bits apart have an odd and an
even number of set bits, so only the odd ones need to flip two.  And of three
bits two lie in the same half of the fingerprint, so only such pairs are flipped.

Most texts have no neighbour at all.  Those are found first, by a smaller ball:
with the right third of the bits left out, two fingerprints still differ in two
bits at most, and a single flip from each side meets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chequered.llm.arrays import text_slices
from chequered.operators.graph import min_label_components
from chequered.session import new_work_dir

WIDTH = 3
SEED = 42
BITS = 64
_THIRDS = (range(22), range(22, 43), range(43, 64))
_HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of a text's three-word shingles, each counted as often as it occurs.

    A bit is set if more than half of the shingles' hashes have it.  Fewer than
    three words are one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    spans = zip(starts, ends[min(WIDTH, len(words)) - 1:].tolist())
    hashes = (xxh64_intdigest(line[start:end], SEED) for start, end in spans)
    total, votes = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(itertools.islice(hashes, _HASHED_AT_ONCE), np.dtype(">u8"))):
        total += len(part)
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        found = np.array([fingerprint(text or b"") for text in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                         ["doc_id", "fingerprint"])


def _flip(*bits: int) -> Column:
    """The 64-bit value that flips these bits."""
    value = sum(1 << bit for bit in bits)
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("bigint")


def with_possible_neighbours(fingerprints: DataFrame) -> DataFrame:
    """The distinct ``fingerprint`` values without those that have none within three bits.

    Some may stay that have no neighbour either.
    """
    # What is left out holds the number of the third instead, so that thirds don't mix.
    around = [(_flip(*set(range(BITS)).difference(third)), _flip(third[0] + number, *bit))
              for number, third in enumerate(_THIRDS)
              for bit in [(), *((b,) for b in range(BITS) if b not in third)]]
    ball = F.explode(F.array(*[F.struct(kept.alias("kept"), flip.alias("flip"))
                               for kept, flip in around]))
    value = F.col("near.kept").bitwiseAND(F.col("fingerprint")).bitwiseXOR(F.col("near.flip"))
    met = Window.partitionBy("value").orderBy("fingerprint")
    return (fingerprints.select("fingerprint", ball.alias("near")).select("fingerprint", value.alias("value"))
            .select("fingerprint", F.coalesce(F.lag("fingerprint").over(met), F.lead("fingerprint").over(met))
                    .alias("other"))
            .where("other IS NOT NULL").select("fingerprint").distinct())


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``center``, ``fingerprint`` within three bits that connect all distinct values so linked."""
    halves = (range(BITS // 2), range(BITS // 2, BITS))
    one = [_flip(), *(_flip(bit) for bit in range(BITS))]
    two = [_flip(*pair) for half in halves for pair in itertools.combinations(half, 2)]
    odd = F.bit_count("fingerprint") % 2 == 1
    ball = F.explode(F.when(odd, F.array(*one, *two)).otherwise(F.array(*one)))
    met = Window.partitionBy("value")
    close = F.when(F.bit_count("flip") <= 1, F.col("fingerprint"))
    return (fingerprints.select("fingerprint", ball.alias("flip"))
            .withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip")))
            .select("fingerprint", F.min(close).over(met).alias("center"))
            .where("center <> fingerprint").select("center", "fingerprint").distinct())


def similar_groups(documents: DataFrame) -> DataFrame:
    """The fingerprint of every document and the group it is linked to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row per row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the least doc_id that can be reached over fingerprints three bits apart or
    less.  NULL counts as an empty text.  A NULL doc_id is grouped like others but
    names a group only if there is no other id in it, and an empty table gives
    no rows.
    """
    spark = documents.sparkSession
    root = new_work_dir(spark, "simhash")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    (documents.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {id_type}, fingerprint bigint")
     .write.parquet(f"{root}/fingerprints"))
    found = spark.read.parquet(f"{root}/fingerprints")
    groups = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))

    with_possible_neighbours(groups).write.parquet(f"{root}/near")
    links(spark.read.parquet(f"{root}/near")).write.parquet(f"{root}/links")
    linked = spark.read.parquet(f"{root}/links")
    ends = linked.unionByName(linked.select("center", F.col("center").alias("fingerprint")))
    labels = min_label_components(ends, "fingerprint", ["center"], f"{root}/components")

    placed = groups.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component_id", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the table ``documents``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
