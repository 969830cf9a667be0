"""Near-duplicate texts by ProbMinHash sketches, banding and exact verification.

Each text is its set of five-word shingles.  One that is repeated weighs a little
more, ``MOST_WEIGHT`` at most, so that texts which are similar as plain sets are
similar by weight too, however often a passage recurs.  The points of a Poisson
process per shingle, whose rate is the weight, fall into the registers of a
sketch; each register keeps the shingle that reached it first.  Two sketches
agree in a register with the probability Jaccard of the weighted shingles.
Shingles whose points come later than a text needs to fill its registers are
dropped at once, so long texts cost little more than reading.

Sketches are cut into bands, and texts that agree in a whole band are
candidates.  Links are verified on the shingle sets themselves: a link is a
plain Jaccard similarity of ``SIMILARITY`` or more.  Within a band's bucket
texts are compared with the bucket's most central text instead of with each
other; texts left over are compared with the most central of another class,
until a pass finds no new link.  Pairs thus grow with the texts, not with the
square of a group.

Two texts may resemble each other but no central one.  So the texts of buckets
that still hold several classes are joined exactly, by their rarest shingles:
similar texts must share one of these.  Frequencies are counted in a sample of
texts; they settle the order of shingles and thereby the cost, not the result.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import (SLICE_BYTES, list_column, list_values, mix, slices, span_hashes, text_slices,
                                  utf8, word_shingles, words)
from chequered.operators.graph import min_label_components
from chequered.session import new_work_dir

WIDTH = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
MOST_WEIGHT = 1.1
# Shingles are counted in about this many texts, and at most so many are told apart by frequency.
COUNTED_TEXTS = 50_000
MOST_COUNTED = 1 << 19
# Sizes in one bin differ by this factor at most.
SIZE_STEP = 1.02

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    return word_shingles(span_hashes(data, starts, ends), first, width)[:2]


def _counted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts, in order of text."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], np.diff(np.append(at, len(hashes)))


def sketch(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, texts: int,
           registers: int) -> np.ndarray:
    """ProbMinHash of each text: per register, 32 bits of the shingle that came first.

    A register holds arrival time and shingle in one integer, so that the
    earliest arrival is the minimum.  A text without shingles keeps all ones.
    """
    table = np.full(texts * registers, np.uint64(2**64 - 1))
    total = np.maximum(np.bincount(text, weights, texts), 1e-9)
    slack, todo = 3, np.arange(len(hashes))
    while len(todo):
        horizon = registers * (np.log(registers) + slack) / total
        when, live = np.zeros(len(hashes)), todo
        for turn in itertools.count(1):
            if not len(live):
                break
            draw = mix(hashes[live] + np.uint64(turn * int(_STEP) % 2**64))
            when[live] -= np.log(((draw >> _HALF).astype(np.float64) + 0.5) / 2**32) / weights[live]
            soon = when[live] <= horizon[text[live]]
            live, draw = live[soon], draw[soon]
            register = ((draw & _LOW) * np.uint64(registers) >> _HALF).astype(np.int64)
            came = when[live].astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF
            np.minimum.at(table, text[live] * registers + register, came | (hashes[live] & _LOW))
        # The few texts with a register still empty are drawn again, further ahead.
        empty = (table.reshape(texts, registers) == np.uint64(2**64 - 1)).any(axis=1)
        todo, slack = todo[empty[text[todo]]], slack * 2
    return (table & _LOW).reshape(texts, registers)


def band_keys(column: pa.Array, width: int = WIDTH, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per text and band; texts without words share a key."""
    hashes, text, counts = _counted(*_shingles(column, width))
    signs = sketch(hashes, text, MOST_WEIGHT - (MOST_WEIGHT - 1) / counts, len(column), bands * rows)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(column), 1))
    for k in range(rows):
        keys = mix(keys ^ signs[:, k::rows])
    return keys.view(np.int64)


def _with_bands(batches):
    for part in text_slices(batches, limit=SLICE_BYTES // 2):
        keys = band_keys(part.column("text"))
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("digest"), list_column(keys.ravel(), offsets)],
            ["doc_id", "digest", "bands"])


def _with_sets(batches):
    for part in text_slices(batches, limit=SLICE_BYTES // 2):
        hashes, text = _shingles(part.column("text"), WIDTH)
        hashes, text, _ = _counted(hashes & _LOW, text)
        yield pa.RecordBatch.from_arrays(
            [part.column("digest"),
             list_column(hashes.astype(np.uint32).view(np.int32),
                          np.searchsorted(text, np.arange(part.num_rows + 1)))],
            ["digest", "shingles"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The class of near-duplicates of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per row: ``doc_id``, ``class_id`` (the least doc_id of the
    class), ``class_size`` (rows), ``kept`` (true for doc_id = class_id) and
    ``text_md5``, which tells rows apart that share a doc_id.
    NULL counts as an empty text; all texts without words form one class.  A
    text of fewer than five words is a single shingle.  Rows that repeat a
    doc_id share its fate where their texts agree.  An empty table gives none.
    """
    spark = documents.sparkSession
    root = new_work_dir(spark, "near-dedup")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    texts.mapInArrow(_with_bands, f"doc_id {id_type}, digest binary, bands array<bigint>") \
        .write.parquet(f"{root}/sketches")
    sketches = spark.read.parquet(f"{root}/sketches")
    labels = _classes(spark, texts, sketches, root)

    members = (sketches.select("doc_id", "digest").join(labels, "digest", "left")
               .select("doc_id", "digest", F.coalesce("component_id", "digest").alias("class")))
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return members.join(classes, "class").select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_md5"))


def _classes(spark: SparkSession, texts: DataFrame, sketches: DataFrame, root: str) -> DataFrame:
    """Classes of linked texts as (digest, component_id); texts without links are absent."""
    banded = (sketches.groupBy("digest").agg(F.first("bands").alias("bands"))
              .select("digest", F.explode("bands").alias("band")))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    banded.join(sizes, "band").write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")
    shared.groupBy("digest").agg(F.sum("size").alias("central")).write.parquet(f"{root}/central")
    central = spark.read.parquet(f"{root}/central")

    # Merged at every size: the texts are then dealt by digest once, for this join and the next step.
    distinct_texts = texts.join(central.hint("merge"), "digest", "left_semi").dropDuplicates(["digest"])
    distinct_texts.select("digest", "text").mapInArrow(_with_sets, "digest binary, shingles array<int>") \
        .write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")

    buckets = shared.select("band", "digest").join(central, "digest")
    labels = central.select("digest", F.col("digest").alias("component_id"))
    links = None
    for turn in itertools.count():
        pairs = _first_pairs(buckets) if turn == 0 else _further_pairs(buckets, labels)
        _verified(pairs, sets).write.parquet(f"{root}/links/{turn}")
        new = spark.read.parquet(f"{root}/links/{turn}")
        if not new.limit(1).count():
            break
        links = new if links is None else links.unionByName(new)
        labels = _joined(links)

    _rare_shingles(buckets, labels, sets, root).write.parquet(f"{root}/rare")
    _verified(_remaining_pairs(spark.read.parquet(f"{root}/rare")), sets).write.parquet(f"{root}/links/rest")
    rest = spark.read.parquet(f"{root}/links/rest")
    if not rest.limit(1).count():
        return labels
    return _joined(rest if links is None else links.unionByName(rest))


def _joined(links: DataFrame) -> DataFrame:
    groups = links.unionByName(links.select("center", F.col("center").alias("digest")))
    return min_label_components(groups, "digest", ["center"])


def _first_pairs(buckets: DataFrame) -> DataFrame:
    """Every text with the most central text of each of its buckets."""
    centers = buckets.groupBy("band").agg(F.max(F.struct("central", "digest")).alias("top"))
    return (buckets.join(centers, "band").where("digest <> top.digest")
            .select(F.col("top.digest").alias("center"), "digest").distinct())


def _further_pairs(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """In buckets of several classes: the most central text outside the leading class with the others."""
    placed = _placed(buckets, labels)
    entry = F.struct("central", "digest", "label")
    leading = placed.groupBy("band").agg(F.max(entry).alias("first"), F.min("label").alias("low"),
                                         F.max("label").alias("high")).where("low <> high")
    mixed = placed.join(leading.select("band", "first"), "band")
    second = (mixed.where("label <> first.label").groupBy("band").agg(F.max(entry).alias("next")))
    return (placed.join(second, "band").where("label <> next.label")
            .select(F.col("next.digest").alias("center"), "digest").distinct())


def _placed(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    return buckets.join(labels, "digest", "left").withColumn("label", F.coalesce("component_id", "digest"))


def _rare_shingles(buckets: DataFrame, labels: DataFrame, sets: DataFrame, root: str) -> DataFrame:
    """The rarest shingles of every text in a bucket of several classes, a row each.

    Taken are as many as a text may lack in a similar one, and one more.
    ``place`` counts from the rarest; ``size`` is the number of all shingles.
    """
    placed = _placed(buckets, labels).select("band", "digest", "central", F.xxhash64("label").alias("label"))
    several = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    mixed = (placed.join(several.select("band"), "band")
             .groupBy("digest").agg(F.first("label").alias("label"), F.first("central").alias("central")))

    known, counts = _frequent_shingles(sets, f"{root}/counted")
    shared = sets.sparkSession.sparkContext.broadcast((known, counts))

    def rarest(batches):
        known, counts = shared.value
        for part in slices(batches, lambda batch: list_values(batch.column("shingles"))[1], SLICE_BYTES // 4):
            shingles, offsets = list_values(part.column("shingles"))
            sizes = np.diff(offsets)
            text = np.repeat(np.arange(len(sizes)), sizes)
            often = np.zeros(len(shingles), np.int32)
            if len(known):
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                often = np.where(known[at] == shingles, counts[at], 0)
            order = np.lexsort((shingles, often, text))
            taken = np.minimum(sizes - np.ceil(SIMILARITY * sizes - 1e-6).astype(np.int64) + 1, sizes)
            first = np.arange(len(shingles)) - offsets[text] < taken[text]
            yield pa.RecordBatch.from_arrays(
                [part.column("digest"), pa.array(sizes, pa.int32()),
                 list_column(shingles[order][first], np.concatenate([[0], np.cumsum(taken)]))],
                ["digest", "size", "rarest"])

    return (sets.mapInArrow(rarest, "digest binary, size int, rarest array<int>").join(mixed, "digest")
            .select("digest", "label", "central", "size", F.posexplode("rarest").alias("place", "shingle")))


def _frequent_shingles(sets: DataFrame, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of a sample of texts, sorted, and how many of these texts have each."""
    share = min(COUNTED_TEXTS / max(sets.count(), 1), 1.0)
    (sets.where(F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < share * (1 << 30))
     .select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).cast("int").alias("n"))
     .where("n > 1").write.parquet(path))
    counted = sets.sparkSession.read.parquet(path)
    # The least count is found first, so that only the shingles that are used come here.
    least, total = 1 << 31, 0
    for n, shingles in sorted(counted.groupBy("n").count().collect(), reverse=True):
        total += shingles
        if total > MOST_COUNTED:
            break
        least = n
    found = counted.where(F.col("n") >= least).toArrow().sort_by("shingle")
    return found["shingle"].to_numpy(), found["n"].to_numpy()


def _remaining_pairs(rare: DataFrame) -> DataFrame:
    """Pairs of different classes that share a rare shingle and may still be similar.

    Behind the first common shingle both must have as many left as similar texts
    of their sizes share.  That bounds the size of a text's partners: the fewer it
    has left, the smaller they must be.  So a text only meets those in bins of
    the right sizes, and pages of one template, which share shingles far back in
    their order, don't meet at all unless they are similar.  Texts of a shingle's
    leading class are compared with those of others only, so a large class costs
    no more than its size.
    """
    leading = rare.groupBy("shingle").agg(
        F.max(F.struct("central", "label"))["label"].alias("leading"),
        F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    common = rare.withColumn("left", F.col("size") - F.col("place")).join(leading.select("shingle", "leading"), "shingle")

    def size_bin(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    most = (1 + SIMILARITY) / SIMILARITY * F.col("left") - F.col("size") + 1e-6
    least = SIMILARITY * F.col("size") - 1e-6
    a = (common.where((F.col("label") != F.col("leading")) & (most >= least))
         .withColumn("bin", F.explode(F.sequence(size_bin(least), size_bin(most)))).alias("a"))
    b = common.withColumn("bin", size_bin(F.col("size"))).alias("b")
    enough = ((1 + SIMILARITY) * F.least("a.left", "b.left") + 1e-6
              >= SIMILARITY * (F.col("a.size") + F.col("b.size")))
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.bin") == F.col("b.bin"))
    return (a.join(b, met & (F.col("a.label") != F.col("b.label")) & enough)
            .select(F.greatest("a.digest", "b.digest").alias("center"), F.least("a.digest", "b.digest").alias("digest"))
            .distinct())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose shingle sets have a Jaccard similarity of SIMILARITY or more.

    The many texts bring their sets to the few centers, not the other way
    round, so that a center's set is never copied through a shuffle.
    """
    common = F.size(F.array_intersect("shingles", "center_shingles"))
    either = F.size("shingles") + F.size("center_shingles") - common
    return (pairs.join(sets, "digest")
            .join(sets.select(F.col("digest").alias("center"),
                              F.col("shingles").alias("center_shingles")), "center")
            .where(common >= SIMILARITY * either).select("center", "digest"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
