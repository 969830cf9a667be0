"""Assign documents to shards by consistent hashing with bounded loads.

Documents and many virtual nodes per shard lie on a ring by their hashes.  A
document belongs to the next node clockwise.  A shard takes its own documents
until it is full; those it can't take go on clockwise to the next shard with
room.  Loads thus never exceed their bound, and when documents come or go most
others stay where they are.

The ring has a fixed number of cells.  Only the number of documents in each
cell is needed to decide which ranks of a cell go where, so the decisions are a
small table that is joined back to the documents.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
NODES_PER_SHARD = 64


def _nodes(shards: int) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % CELLS

    return sorted((cell(shard, node), shard) for shard in range(shards) for node in range(NODES_PER_SHARD))


def place_cells(counts: dict[int, int], shards: int, headroom: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard.

    ``counts`` has the documents of each cell that has any.  Returns rows of
    (cell, first rank, rank after the last, shard, slot of the first).  Without
    ``headroom`` the loads differ by one at most; with it a shard may hold that
    share more than the mean, and fewer documents leave their own shard.
    """
    total = sum(counts.values())
    if headroom:
        room = [math.ceil(total / shards * (1 + headroom))] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    nodes = _nodes(shards)
    cells = [cell for cell, _ in nodes]
    placed, over = [], []

    def take(cell: int, first: int, shard: int) -> int:
        number = min(counts[cell] - first, room[shard] - filled[shard])
        if number:
            placed.append((cell, first, first + number, shard, filled[shard]))
            filled[shard] += number
        return first + number

    for cell in sorted(counts):
        home = bisect_left(cells, cell) % len(nodes)
        rest = take(cell, 0, nodes[home][1])
        if rest < counts[cell]:
            over.append((cell, rest, home))
    for cell, rest, node in over:
        while rest < counts[cell]:
            node = (node + 1) % len(nodes)
            rest = take(cell, rest, nodes[node][1])
    return placed


def assign_shards(documents: DataFrame, shards: int, headroom: float = 0.0) -> DataFrame:
    """Shard and slot of every document; ``doc_id`` decides the place on the ring.

    Returns a row per row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    one), ``text_crc32``, ``shard`` and ``slot``, which counts from 0 in every
    shard without gaps.  A NULL text counts as empty.  Rows that repeat a
    doc_id lie beside each other, ordered by text; an empty table gives none.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id").alias("place"))
    rows = rows.withColumn("cell", F.pmod("place", F.lit(CELLS)).cast("int"))
    counts = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell")) \
        .groupBy("cell").count()
    # CELLS rows at most come here, and little more than that go out again.
    placed = spark.createDataFrame(
        place_cells({row["cell"]: row["count"] for row in counts.collect()}, shards, headroom),
        "cell int, first bigint, after bigint, shard int, first_slot bigint")
    within = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1)
    return (ranked.join(F.broadcast(placed), "cell")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))


def assign_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` in 16 shards whose numbers of rows differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
