"""Exact k-means over integer vectors, skipping distances by the norm-of-sum bound.

Each vector remembers how near its centroid and the next best were when it was
last compared with all of them.  Since then a centroid has come closer by the
length of its total displacement at most.  That is taken from the history of
centroids and never exceeds the sum of its single moves, so the bound stays
tighter than one loosened in every round.  Only vectors whose bounds overlap are
compared with all centroids again, exactly and in integers.

A round is one pass over the vectors.  It stores them with their bounds, so a
lost executor costs a part of one round.  Sums are only gathered from vectors that
changed their cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import list_values
from chequered.session import new_work_dir

# Bounds are floating-point numbers; they must be apart by more than their rounding.
_MARGIN = 1e-9


def whole_vectors(vectors: DataFrame, vector_id: str, column: str, size: int, scale: int) -> DataFrame:
    """Vectors of ``size`` finite components as ``id`` and ``x``, the integers floor(scale * component)."""
    finite = F.forall(column, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where((F.size(column) == size) & finite)
            .select(F.col(vector_id).alias("id"),
                    F.transform(column, lambda v: F.floor(v.cast("double") * scale)).alias("x")))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    return np.stack([np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1)


class Bounds:
    """Decides which vectors must be compared with all centroids again.

    ``history`` holds the centroids of every round so far.
    """

    def __init__(self, history: list[np.ndarray]):
        self._history = history
        self._moved = np.sqrt(np.stack([np.square(history[-1] - past).sum(axis=1) for past in history]).astype(float))
        # The furthest move of any centroid but the vector's own.
        order = np.argsort(self._moved, axis=1)
        rounds = np.arange(len(history))
        self._others = np.repeat(self._moved[rounds, order[:, -1]][:, None], self._moved.shape[1], axis=1)
        self._others[rounds, order[:, -1]] = (
            self._moved[rounds, order[:, -2]] if self._moved.shape[1] > 1 else 0)

    def assign(self, points: np.ndarray, cluster: np.ndarray, near: np.ndarray, following: np.ndarray,
               seen: np.ndarray) -> int:
        """Update the state of ``points`` in place; returns how many were compared with all centroids.

        ``near`` and ``following`` are the distances to the own and to the next best
        centroid in round ``seen``; a negative ``seen`` stands for none yet.
        """
        at_most = near + self._moved[seen, cluster]
        at_least = following - self._others[seen, cluster]
        again = np.flatnonzero((seen < 0) | ~(at_most * (1 + _MARGIN) < at_least * (1 - _MARGIN)))
        squares = squared_distances(points[again], self._history[-1])
        cluster[again] = squares.argmin(axis=1)
        two = np.sort(squares, axis=1)[:, :2]
        near[again] = np.sqrt(two[:, 0])
        following[again] = np.sqrt(two[:, 1]) if two.shape[1] > 1 else np.inf
        seen[again] = len(self._history) - 1
        return len(again)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return list_values(batch.column("x"))[0].reshape(batch.num_rows, -1)


def _assigned(history: list[np.ndarray]):
    """A step over batches that brings clusters and bounds up to the last centroids."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            if not batch.num_rows:
                continue
            state = [batch.column(name).to_numpy().copy() for name in ("cluster", "near", "following", "seen")]
            before = state[0].copy()
            bounds.assign(_points(batch), *state)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("x"), pa.array(before), *map(pa.array, state)],
                ["id", "x", "before", "cluster", "near", "following", "seen"])
    return step


def _measured(history: list[np.ndarray]):
    """The last step: clusters and exact distances."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assigned(history)(batches):
            own = history[-1][batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("cluster"), pa.array(np.square(_points(batch) - own).sum(axis=1))],
                ["id", "cluster", "distance"])
    return step


def _changes(stored: DataFrame) -> DataFrame:
    """How the round changed the number of vectors (place 0) and the sums of each cluster."""
    moves = F.explode(F.array(F.struct(F.col("cluster"), F.lit(1).alias("sign")),
                              F.struct(F.col("before").alias("cluster"), F.lit(-1).alias("sign"))))
    return (stored.where("cluster <> before").select(moves.alias("move"), "x").where("move.cluster >= 0")
            .select("move.*", F.posexplode(F.concat(F.array(F.lit(1).cast("bigint")), "x")).alias("place", "value"))
            .groupBy("cluster", "place").agg(F.sum(F.col("sign") * F.col("value")).alias("change")))


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Cluster ``vectors`` (id, x) from the centroids ``first``; returns their clusters and all centroids.

    In each round every vector joins the nearest centroid (the first of equally
    near ones), then each centroid with vectors becomes their mean, rounded
    down.  Finally vectors are assigned once more: ``id``, ``cluster`` and
    ``distance``, squared.  Components must be small enough for squared
    distances to fit 64 bits.
    """
    spark = vectors.sparkSession
    root = new_work_dir(spark, "clusters")
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, x array<bigint>, before int, cluster int, near double, following double, seen int")
    totals = np.zeros((len(first), first.shape[1] + 1), np.int64)
    history, current = [first], vectors.select(
        "id", "x", F.lit(-1).alias("cluster"), *(F.lit(0.0).alias(name) for name in ("near", "following")),
        F.lit(-1).alias("seen"))
    for number in range(rounds):
        path = f"{root}/{number}"
        current.mapInArrow(_assigned(list(history)), schema).write.parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        # A row per cluster and component, however many vectors there are.
        for cluster, place, change in _changes(stored).collect():
            totals[cluster, place] += change
        counts = totals[:, :1]
        history.append(np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), history[-1]))
        current = stored.drop("before")
    current.mapInArrow(_measured(list(history)), f"id {id_type}, cluster int, distance bigint") \
        .write.parquet(f"{root}/result")
    return spark.read.schema(f"id {id_type}, cluster int, distance bigint").parquet(f"{root}/result"), history


def kmeans(vectors: DataFrame, vector_id: str, column: str, size: int = 64, clusters: int = 40, rounds: int = 5,
           scale: int = 256, seed: int = 2) -> DataFrame:
    """Clusters of all vectors that have ``size`` finite components; others are left out.

    Components become integers, floor(``scale`` * component).  The first centroids
    are the vectors whose id has the least SHA-256 together with ``seed``; where
    there are fewer vectors than ``clusters``, each is one.  Returns a row per
    row: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all) and
    ``centroid_sha256``, of the centroid's components joined by commas.  Rows that
    repeat count each time, a NULL id is drawn as an empty one, and a table
    without such vectors gives no rows.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vector_id, column, size, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    drawn = whole.orderBy(draw, "x").limit(clusters).collect()
    first = np.array([row.x for row in drawn], np.int64).reshape(len(drawn), size)
    if not len(first):
        return whole.select(F.col("id").alias(vector_id), *(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"),
            ("centroid_sha256", "string"))))
    found, history = cluster_vectors(whole, first, rounds)
    inertias = {row.cluster: row.inertia
                for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in history[-1].tolist()]
    about = spark.createDataFrame(
        [(cluster, inertia, sum(inertias.values()), digests[cluster]) for cluster, inertia in inertias.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per cluster.
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(vector_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the table ``embeddings``."""
    return kmeans(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
