"""K-means against a plain version that measures every distance in every round."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from chequered.llm import clusters

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, cluster STRING, x INT"


def _plainly(rows: list[tuple], number: int, rounds: int, size: int) -> list[tuple]:
    points = [(vec_id, [math.floor(256 * v) for v in vector]) for vec_id, vector in rows
              if vector is not None and len(vector) == size and all(v is not None and math.isfinite(v) for v in vector)]
    points.sort(key=lambda p: hashlib.sha256(f"2:{p[0]}".encode()).hexdigest())
    centroids = [point for _, point in points[:number]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, point in points:
            members.setdefault(nearest(point)[1], []).append(point)
        centroids = [[sum(part) // len(part) for part in zip(*members[k])] if k in members else c
                     for k, c in enumerate(centroids)]
    found = [(vec_id, *reversed(nearest(point))) for vec_id, point in points]
    within = {k: sum(d for _, own, d in found if own == k) for k in range(number)}
    return sorted((vec_id, k, d, within[k], sum(within.values()),
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for vec_id, k, d in found)


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(6)
    # Coarse values make ties; odd vectors are left out.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25]) + i % 7 for _ in range(6)]) for i in range(400)]
    rows += [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] + [0.0] * 5),
             (904, [float("inf")] * 6), (905, [0.0] * 6), (906, [0.0] * 6), (907, [])]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(5)
    for number, rounds in ((12, 5), (1, 2), (3, 0)):
        got = clusters.kmeans(table, "vec_id", "embedding", size=6, clusters=number, rounds=rounds).collect()
        assert sorted(map(tuple, got)) == _plainly(rows, number, rounds, 6)
    few = table.where("vec_id < 3")
    assert len(clusters.kmeans(few, "vec_id", "embedding", size=6).collect()) == 3
    assert clusters.kmeans(table.where("vec_id > 906"), "vec_id", "embedding", size=6).count() == 0


def test_bounds_spare_most_comparisons_and_never_change_a_cluster():
    rng = np.random.default_rng(2)
    points = rng.integers(-50, 50, (2000, 8)) + rng.integers(0, 10, (2000, 1)) * 200
    history = [points[:10].copy()]
    state = [np.full(2000, -1, np.int32), np.zeros(2000), np.zeros(2000), np.full(2000, -1, np.int32)]
    compared = []
    for _ in range(8):
        compared.append(clusters.Bounds(history).assign(points, *state))
        squares = clusters.squared_distances(points, history[-1])
        assert (state[0] == squares.argmin(axis=1)).all()
        history.append(np.stack([points[state[0] == k].sum(axis=0) // max((state[0] == k).sum(), 1)
                                 if (state[0] == k).any() else history[-1][k] for k in range(10)]))
    assert compared[0] == 2000 and compared[-1] < 500
