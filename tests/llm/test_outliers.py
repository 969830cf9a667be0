"""Outliers against a plain version that works through one group after the other."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from chequered.llm import outliers


def _values(row) -> list[float]:
    n = row.n_words
    counts = (row.n_symbols, row.n_dup_lines, row.n_repeat_words)
    return [math.log1p(n), row.word_chars / n, *[math.sqrt(x / n) for x in counts]]


def _distances(x, center, spread):
    off = x - center
    return np.einsum("ni,ij,nj->n", off, np.linalg.inv(spread + np.diag(np.square(outliers.LEAST_SPREAD))), off)


def _cut(distances):
    return np.sort(distances)[math.ceil(outliers.CLOSEST * len(distances)) - 1]


def _closest(x):
    """Number, mean and covariance of the documents that lie closest together."""
    chosen = x
    for _ in range(outliers.STEPS):
        distances = _distances(x, chosen.mean(axis=0), np.cov(chosen.T, bias=True))
        chosen = x[distances <= _cut(distances)]
    return len(chosen), chosen.mean(axis=0), np.cov(chosen.T, bias=True)


def _judged(x: np.ndarray, languages: np.ndarray, sources: np.ndarray) -> np.ndarray:
    raw, scale = np.zeros(len(x)), np.zeros(len(x))
    groups = sorted(set(zip(languages, sources)))
    for language, source in groups:
        here = (languages == language) & (sources == source)
        n, center, spread = _closest(x[here])
        _, whole_center, whole_spread = _closest(x[languages == language])
        own = n / (n + outliers.PRIOR)
        apart = center - whole_center
        raw[here] = _distances(x[here], own * center + (1 - own) * whole_center,
                               own * spread + (1 - own) * whole_spread + own * (1 - own) * np.outer(apart, apart))
    for language, source in groups:
        here = (languages == language) & (sources == source)
        own = here.sum() / (here.sum() + outliers.PRIOR)
        cuts = [max(_cut(raw[rows]) / outliers.CHI_SQUARED_AT_CLOSEST, 1) for rows in (here, languages == language)]
        scale[here] = cuts[0] ** own * cuts[1] ** (1 - own)
    return raw / scale


@pytest.fixture(scope="module")
def planted():
    """Made-up texts of two languages, in large and very small sources, and a few full of signs or endless words."""
    rng = random.Random(11)
    sizes = {("aa", "big"): 300, ("aa", "small"): 12, ("aa", "one"): 1, ("bb", "big"): 150, ("bb", "small"): 30}
    rows = []
    for (lang, source), number in sizes.items():
        length = 4 if lang == "aa" else 9
        for _ in range(number):
            words = ["".join(rng.choices("abcdefgh", k=rng.randint(length - 2, length + 2)))
                     for _ in range(rng.randint(40, 400))]
            rows.append((len(rows), " ".join(words), lang, source, False))
    for lang, source in [("aa", "big"), ("aa", "small"), ("bb", "big"), ("bb", "small"), ("aa", "alone")]:
        rows.append((len(rows), " ".join("#$%&" * 3 + str(k) for k in range(60)), lang, source, True))
        rows.append((len(rows), " ".join("x" * 60 + str(k) for k in range(60)), lang, source, True))
    return rows


def test_distances_match_the_plain_version(spark, planted):
    documents = spark.createDataFrame(planted,
                                      "doc_id BIGINT, text STRING, lang STRING, source STRING, planted BOOLEAN")
    got = sorted(outliers.robust_outliers(documents).collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in got] == [row[0] for row in planted]
    assert not any(row.base_failed for row in got)
    expected = _judged(np.array([_values(row) for row in got]), np.array([row[2] for row in planted]),
                       np.array([row[3] for row in planted]))
    np.testing.assert_allclose([row.distance for row in got], expected, rtol=1e-6, atol=1e-9)
    kept = np.array([row.kept for row in got])
    assert (kept == (expected <= outliers.FARTHEST)).all()
    spoiled = np.array([row[4] for row in planted])
    assert not kept[spoiled].any()
    assert kept[~spoiled].mean() > 0.99


def test_a_small_source_is_judged_by_its_own_language(spark, planted):
    """Words of usual length in one language are far too long for the other."""
    documents = spark.createDataFrame([row[:4] for row in planted if not row[4]],
                                      "doc_id BIGINT, text STRING, lang STRING, source STRING")
    long_words = " ".join(f"abcdefg{k}" for k in range(10, 100))
    mixed = documents.unionByName(spark.createDataFrame(
        [(9001, long_words, "aa", "new"), (9002, long_words, "bb", "new")], documents.schema))
    distance = {row.doc_id: row.distance for row in outliers.robust_outliers(mixed).collect()}
    assert distance[9001] > outliers.FARTHEST > distance[9002]
