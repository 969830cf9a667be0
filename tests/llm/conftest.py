"""Invented documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, digest STRING, x INT"


def _sentence(rng: random.Random, words: list[str], number: int) -> str:
    return " ".join(rng.choice(words) for _ in range(number))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Two made-up languages, copies, empty, NULL and very long texts, and a repeated row."""
    rng = random.Random(5)
    words = {"aa": [f"{a}{b}" for a in ("tor", "mel", "sin") for b in ("ka", "lo", "rum", "")],
             "bb": [f"{a}{b}" for a in ("öx", "zwi", "hjy") for b in ("pf", "gg", "üt", "")]}
    rows = [(i, _sentence(rng, words[lang], rng.randrange(25, 60)), lang, f"s{i % 2}")
            for i in range(60) for lang in [("aa", "bb")[i % 3 == 0]]]
    base = _sentence(rng, words["aa"], 80)
    rows += [(100, base, "aa", "s0"), (101, base.replace(" ", "\n", 3), "aa", None), (102, base + " end", "aa", "s1"),
             (103, None, None, None), (104, "", "aa", "s0"), (105, " \n\t", None, "s0"), (106, "### 123 ###", "bb", "s1"),
             (107, _sentence(rng, words["bb"], 30_000), "bb", "s0"), (108, "x" * 20_000, "aa", "s0"),
             (109, "tor mel", "aa", "s0"), (110, base, "aa", "s0"), (110, base, "aa", "s0")]
    return [(*row, "clash", 7) for row in rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
