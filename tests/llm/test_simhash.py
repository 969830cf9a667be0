"""SimHash groups against all pairs, on texts and on bare fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from chequered.llm import simhash
from chequered.operators.graph import min_label_components


def _groups(values: list[int]) -> dict[int, int]:
    """The least value reachable over steps of three bits or less, by comparing all pairs."""
    label = {value: value for value in values}
    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 3 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {value: low if old == high else old for value, old in label.items()}
    return label


def _plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text))
    shingles = [" ".join(words[at:at + 3]) for at in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_of_texts_equal_brute_force(spark, odd_documents, odd_rows, no_documents):
    rng = random.Random(8)
    base = [rng.choice(["Sol", "fa", "MI", "ré", "do"]) + str(rng.randrange(50)) for _ in range(400)]
    # Made-up near copies: one word differs.
    copies = [(1000 + at, " ".join(base[:at * 9] + ["other"] + base[at * 9 + 1:])) for at in range(40)]
    rows = [(row[0], row[1]) for row in odd_rows] + copies
    prints = {doc_id: _plain_fingerprint(text or "") for doc_id, text in rows}
    label = _groups(list(prints.values()))
    least = {}
    for doc_id, value in prints.items():
        least[label[value]] = min(least.get(label[value], doc_id), doc_id)
    documents = odd_documents.select("doc_id", "text").unionByName(
        spark.createDataFrame(copies, "doc_id BIGINT, text STRING"))
    got = simhash.similar_groups(documents).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        doc_id: (f"{value:016x}", least[label[value]]) for doc_id, value in prints.items()}
    assert len(set(least.values())) < len(set(prints.values()))
    assert simhash.similar_groups(no_documents).count() == 0


def test_links_join_all_values_within_three_bits_and_no_others(spark):
    rng = random.Random(9)
    values = {0, 2**64 - 1, 7, 8}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            values.add(value)
            # Chains of neighbours, and some that are just too far apart.
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4])))
    signed = {value - 2**64 if value >> 63 else value: value for value in values}
    table = spark.createDataFrame([(value,) for value in signed], "fingerprint BIGINT")
    near = simhash.with_possible_neighbours(table)
    found = simhash.links(near)
    ends = found.unionByName(found.selectExpr("center", "center AS fingerprint"))
    got = {}
    for fingerprint, component in min_label_components(ends, "fingerprint", ["center"]).collect():
        got.setdefault(component, set()).add(signed[fingerprint])
    expected = {}
    for value, label in _groups(list(values)).items():
        expected.setdefault(label, set()).add(value)
    assert sorted(map(sorted, got.values())) == sorted(sorted(group) for group in expected.values() if len(group) > 1)
    assert near.count() < len(values)
