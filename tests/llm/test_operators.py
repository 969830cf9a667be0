"""Each corpus operator against a plain or exact version on small invented documents."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chequered.llm import (byte_bpe, exact_dedup, language_id, mixing, near_dedup, outliers, pu_quality,
                           sharding, token_store, toxicity)
from chequered.session import new_work_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def _digest(text: str | None) -> str:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_exact_dedup_marks_copies_and_remembers_them(spark, odd_documents, odd_rows, no_documents):
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "index"), 4)
    groups = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(_digest(text), []).append(doc_id)
    got = exact_dedup.deduplicate(odd_documents, index).collect()
    assert len(got) == len(odd_rows)
    for row in got:
        group = groups[row.text_sha256]
        assert row.doc_id in group and row.keep_id == min(group) and row.group_size == len(group)
        assert row.kept == (row.doc_id == min(group))
    later = spark.createDataFrame([(1000, odd_rows[0][1]), (1001, "never seen"), (1002, "never  seen")],
                                  "doc_id BIGINT, text STRING")
    assert {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()} == {
        1000: (odd_rows[0][0], False), 1001: (1001, True), 1002: (1001, False)}
    assert exact_dedup.deduplicate(no_documents, index).count() == 0


def test_near_dedup_classes_equal_brute_force(spark, odd_documents, odd_rows, no_documents):
    sets = {}
    for doc_id, text, *_ in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            either = len(sets[a] | sets[b])
            if a < b and (not either or len(sets[a] & sets[b]) >= 0.8 * either) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    got = near_dedup.near_duplicates(odd_documents).collect()
    assert len(got) == len(odd_rows) and {r.doc_id: r.class_id for r in got} == label
    assert near_dedup.near_duplicates(no_documents).count() == 0


def test_near_dedup_finds_pairs_among_pages_of_one_template(spark):
    rng = np.random.default_rng(3)
    template = [f"t{k}" for k in range(404)]
    rows = []
    for pair in range(250):
        own = [f"w{k}" for k in rng.integers(0, 10**9, 55)]
        # Strangers share the template alone and are 0.78 alike, the two of a pair 0.84.
        rows += [(2 * pair + k, " ".join(template + own[:15] + [f"x{n}" for n in rng.integers(0, 10**9, 40)]))
                 for k in range(2)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(500)}


def test_similar_texts_share_a_band_however_often_a_passage_recurs():
    rng = np.random.default_rng(4)
    for _ in range(100):
        shared, *own = [" ".join(f"w{n}" for n in rng.integers(0, 10**9, size)) for size in (904, 96, 96)]
        keys = near_dedup.band_keys(pa.array([" ".join([shared] + [passage] * 20) for passage in own]))
        assert (keys[0] == keys[1]).any()


def test_sketches_estimate_probability_jaccard():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    signs = [near_dedup.sketch(near_dedup.mix(x), np.zeros(300, int), np.ones(300), 1, 4000) for x in (a, b)]
    assert abs((signs[0] == signs[1]).mean() - 0.5) < 0.04


def test_shards_are_even_and_slots_have_no_gaps(odd_documents, odd_rows, no_documents):
    got = sharding.assign_shards(odd_documents, 5).collect()
    assert len(got) == len(odd_rows)
    loads = Counter(r.shard for r in got)
    assert max(loads.values()) - min(loads.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in sorted(loads) for k in range(loads[s])]
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in odd_rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in got)
    assert sharding.assign_shards(no_documents, 5).count() == 0


def test_headroom_keeps_loads_bounded_and_moves_few():
    counts = {cell: 1 + cell % 5 for cell in range(0, sharding.CELLS, 50)}
    def home(shards):
        return {(cell, rank): shard for cell, first, after, shard, _ in sharding.place_cells(counts, shards, 0.1)
                for rank in range(first, after)}
    before, after = home(16), home(17)
    assert max(Counter(before.values()).values()) <= sum(counts.values()) / 16 * 1.1 + 1
    assert sum(before[key] != after[key] for key in before) < 0.2 * len(before)


def test_statistics_and_fixed_rules_equal_plain_python(odd_documents, odd_rows, no_documents):
    texts = {doc_id: text or "" for doc_id, text, *_ in odd_rows}
    texts[-1] = "one two\nthree # four\none two\n\n" + "a b c d e f g h i " * 3
    column = pa.array(texts.values())
    for text, *got in zip(texts.values(), *outliers.statistics(column)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(covered)]
    got = {r.doc_id: r for r in outliers.robust_outliers(odd_documents).collect()}
    assert set(got) == {row[0] for row in odd_rows}
    assert all(not r.kept for r in got.values() if r.base_failed)
    assert got[103].base_failed and got[100].kept and not got[108].kept
    assert outliers.robust_outliers(no_documents).count() == 0


def test_languages_of_documents_not_learned_from(spark, odd_documents, odd_rows, no_documents):
    model = language_id.learn(odd_documents.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r.found for r in odd_documents.select(
        "doc_id", language_id.language("text", model, spark).alias("found")).collect()}
    assert all(got[row[0]].lang_pred == row[2] for row in odd_rows if row[0] < 60)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (103, 104, 105, 106))
    nothing = language_id.learn(no_documents)
    assert odd_documents.select(language_id.language("text", nothing, spark).alias("f")).where(
        "f.lang_pred <> 'und'").count() == 0


def test_mixing_reaches_its_targets(odd_documents, no_documents):
    documents = odd_documents.where("doc_id < 60")
    classifier = mixing.learn_domains(documents.withColumn("domain", F.col("lang")))
    measured = mixing.measure_documents(documents, classifier)
    mixture = mixing.fit_mixture(measured, classifier, {"aa": 1.0, "bb": 3.0})
    rows = mixing.mixing_rates(measured, mixture).collect()
    totals = {domain: sum(r.rate * r.n_tokens * r.shares[domain] for r in rows) for domain in ("aa", "bb")}
    assert abs(totals["bb"] / sum(totals.values()) - 0.75) < 0.01 and min(r.rate for r in rows) >= 0
    everything = mixing.measure_documents(odd_documents, classifier)
    assert mixing.mixing_rates(everything, mixture).count() == odd_documents.count()
    raised = mixing.repeat_by_rate(documents, mixing.fit_mixture(measured, classifier, least_rate=1.0))
    assert raised.columns == documents.columns and raised.select("doc_id").distinct().count() == 60


def test_measuring_long_columns_takes_little_memory():
    classifier = mixing.DomainClassifier(list("abcdef"), np.zeros((mixing.SLOTS, 6)))
    tracemalloc.start()
    found = mixing._measure(pa.array([" " + "word " * 2000] * 400), classifier)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.field("n_tokens").to_pylist() == [2000] * 400
    assert peak < 80e6


def test_mixing_without_documents_or_domains(odd_documents, no_documents):
    unlabelled = mixing.learn_domains(odd_documents.withColumn("domain", F.lit(None).cast("string")))
    for documents in (odd_documents, no_documents):
        measured = mixing.measure_documents(documents, unlabelled)
        mixture = mixing.fit_mixture(measured, unlabelled)
        rates = mixing.mixing_rates(measured, mixture).collect()
        assert len(rates) == documents.count() and all(r.rate == 1 and r.shares == {} for r in rates)
        assert mixing.repeat_by_rate(documents, mixture).count() == documents.count()


def test_token_store_round_trip(spark, odd_documents, odd_rows, no_documents):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for doc_id, text in sorted((row[0], row[1] or "") for row in odd_rows):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for documents, expected in ((odd_documents, want), (no_documents, [])):
        folder = new_work_dir(spark, "tokens")
        token_store.write_tokens(documents, folder, path, 2)
        assert sorted(map(tuple, token_store.read_documents(spark, folder).collect())) == expected
    ids = np.random.default_rng(1).integers(0, 2**32, token_store.BLOCK_IDS + 5, np.uint32)
    assert (token_store.unpack(token_store.pack(ids)) == ids).all()


def test_byte_bpe_equals_tiktoken_and_decodes(odd_documents, odd_rows, no_documents):
    codec = byte_bpe.Codec(open(RANKS, "rb").read())
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = {row[0]: row[1] or "" for row in odd_rows}
    both = byte_bpe.decode(byte_bpe.encode(odd_documents, RANKS), RANKS).collect()
    assert len(both) == len(odd_rows)
    for row in both:
        assert row.ids == plain.encode_ordinary(texts[row.doc_id]) and bytes(row.decoded) == texts[row.doc_id].encode()
    assert byte_bpe.token_digests(no_documents, RANKS).count() == 0


def test_pieces_of_joined_texts_begin_where_the_pattern_matches():
    # Made-up texts of characters that the pattern treats in different ways.
    signs = [*"ab st1²Ⅷ.'é中😀\u3000\x85", "  ", "\n", " \n ", "'s", "'re", "'ll", " 've", "''t", "'"]
    texts = ["".join(np.random.default_rng(seed).choice(signs, seed % 12)) for seed in range(3000)]
    firsts = np.cumsum([0, *map(len, texts)])
    expected = [first + found.start() for first, text in zip(firsts, texts)
                for found in regex.finditer(byte_bpe.PATTERN, text)]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    assert byte_bpe.piece_begins(points, firsts).tolist() == expected


def test_quality_without_bad_examples(spark, no_documents):
    # Invented texts: plain words, and words followed by signs.
    rows = [(i, " ".join(["plain words"] * (5 + i % 7)) if i % 4 else "buy### now$$$ " * (3 + i % 5))
            for i in range(400)] + [(1000, None), (1001, "")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {r.doc_id: r for r in pu_quality.score_quality(documents, documents.where("doc_id % 4 = 1")).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == (i % 4 > 0) for i in range(400))
    assert pu_quality.score_quality(documents, no_documents).agg(F.max("score")).first()[0] == 0
    assert pu_quality.score_quality(no_documents, documents).count() == 0


@pytest.fixture(scope="module")
def examples(spark):
    # Invented texts: a few made-up insults mark the toxic ones.
    insults = ["grumbleface", "snotbag", "wretchling"]
    rows = [(i, f"word{i % 9} other{i % 5} thing{i % 11}" + (f" {insults[i % 3]} {insults[i % 2]}" if i % 5 == 0 else ""),
             int(i % 5 == 0)) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")


def test_toxicity_of_unseen_texts_and_its_evidence(spark, examples, no_documents):
    index = toxicity.learn_examples(examples.drop("toxic"), examples.drop("text"))
    unseen = spark.createDataFrame([(1, "you grumbleface of a snotbag"), (2, "other3 thing4 words"), (3, None), (4, "")],
                                   "doc_id BIGINT, text STRING")
    got = {r.doc_id: r for r in toxicity.score_toxicity(unseen, index).collect()}
    assert [got[i].predicted for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert got[1].evidence and all(i % 5 == 0 for i in got[1].evidence)
    nothing = toxicity.learn_examples(no_documents, examples)
    assert toxicity.score_toxicity(unseen, nothing).agg(F.max("score")).first()[0] == 0


def test_sampled_examples_keep_the_share_of_toxic_ones(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEARN_DOCUMENTS", 500)
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"),
                                    (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    index = toxicity.learn_examples(rows.drop("toxic"), rows.drop("text"))
    assert abs(index.idle_share - 0.1) < 0.05


def test_all_of_many_telling_terms_are_used(spark):
    words = " ".join(a + b + c for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst" for c in "abcdefghijklmnop")
    rows = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    texts = rows.select("doc_id", F.when(F.col("toxic") == 1, words).otherwise("other words").alias("text"))
    assert len(toxicity.learn_examples(texts, rows).terms) == 6400


def test_block_bounds_lose_no_neighbour():
    rng = np.random.default_rng(2)
    vocabulary = [f"term{k}" for k in range(40)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 8))) for _ in range(900)]
    column = pa.array(texts)
    terms = np.unique(toxicity._terms(column)[0])
    index = toxicity.ExampleIndex.of(terms, toxicity._counted(column, terms), np.arange(900), rng.integers(0, 2, 900).astype(float))
    for row in range(0, 900, 30):
        _, term, counts = toxicity._counted(column[row:row + 1], terms)
        weights = counts * index.idf[term]
        weights = weights / np.sqrt((weights ** 2).sum())
        everything = index._cosines(term, weights, np.arange(index.most.shape[1]))
        _, cosines = index.nearest(term, weights, toxicity.NEIGHBOURS)
        assert np.allclose(cosines, np.sort(everything)[::-1][:len(cosines)])
