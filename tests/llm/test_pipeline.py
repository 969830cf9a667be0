"""The corpus pipeline on the odd documents."""

from __future__ import annotations

import corpus_pipeline
from chequered.session import new_work_dir


def test_every_stage_takes_odd_rows_and_keeps_clean_documents(spark, odd_documents):
    docs, kept = odd_documents, {}
    for name, stage in corpus_pipeline.STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    clean = set(range(60)) | {100, 107, 108, 109}
    assert kept["language ID"] == clean | {101, 102, 110}
    assert kept["exact dedup"] == clean | {102}
    assert kept["near dedup"] == kept["mixing"] == kept["byte-level BPE"] == clean


def test_every_stage_takes_an_empty_table(spark, no_documents):
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_rows_that_share_an_id_follow_their_own_verdict(spark):
    # Made-up rows: id 2 holds a copy and a text of its own, and so do rows without an id.
    text = " ".join(f"word{n % 17}x{n}" for n in range(60))
    rows = [(1, text, "s"), (2, text, "s"), (2, "a text of its own", "s"), (None, text, "s"), (None, "another one", "s"),
            (None, "another one", "s"), (3, text + " end", "s"), (3, "also its own", "s")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, `dotted.name` STRING")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert sorted(map(tuple, exact.collect()), key=str) == sorted([rows[0], rows[2], rows[4], *rows[6:]], key=str)
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert sorted(map(tuple, near.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[7]], key=str)
