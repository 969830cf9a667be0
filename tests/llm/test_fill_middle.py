"""Fill-in-the-middle texts against a plain version, text by text."""

from __future__ import annotations

import hashlib
import re

from chequered.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plainly(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark, odd_documents, no_documents):
    texts = ["  two  words \t ", "x", "é 漢字 ß \U0001f600 z", "a <P> b c", "ends in <", "\x0b\x0c", "<P", "S> < M>"]
    # Enough ids for every text to meet every form.
    more = spark.createDataFrame([(8 * k + n, text) for k in range(40) for n, text in enumerate(texts)],
                                 "doc_id BIGINT, text STRING")
    rows = odd_documents.select("doc_id", "text").unionByName(more).unionByName(
        spark.createDataFrame([(None, "a b c d e")], "doc_id BIGINT, text STRING"))
    expected = [(row.doc_id, *_plainly(row.doc_id, row.text or ""), row.text or "") for row in rows.collect()]
    made = fill_middle.fill_in_middle(rows)
    got = made.withColumn("restored", fill_middle.restored("output", "form")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(no_documents).count() == 0

