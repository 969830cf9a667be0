"""Fill-in-the-middle training texts: a text's parts in another order, between markers.

A text is cut into units, a word with the white space before it, and at two
chosen units into prefix, middle and suffix.  A model that reads prefix and
suffix first learns to write what lies between.  All texts of a batch are
split, sorted into parts and joined again by Arrow's own functions, so no
Python object is made per word or text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "|".join((PREFIX, SUFFIX, MIDDLE))
# No UTF-8 text holds this byte.
_BREAK = b"\xff"


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All units of all texts in a row, and the text of each.

    White space behind the last word is a unit of its own.
    """
    lists = pc.split_pattern(pc.replace_substring_regex(texts, rb"([^\x20\x09-\x0D]+)", rb"\1" + _BREAK), _BREAK)
    units, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    # A text that ends in a word leaves an empty piece behind its last break.
    filled = pc.greater(pc.binary_length(units), 0)
    return pc.filter(units, filled), pc.filter(text, filled).to_numpy()


def _parts(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix."""
    units, text = _units(texts)
    counts = np.bincount(text, minlength=len(texts))
    cuts = np.sort(draws % (counts[:, None] + 1), axis=1)
    ordinals = np.arange(len(units)) - (np.cumsum(counts) - counts)[text]
    roles = (ordinals[:, None] >= cuts[text]).sum(axis=1)
    parts = []
    for role, sizes in enumerate(np.diff(cuts, axis=1, prepend=0, append=counts[:, None]).T):
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        own = pc.filter(units, pa.array(roles == role))
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, own), b""))
    return counts, parts


def _characters(part: pa.Array, form: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(form, "plain"), None, pc.utf8_length(part.view(pa.string())).cast(pa.int64()))


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, form = batch.column("text").cast(pa.binary()), batch.column("form")
        draws = np.stack([batch.column(name).to_numpy() for name in ("cut_a", "cut_b")], axis=1)
        counts, (prefix, middle, suffix) = _parts(texts, draws)
        p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
        output = pc.case_when(
            pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b""),
            pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b""), texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), form, _characters(prefix, form),
             _characters(middle, form), output.view(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of these with the suffix first.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row per row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, which is ``<P>``prefix``<S>``suffix``<M>``middle
    for the form ``psm``, ``<S>``suffix``<P>``prefix``<M>``middle for ``spm`` and the
    text itself for ``plain``, where both lengths are NULL.  Texts that are empty
    or hold a marker stay plain.  Choices depend on ``seed`` and doc_id alone, so
    repeated rows fare alike.  NULL counts as an empty text, a NULL doc_id as an
    empty one; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    form = (F.when((F.col("text") == "") | F.col("text").rlike(_MARKER) | (draw[2] % 100 >= rate), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    chosen = documents.select("doc_id", text, digest.alias("digest")).select(
        "doc_id", "text", form.alias("form"), draw[0].alias("cut_a"), draw[1].alias("cut_b"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(_rearranged, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, "
                                          "middle_chars bigint, output string")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Texts that hold markers stay plain, so these are the three that were put in.
    part = F.split(output, _MARKER, -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the rearranged texts of the table ``documents``, and of what they restore to."""
    return fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
