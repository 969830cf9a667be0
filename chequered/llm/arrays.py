"""Texts as numpy arrays inside Arrow tasks: bounded slices, word spans, hashes.

Every function works on the UTF-8 bytes of a whole column at once, so no
Python object is made per word.  Words are runs of bytes other than ASCII
white space (blank and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text at most.

    A single longer text makes a slice of its own; nothing is cut within a row.
    """
    return slices(batches, lambda batch: utf8(batch.column(column))[1], limit)


def slices(batches: Iterable[pa.RecordBatch], offsets_of: Callable[[pa.RecordBatch], np.ndarray],
           limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of rows whose offsets span ``limit`` at most, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = offsets_of(batch)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list per row from all values and where each row's begin (one more at the end)."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and their offsets, the reverse of :func:`list_column`."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more at the end).

    NULL counts as an empty text.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more at the end)."""
    ink = np.zeros(len(data) + 2, bool)
    ink[1:-1] = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = ink[1:] & (~ink[:-1] | edge)
    ends = ink[:-1] & (~ink[1:] | edge)
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]).cumprod()
                 for base in (_ODD, inverse))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere.

    One running polynomial sum over all bytes gives every span by a difference.
    """
    size = 1 << max(21, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_shingles(hashes: np.ndarray, first: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words within a text; returns hashes, their texts and first words.

    A text of fewer words has one shingle of all its words, one without words has none.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - first[text]
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    left = counts[text] - place
    for k in range(width):
        total *= _ODD
        total += np.where(left > k, padded[k:k + len(hashes)], np.uint64(0))
    whole = (left >= width) | (place == 0)
    return mix(total[whole]), text[whole], np.flatnonzero(whole)


def letters(text: str | Column) -> Column:
    """Lower-case words of letters alone, each between blanks; one blank without letters."""
    edge = F.lit(" ")
    return F.regexp_replace(F.lower(F.concat(edge, F.coalesce(text, F.lit("")), edge)), r"[^\p{L}]+", " ")


def byte_grams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` bytes within a text as integers, and where those of each text begin."""
    data, offsets = utf8(column)
    count = max(len(data) - size + 1, 0)
    grams = np.zeros(count, np.int64)
    for k in range(size):
        grams = grams << 8 | data[k:k + count]
    inside = np.ones(count, bool)
    for k in range(1, size):
        across = offsets[1:-1] - k
        inside[across[(across >= 0) & (across < count)]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], before[np.minimum(offsets, count)]
