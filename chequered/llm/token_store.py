"""A compact store of token ids: byte planes of fixed blocks, with an index.

Documents lie in the store in order of ``doc_id``.  A chunk holds whole
documents; its ids are cut into blocks of a fixed size, each block is turned so
that all first bytes come first, then all second bytes and so on, and every
such plane is compressed with zstandard.  High bytes of ids are nearly constant
and shrink to almost nothing that way.

The store is a Parquet dataset of chunks, so it can lie on any storage that
Spark reaches, is written by task commits and survives lost executors.  Its
columns ``part``, ``chunk``, ``start``, ``doc_ids`` and ``lengths`` are the index:
they are read without the planes.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chequered.llm.arrays import span_hashes, text_slices, utf8, words
from chequered.session import new_work_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
_PLANES = 4
# Words whose ids a task remembers before it starts anew, and pieces of words that it keeps even then.
_KNOWN_WORDS = 3_000_000
_KNOWN_PIECES = 1 << 18
# Letters that have one lower-case form, and punctuation behind them.
_PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]*)").fullmatch
# Byte-level tokenizers write a byte as the character of its number, or from 256 on if that one is invisible.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {byte: 256 + place for place, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def pack(ids: np.ndarray) -> list[bytes]:
    """The compressed planes of all blocks of ``ids``, block by block."""
    squeeze = zstandard.ZstdCompressor().compress
    blocks = (ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, _PLANES)
              for at in range(0, len(ids), BLOCK_IDS))
    return [squeeze(np.ascontiguousarray(block[:, plane]).tobytes())
            for block in blocks for plane in range(_PLANES)]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The reverse of :func:`pack`."""
    restore = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(restore(plane), np.uint8) for plane in planes[at:at + _PLANES]], axis=1)
              for at in range(0, len(planes), _PLANES)]
    return np.concatenate([np.ascontiguousarray(block).view("<u4").ravel() for block in blocks]
                          or [np.zeros(0, "<u4")])


class WordEncoder:
    """Encodes texts word by word with a tokenizer, each new word once.

    It suits byte-level tokenizers that ignore case, drop white space and split letters
    from other characters.  Text that looks like a special token is ordinary text.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize

        # Ids are kept as bytes, which cost less memory than numbers.
        @lru_cache(maxsize=_KNOWN_PIECES)
        def piece_ids(text: str, single: bool) -> bytes:
            if not single:
                pieces = [piece for piece, _ in split(normalize(text))]
            elif text.isascii():
                pieces = [text]
            else:
                pieces = [text.encode().decode("latin-1").translate(_BYTE_SIGNS)]
            return array("I", [token.id for piece in pieces for token in tokenize(piece)]).tobytes()

        self._piece_ids = piece_ids
        self._forget()

    def _forget(self) -> None:
        # Words are told apart by 64-bit hashes, in ascending order with the number of each.
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end_id`` after it, and how many each text has."""
        if len(self._hashes) > _KNOWN_WORDS:
            self._forget()
        data, offsets = utf8(texts)
        starts, ends, first = words(data, offsets)
        hashes, example, order = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, 0)[at] != hashes
        new[at == len(self._hashes)] = True
        line, spans = data.tobytes(), example[new]
        numbers = np.arange(new.sum()) + len(self._hashes)
        self._learn([line[start:end] for start, end in zip(starts[spans].tolist(), ends[spans].tolist())])
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._numbers = np.insert(self._numbers, at[new], numbers)

        found = self._numbers[np.searchsorted(self._hashes, hashes)][order]
        lengths = np.diff(self._begins)[found]
        before = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(before[first])
        at = np.repeat(self._begins[found] - before[:-1], lengths) + np.arange(before[-1])
        return np.insert(self._ids[at], np.cumsum(counts), end_id), counts + 1

    def _learn(self, spelled: list[bytes]) -> None:
        """Add the ids of new words.

        Most are letters with some punctuation behind them, which other words have too.
        """
        found = []
        for word in spelled:
            text = word.decode()
            if plain := _PLAIN_WORD(text.lower()):
                letters, rest = plain.groups()
                ids = self._piece_ids(letters, True)
                found.append(ids + self._piece_ids(rest, True) if rest else ids)
            else:
                found.append(self._piece_ids(text, False))
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(found), np.uint32)])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self._begins = np.concatenate([self._begins, self._begins[-1] + np.cumsum(sizes)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) into a new store at ``path``.

    Every row is stored, with ``end_id`` after its ids; NULL and empty texts have
    that id alone.  Rows that repeat a doc_id follow each other, by text.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        encoder = _encoder(definition.value)
        for piece in text_slices(batches, limit=1 << 20):
            held.append((*encoder.encode(piece.column("text"), end_id), piece.column("doc_id")))
            if sum(len(ids) for ids, _, _ in held) >= CHUNK_IDS:
                yield _chunk(part, chunk, start, held)
                chunk, start, held = chunk + 1, start + sum(len(ids) for ids, _, _ in held), []
        if held:
            yield _chunk(part, chunk, start, held)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(chunks, f"part int, chunk int, start bigint, n_ids bigint, doc_ids array<{id_type}>, "
                         "lengths array<int>, planes array<binary>")
     .write.option("compression", "none").parquet(path))


def _chunk(part: int, chunk: int, start: int, held: list) -> pa.RecordBatch:
    ids = np.concatenate([ids for ids, _, _ in held])
    doc_ids = pa.concat_arrays([doc_ids for _, _, doc_ids in held])
    lengths = np.concatenate([lengths for _, lengths, _ in held])
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([start], pa.int64()),
         pa.array([len(ids)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
         pa.array([lengths], pa.list_(pa.int32())), pa.array([pack(ids)], pa.list_(pa.binary()))],
        ["part", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store as ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.parquet(path)
    # One row per writing task, so a single running total over them stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = unpack(one.column("planes")[0].as_py())
                lengths = np.array(one.column("lengths")[0].as_py(), np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - size:end].tobytes()) for size, end in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), one.column("part")[0].as_py(), np.int32)),
                     one.column("doc_ids")[0].values, pa.array(one.column("start")[0].as_py() + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = chunks.select("part", "start", "doc_ids", "lengths", "planes").mapInArrow(
        documents, f"part int, doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of the table ``documents`` and read every document back."""
    path = new_work_dir(spark, "token-store")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_documents(spark, path)
