"""Byte-level BPE: texts to token ids by a file of ranks, and back.

The ranks file has a line per token, its bytes in base64 and its rank, which is
its id.  A slice of texts is cut into pieces all at once, by the kinds of its
characters, and each distinct piece is encoded once.
Pieces of similar length are the rows of one padded matrix of ids; each round
merges the leftmost pair of least rank in every row, and as each row then loses
one id, the matrix shrinks by a column.  Ranks of pairs come from a hash table.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.arrays import list_column, list_values, slices, text_slices

# The split pattern that belongs to the ranks: each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer pieces are merged one by one with a heap instead of as matrix rows.
LONGEST_ROW = 128
_PAD = (1 << 20) - 1
_NEVER = np.int32(2**31 - 1)
_SLICE_IDS = 1 << 20


class PairRanks:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self._pairs = pairs
        self._keys = np.array([left << 20 | right for left, right in pairs] or [-1], np.int64)
        self._ranks = np.array(list(pairs.values()) or [0], np.int32)
        self._shift = np.uint64(64 - max(4, (4 * len(self._keys)).bit_length()))
        self._slots = np.full(1 << int(64 - self._shift), -1, np.int32)
        at, todo = self._start(self._keys), np.arange(len(self._keys), dtype=np.int32)
        while len(todo):
            free = todo[self._slots[at[todo]] < 0]
            self._slots[at[free]] = free
            todo = todo[self._slots[at[todo]] != todo]
            at[todo] = (at[todo] + 1) % len(self._slots)

    def _start(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> self._shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of pairs; ``_NEVER`` where a pair does not merge."""
        keys = left.astype(np.int64) << 20 | right
        at, live = self._start(keys), np.arange(len(keys))
        found = np.full(len(keys), _NEVER, np.int32)
        while len(live):
            slot = self._slots[at[live]]
            hit = (slot >= 0) & (self._keys[slot] == keys[live])
            found[live[hit]] = self._ranks[slot[hit]]
            live = live[(slot >= 0) & ~hit]
            at[live] = (at[live] + 1) % len(self._slots)
        return found

    def get(self, left: int, right: int) -> int | None:
        return self._pairs.get((left, right))


_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    points = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(points), _OTHER, np.uint8)
    for kind, run in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(run, points):
            kinds[found.start():found.end()] = kind
    return kinds


def piece_begins(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where the matches of ``PATTERN`` begin in texts that lie one after another.

    ``points`` are their code points and ``firsts`` the places where texts begin.
    A piece is a run of one kind.  The last white space before another kind leaves
    its run, and joins what follows if it is a blank.  ``'s`` and the like are
    pieces where an apostrophe begins one.
    """
    kinds = _kinds()[points]
    new_text = np.zeros(len(points) + 1, bool)
    new_text[firsts] = True
    new_text[-1] = True
    begins = new_text[:-1].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~new_text[1:-1])
    begins[last] = True
    begins[last[points[last] == ord(" ")] + 1] = False

    quotes = np.flatnonzero((points == ord("'")) & begins)
    following = np.concatenate([points, [0, 0]])
    inside = ~np.concatenate([new_text, [True]])
    one, two = following[quotes + 1], following[quotes + 2]
    near = inside[quotes + 1]
    short = near & np.isin(one, [ord(letter) for letter in "stmd"])
    long = near & inside[quotes + 2] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                                        | (one == ord("l")) & (two == ord("l")))
    begins[quotes[short | long] + 1] = False
    after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
    after = after[after < len(points)]
    begins[after[kinds[after] == _LETTER]] = True
    return np.flatnonzero(begins)


class Codec:
    """Encoder and decoder for one set of ranks."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        self.pairs = PairRanks({
            (self.ranks[token[:cut]], self.ranks[token[cut:]]): rank
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks})
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array([len(token) for token in tokens])
        self._begins = np.cumsum(self._lengths) - self._lengths
        self._text = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin (one more at the end)."""
        joined = "".join(texts)
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        firsts = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        cuts = piece_begins(np.frombuffer(joined.encode("utf-32-le"), np.uint32), firsts)
        data = np.frombuffer(joined.encode(), np.uint8)
        # Bytes that begin a character.
        places = np.flatnonzero(data & 0xC0 != 0x80)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts), [
            None, pa.py_buffer(np.append(places[cuts], len(data)).astype(np.int64)), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        ids, begins = self._encode_pieces(distinct.dictionary.cast(pa.binary()))
        order = distinct.indices.to_numpy()
        lengths = np.diff(begins)[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return _gather(ids, begins[order], lengths, ends), ends[np.searchsorted(cuts, firsts)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where those of each text begin."""
        lengths = self._lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return _gather(self._text, self._begins[ids], lengths, ends), ends[offsets]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
        data, starts, sizes = np.frombuffer(pieces.buffers()[2], np.uint8), offsets[:-1], np.diff(offsets)
        whole = pc.fill_null(pc.index_in(pieces, value_set=self._tokens), -1).to_numpy(zero_copy_only=False)
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        width = 2
        while width <= LONGEST_ROW:
            rows = np.flatnonzero((whole < 0) & (sizes <= width) & (sizes > width // 2))
            if len(rows):
                inside = np.arange(width) < sizes[rows, None]
                ids = np.full((len(rows), width), _PAD, np.int32)
                at = (starts[rows, None] + np.arange(width))[inside]
                ids[inside] = self._bytes[data[at]]
                found.append((rows, self._merge_rows(ids)))
            width *= 2
        for row in np.flatnonzero((whole < 0) & (sizes > LONGEST_ROW)):
            found.append((np.array([row]), self._merge_long(pieces[row].as_py())[None, :]))
        counts = np.zeros(len(pieces), np.int64)
        for rows, ids in found:
            counts[rows] = (ids != _PAD).sum(axis=1)
        begins = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(begins[-1], np.int32)
        for rows, ids in found:
            used = ids != _PAD
            out[(begins[rows, None] + np.arange(ids.shape[1]))[used]] = ids[used]
        return out, begins

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row until no pair of it has a rank."""
        done = np.full_like(ids, _PAD)
        rows = np.arange(len(ids))
        ranks = self.pairs.of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            over = best == _NEVER
            done[rows[over], :ids.shape[1]] = ids[over]
            if over.any():
                ids, ranks, rows, at, best = (x[~over] for x in (ids, ranks, rows, at, best))
            if not len(ids):
                return done
            each = np.arange(len(ids))
            ids[each, at] = best
            ids = _without(ids, at + 1)
            ranks = _without(ranks, at)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[near, side[near]] = self.pairs.of(ids[near, side[near]], ids[near, side[near] + 1])
        done[rows, :1] = ids
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, by a heap over linked neighbours."""
        ids = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        heap = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids):
                rank = self.pairs.get(ids[at], ids[after[at]])
                if rank is not None:
                    heapq.heappush(heap, (rank, at, ids[at], ids[after[at]]))

        for at in range(len(ids)):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            following = after[at]
            if ids[at] != left or following >= len(ids) or ids[following] != right:
                continue
            ids[at], ids[following], after[at] = rank, -1, after[following]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([token for token in ids if token >= 0], np.int32)


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix without one element of each row."""
    stay = np.ones(matrix.shape, bool)
    stay[np.arange(len(matrix)), column] = False
    return matrix[stay].reshape(len(matrix), -1)


def _gather(source: np.ndarray, begins: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Spans of ``source`` one after another."""
    return source[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def _codec(ranks_file: bytes) -> Codec:
    return Codec(ranks_file)


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ids of each text as ``ids`` (array of int).

    NULL and empty texts have no ids; every row gives a row, repeated ones too.
    Other columns are ignored.  The ranks file is read here and sent to the tasks.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def run(batches):
        codec = _codec(ranks.value)
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            ids = list_column(*codec.encode([text or "" for text in texts]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for as ``decoded``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def run(batches):
        codec = _codec(ranks.value)
        for part in slices(batches, lambda batch: list_values(batch.column("ids"))[1], _SLICE_IDS):
            data, offsets = codec.decode(*list_values(part.column("ids")))
            decoded = pa.Array.from_buffers(
                pa.binary(), part.num_rows,
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), decoded], ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, decoded binary")


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests that show both are right.

    ``n_tokens``; ``ids_sha256`` over the decimal ids joined by blanks;
    ``decoded_sha256`` over the decoded bytes.
    """
    both = decode(encode(documents, ranks_path), ranks_path)
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the table ``documents`` by the ranks in the folder TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
