"""Byte-level BPE encoding and decoding of text columns.

A text is split by the tokenizer's pattern, and each distinct piece that is not
a token by itself is encoded once, together with others of similar length, as
rows of a padded matrix of token ids. In every round each row merges its
leftmost pair of lowest rank, closes the gap, and looks up only the two pairs
next to the merge, in a hash table of all pairs. Rows without a pair to merge
leave the matrix.

Encoded texts are binary: token ids as little-endian unsigned 32-bit integers,
which ``numpy.frombuffer(ids, "<u4")`` reads.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.shipping import column_function

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces remembered by a worker before it starts afresh.
REMEMBERED_PIECES = 300_000
#: Longer pieces are merged one at a time, with a heap, as a matrix row would take quadratic time.
LONGEST_ROW = 2_000

_NONE = np.iinfo(np.int32).max


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_text(text: Column, ranks: bytes) -> Column:
    """Token ids of each text, without special tokens; null and empty texts have none."""
    def encode(column: pa.Array) -> pa.Array:
        return _tokenizer(ranks).encode(column)

    return column_function(_typed(encode), "binary")(text)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that encoded texts stand for; null stays null."""
    def decode(column: pa.Array) -> pa.Array:
        return _tokenizer(ranks).decode(column)

    return column_function(_typed(decode), "binary")(ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of what they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranks = read_ranks()
    encoded = docs.select("doc_id", encode_text(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_ids(F.col("ids"), ranks).alias("bytes"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def _typed(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    function.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return function


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


class PairTable:
    """Open-addressing hash table from two token ids to the token that joins them."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        self.bits = int(4 * len(left)).bit_length()
        self.keys = np.full(1 << self.bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.joined = np.full(1 << self.bits, _NONE, np.int32)
        keys, slot = self._place(left, right)
        while len(keys):
            free = self.keys[slot] == np.uint64(0xFFFFFFFFFFFFFFFF)
            taken, winner = np.unique(slot[free], return_index=True)
            winner = np.flatnonzero(free)[winner]
            self.keys[taken], self.joined[taken] = keys[winner], joined[winner]
            keys, slot, joined = (np.delete(x, winner) for x in (keys, slot, joined))
            slot = (slot + 1) & (len(self.keys) - 1)

    def _place(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        return keys, ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token of each pair, or the largest 32-bit integer where there is none."""
        keys, slot = self._place(left, right)
        found = self.joined[slot]
        open_ = np.flatnonzero((self.keys[slot] != keys) & (found != _NONE))
        found[self.keys[slot] != keys] = _NONE
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            here = self.keys[slot[open_]]
            same = here == keys[open_]
            found[open_[same]] = self.joined[slot[open_[same]]]
            open_ = open_[~same & (here != np.uint64(0xFFFFFFFFFFFFFFFF))]
        return found


class Tokenizer:
    """Encodes and decodes by a vocabulary in which a token's id is its rank."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.pairs = PairTable(*np.array(pairs, np.int64).T)
        self.pattern = regex.compile(PATTERN)
        self._forget()

    def _forget(self) -> None:
        """Keep only the pieces that are tokens by themselves."""
        self.known = {}
        for token, rank in self.ranks.items():
            try:
                self.known[token.decode()] = rank.to_bytes(4, "little")
            except UnicodeDecodeError:
                continue  # part of a character, so never a piece

    def encode(self, column: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for part in tb.slices(column):
            texts = [self.pattern.findall(part.data[a:b].tobytes().decode("utf-8", "replace"))
                     for a, b in zip(part.starts[:-1], part.starts[1:])]
            self._learn({piece for pieces in texts for piece in pieces if piece not in self.known})
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]
            if len(self.known) > REMEMBERED_PIECES:
                self._forget()
        return pa.array(out, pa.binary())

    def decode(self, column: pa.Array) -> pa.Array:
        token = self.tokens.__getitem__
        return pa.array([None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                         for ids in column.to_pylist()], pa.binary())

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces, in matrices of rows of similar length."""
        names = sorted(pieces, key=len)
        raw = [p.encode() for p in names]
        lengths = np.array([len(r) for r in raw], np.int64)
        order = np.argsort(lengths, kind="stable")
        bounds = [0, 4, 6, 8, 10, 12, 16, 20, 26, 34, 48, 64, 96, 128, 256, 512, 1024, LONGEST_ROW]
        for low, high in zip(bounds[:-1], bounds[1:]):
            rows = order[np.searchsorted(lengths[order], low, "right"):np.searchsorted(lengths[order], high, "right")]
            step = max(1, (1 << 20) // high)
            for at in range(0, len(rows), step):
                block = rows[at:at + step]
                for i, ids in zip(block, self._merge([raw[i] for i in block])):
                    self.known[names[i]] = ids
        for i in np.flatnonzero(lengths > LONGEST_ROW):
            self.known[names[i]] = self._merge_long(raw[i])

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces of two bytes or more as rows of one matrix."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        column = np.arange(width)
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.byte_ids[padded]
        # rank[:, k] is that of the pair at k and k + 1; the last column never has one
        rank = np.full(ids.shape, _NONE, np.int32)
        rank[:, :-1] = self.pairs.look_up(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rank[column >= lengths[:, None] - 1] = _NONE
        row, done = np.arange(len(ids)), [b""] * len(ids)
        while len(row):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(row)), at]
            if (over := best == _NONE).any():
                for i in np.flatnonzero(over):
                    done[row[i]] = ids[i, :lengths[i]].astype("<u4").tobytes()
                ids, rank, row, lengths, at, best = (x[~over] for x in (ids, rank, row, lengths, at, best))
                if not len(row):
                    break
            lengths = lengths - 1
            used = int(lengths.max())
            after = column[:used] > at[:, None]
            each = np.arange(len(row))
            ids = np.where(after, ids[:, 1:used + 1], ids[:, :used])
            rank = np.where(after, rank[:, 1:used + 1], rank[:, :used])
            ids[each, at] = best
            last = at >= lengths - 1
            right = self.pairs.look_up(best, ids[each, np.minimum(at + 1, used - 1)])
            rank[each, at] = np.where(last, _NONE, right)
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            rank[inner, before] = self.pairs.look_up(ids[inner, before], best[inner])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one long piece by the same rule, finding the next pair with a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        token, rank_of = self.tokens, self.ranks.get
        heap = [(r, i) for i in range(size - 1) if (r := rank_of(token[ids[i]] + token[ids[i + 1]])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= size or rank_of(token[ids[i]] + token[ids[j]]) != rank:
                continue  # an older state of this place
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < size and (r := rank_of(token[ids[a]] + token[ids[after[a]]])) is not None:
                    heapq.heappush(heap, (r, a))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()
