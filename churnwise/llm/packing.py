"""Pack tokenized documents into sequences of equal length, next to documents like them.

Every document's tokens are hashed into a vector, which a random projection
reduces to a few coordinates. A Hilbert curve through their space puts documents
in an order in which neighbours are alike. All tokens, in that order, are cut
into sequences, so only the last sequence of all needs padding.

Where a document lies follows from running sums over a narrow table without
tokens, so equal documents, however many, are spread over all tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm import textbytes as tb
from churnwise.llm.piece_memory import PieceMemory
from churnwise.llm.shipping import column_function, map_batches
from churnwise.llm.token_alignment import byte_alphabet
from churnwise.operators.running import running_totals
from churnwise.session import run_dir

VOCABULARY = "word_bpe_49k.json"
#: Tokens in a sequence.
SEQUENCE = 2048
#: Ends every document; also fills up the last sequence.
END = 1

#: Coordinates of a document, and bits of each in its place along the curve.
DIMENSIONS = 4
BITS = 10
_HASHED = 1 << 12

#: Words with a character beyond ASCII and the letters of Latin-1, or with a control character.
_OTHER_WORDS = re.compile(r"((?<![^ \t-\r])[!-~À-ÖØ-öø-ÿ]*[^ \t-\r!-~À-ÖØ-öø-ÿ][^ \t-\r]*)")
_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]")
#: What the characters of all other words are, in lower case: 1 for letters, 2 for digits, 3 for marks, 0 for blanks.
_KIND = np.full(256, 3, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)]] = 1
_KIND[0x30:0x3A] = 2


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, vocabulary: str, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The key of every row with its text's token ids, closed by ``END``, and its coordinates, ``point``.

    ``ids`` are little-endian unsigned 32-bit integers. Null texts count as empty and have only the closing
    id. Strings of special tokens are plain text.
    """
    kind = docs.schema[key_col].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        directions = np.random.default_rng(5).normal(size=(_HASHED, DIMENSIONS))
        for batch in batches:
            for part in tb.slices(batch.column(1)):
                texts = [part.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(part.starts[:-1], part.starts[1:])]
                ids = [found + END.to_bytes(4, "little") for found in encoder.encode(texts)]
                tokens, size = np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids])
                slot = (tokens * np.uint32(2654435769)) >> np.uint32(20)
                point = tb.total_by_text(directions[slot], np.r_[0, np.cumsum(size)]) / size[:, None]
                points = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * DIMENSIONS, pa.int32()), pa.array(point.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.first:part.last], pa.array(ids, pa.binary()), points], ["key", "ids", "point"])

    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    return map_batches(rows, tokenize, f"key {kind}, ids binary, point array<double>").withColumnRenamed("key", key_col)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's distance along a Hilbert curve through a grid with 2**bits cells a side.

    Cells with neighbouring distances are neighbours in the grid. The steps are those of Skilling's
    transposed form: undo the rotations from coarse to fine, take the Gray code, interleave the bits.
    """
    axes = list(np.array(cells, np.int64).T)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[i] = axes[i] ^ swap
            axes[0] = axes[0] ^ np.where(turned, below, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ flips) >> bit & 1
    return key


def curve_place(points: DataFrame) -> Column:
    """The place of each row's ``point`` along the curve, whose grid spans three deviations from the mean of all rows."""
    spread = points.agg(*[f(F.col("point")[i]) for i in range(DIMENSIONS) for f in (F.mean, F.stddev_pop)]).first()
    middle, width = (np.array([x or 0.0 for x in spread[k::2]]) for k in (0, 1))

    def place(point: pa.Array) -> pa.Array:
        scaled = (point.flatten().to_numpy().reshape(-1, DIMENSIONS) - middle) / np.where(width > 0, width, 1)
        return pa.array(hilbert_key(np.clip((scaled + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1), BITS))

    place.__annotations__ = {"point": pa.Array, "return": pa.Array}
    return column_function(place, "long")(F.col("point"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces that documents are cut into, and where each lies in which sequence.

    Returns the key, ``start`` (tokens of its document before the piece), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Every token lies in one piece, and every sequence but
    the last is full. Repeated rows are packed as often as they occur; an empty table gives no piece.
    """
    path = run_dir(docs.sparkSession, "tokens")
    tokenized = tokenize_documents(docs, vocabulary, key_col, text_col).withColumn("row", F.monotonically_increasing_id())
    tokenized.write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    sized = stored.select("row", "point", (F.octet_length("ids") / 4).cast("long").alias("n"))
    # Rows at the same place are told apart by a hash, so that any number of equal documents is dealt over many tasks
    order = F.shiftleft(curve_place(sized), 63 - BITS * DIMENSIONS) + F.shiftrightunsigned(F.xxhash64("row"), 1 + BITS * DIMENSIONS)
    placed = running_totals(sized.select("row", "n", order.alias("place")), [], "place", ["n"], descending=False)
    # A piece for each sequence that the document reaches into, cut before rows are multiplied
    first = F.col("cum_n") - F.col("n")
    begin = lambda s: F.greatest(s * length, first)
    end = lambda s: F.least((s + 1) * length, F.col("cum_n"))
    pieces = F.transform(F.sequence(F.floor(first / length), F.floor((F.col("cum_n") - 1) / length)), lambda s: F.struct(
        (begin(s) - first).alias("start"), (end(s) - begin(s)).alias("length"),
        F.substring("ids", (4 * (begin(s) - first) + 1).cast("int"), (4 * (end(s) - begin(s))).cast("int")).alias("ids"),
        s.alias("sequence_id"), (begin(s) - s * length).alias("offset")))
    located = stored.drop("point").join(placed.select("row", "n", "cum_n"), "row")
    return located.select(key_col, F.col("n").alias("doc_tokens"), F.explode(pieces).alias("piece")).select(
        key_col, "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def padded_sequences(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Each sequence's token ids in order, filled up to ``length`` with ``END``: ``sequence_id`` and ``ids``."""
    whole = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
    padding = END.to_bytes(4, "little").hex()
    joined = F.array_join(F.col("parts.ids"), "")
    return whole.select("sequence_id", F.unhex(F.rpad(joined, 8 * length, padding)).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2,048, with a checksum of each piece."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _piece_ends(chars: np.ndarray) -> np.ndarray:
    """Marks the last character of each piece: a run of letters or of marks, a digit, or a contraction such as 's."""
    kind = _KIND[chars]
    ends = (kind > 0) & ((kind == 2) | (kind != np.r_[kind[1:], 0]))
    quotes = np.flatnonzero(chars == ord("'"))
    if len(quotes):
        quotes = quotes[(quotes == 0) | (kind[quotes - 1] != 3)]  # within a run of marks a quote is one of them
        one, two = (np.r_[chars, 0, 0][quotes + k] for k in (1, 2))
        pair = (np.isin(one, list(b"rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        size = np.where(np.isin(one, list(b"stmd")), 1, 2 * pair)
        quotes, size = quotes[size > 0], size[size > 0]
        ends[quotes], ends[quotes + size] = False, True
    return ends


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


class TextEncoder:
    """Token ids of texts by a BPE vocabulary whose tokens tell whether they end a piece.

    Texts of ASCII and Latin-1 letters are encoded whole: a zero byte is put behind each piece, and tokens that end
    one have it too. Such tokens of one character have the lowest ids, so the zero byte joins the last
    character before anything else merges. Words with other characters need the vocabulary's Unicode rules
    and go through its public library, which is slower; they never share a token with their neighbours.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark decides how many tasks share a machine
        byte_of = byte_alphabet()
        ranks = {}
        for token, rank in json.loads(vocabulary)["model"]["vocab"].items():
            shown = token.removesuffix("</w>")
            ranks[bytes(map(byte_of.__getitem__, shown)) + b"\0" * (shown != token)] = rank
        self.plain = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.memory = PieceMemory(self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # Every second part is a word with other characters
        parts = [_OTHER_WORDS.split(text) if _OTHER.search(text) else [text] for text in texts]
        known = self.memory.recall([part[1::2] for part in parts])
        return [b"".join([known(x) if i % 2 else self._encode_plain(x) for i, x in enumerate(part)]) for part in parts]

    def _encode_plain(self, text: str) -> bytes:
        chars = np.frombuffer(text.lower().encode("latin-1"), np.uint8)
        marked = np.insert(chars, np.flatnonzero(_piece_ends(chars)) + 1, 0)
        pieces = marked[_KIND[marked] > 0].tobytes().decode("latin-1")
        return np.array(self.plain.encode_ordinary(pieces), "<u4").tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
