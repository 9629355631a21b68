"""Align the tokens that two tokenizers cut the same text into.

The tokens of both are intervals of the text's bytes, without gaps. So they fall
into groups that end where tokens of both tokenizers end, and each group's last
two tokens are a link: a pair that overlaps and ends together.

Texts are encoded whole, many at a time, as a text's end and the blanks in it
decide how it is cut. No piece of text is remembered, so a worker's memory
depends neither on the corpus nor on its words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.byte_bpe import PATTERN
from churnwise.llm.shipping import map_batches
from churnwise.session import run_dir

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Bytes of text aligned at once. Larger slices are no faster and only take memory.
SLICE_BYTES = 1 << 17

_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
_ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int>>"


def read_tokenizers(tokenizer_dir: str | None = None) -> tuple[bytes, bytes]:
    """Contents of both vocabulary files; the folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (FIRST, SECOND):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def align_documents(docs: DataFrame, tokenizers: tuple[bytes, bytes], key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The key of every row with how the tokens of its text, after a leading blank, line up.

    ``n_a``, ``n_b`` and ``n_groups`` count the tokens of both tokenizers and their groups. ``groups``
    lists the token ids of each group, such as ``5,17|9;40|2,3``. ``links`` holds the ids of each pair
    of tokens that overlap and end together, in order. Strings of special tokens are plain text. Null
    and empty texts, and those that a tokenizer can't give back byte for byte, have no tokens. Repeated
    rows are each returned.
    """
    kind = docs.schema[key_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers)
        for batch in batches:
            for part in tb.slices(batch.column(1), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.first:part.last], *aligner.align(part)],
                    ["key", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    return map_batches(rows, align, f"key {kind}, {_ALIGNED}").withColumnRenamed("key", key_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids, ``a`` and ``b``, is linked in all rows, ``n``, and the highest such count of its ``b``, ``best``.

    Of two tokens that end together, one ends with the bytes of the other. So there are fewer pairs than
    both vocabularies have bytes, however large the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("n"))
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("best")), "b").select("a", "b", "n", "best")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The aligned rows with sums in place of their ``links``: ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one of its second id in all rows, and ``count_sum``
    adds up how often each link's pair occurs in them. Links meet their counts one by one, so no task holds
    those of many texts at once. ``aligned`` is read twice and should be stored.
    """
    rows = [c for c in aligned.columns if c != "links"]
    # Equal rows are told apart by a number of their own, given before each becomes a row for every link
    numbered = aligned.withColumns({"n_links": F.size("links").cast("long"), "__row": F.monotonically_increasing_id()})
    links = numbered.select("__row", *rows, "n_links", F.explode_outer("links").alias("__link")).withColumns(
        {"__a": F.col("__link.a"), "__b": F.col("__link.b")})
    counts = F.broadcast(link_counts(aligned).toDF("__a", "__b", "__n", "__best"))  # bounded by the vocabularies
    sums = F.count_if(F.col("__n") == F.col("__best")).alias("n_best"), F.coalesce(F.sum("__n"), F.lit(0)).alias("count_sum")
    return links.join(counts, ["__a", "__b"], "left").groupBy("__row", *rows, "n_links").agg(*sums).drop("__row")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document.

    Besides tokens, groups and links, ``n_best`` counts the links whose pair is the most frequent one of
    its second id in the whole corpus, and ``count_sum`` adds up the corpus-wide counts of all links.
    ``groups_sha256`` is a digest of the groups; texts without tokens have none.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = run_dir(spark, "alignments")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (align_documents(docs, read_tokenizers()).select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256"))
     .write.option("compression", "zstd").parquet(path))
    aligned = spark.read.parquet(path)
    return weigh_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(first, second)


class Aligner:
    """Aligns a byte-level BPE tokenizer, given as JSON, with a SentencePiece model."""

    def __init__(self, first: bytes, second: bytes):
        described = json.loads(first)
        special = {token["content"] for token in described["added_tokens"]}
        byte_of = byte_alphabet()
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in described["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.second_bytes = [_piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.first_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_size[list(ranks.values())] = [len(token) for token in ranks]
        self.second_size = np.array([len(token) for token in self.second_bytes])
        # Ids as text, first with what follows inside a group's side and then with what follows its end
        self.names = [f"{i}{end}" for size, ends in ((len(self.first_size), ",|"), (len(self.second_size), ",;")) for i in range(size) for end in ends]

    def align(self, part: tb.Slice) -> list[pa.Array]:
        """Numbers of tokens and groups, the groups as text, and the links of each text of a slice."""
        raw = [part.data[a:b].tobytes() for a, b in zip(part.starts[:-1], part.starts[1:])]
        texts = [text.decode("utf-8", "replace") for text in raw]
        second = self.second.encode(texts, num_threads=1)  # it adds the leading blank itself
        kept = [bool(text) and b"".join(map(self.second_bytes.__getitem__, ids)) == b" " + text for ids, text in zip(second, raw)]
        first = [self.first.encode_ordinary(" " + text) if keep else [] for text, keep in zip(texts, kept)]
        second = [ids if keep else [] for ids, keep in zip(second, kept)]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second))
        upto_a, upto_b = (np.cumsum([0, *map(len, side)]) for side in (first, second))

        end_a, end_b = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        ends = np.zeros((2, 1 + (end_a[-1] if len(a) else 0)), bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        links = np.flatnonzero(last_a), np.flatnonzero(last_b)
        upto_link = np.searchsorted(links[0], upto_a)

        # A group's tokens of the first side come after all of the second side's earlier groups, and before its own
        before_a, before_b = (np.r_[0, side + 1] for side in links)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        names[np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]] = 2 * (b + len(self.first_size)) + last_b
        names = list(map(self.names.__getitem__, names.tolist()))
        bounds = (upto_a + upto_b).tolist()
        groups = ["".join(names[low:high])[:-1] for low, high in zip(bounds[:-1], bounds[1:])]

        pairs = pa.StructArray.from_arrays([pa.array(side[at].astype(np.int32)) for side, at in zip((a, b), links)], fields=list(_LINKS.value_type))
        return [*(pa.array(np.diff(upto), pa.int64()) for upto in (upto_a, upto_b, upto_link)), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(upto_link, pa.int32()), pairs)]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Bytes that are visible in Latin-1 stand for themselves; the rest have the characters from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()
