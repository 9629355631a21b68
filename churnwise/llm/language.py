"""Identify the language of text with unigrams over pieces, summed over all segmentations.

A fixed public vocabulary supplies the pieces. Each language gives every piece a
probability, and the probability of a word is the sum, over every way to cut it
into pieces, of the product of theirs; a forward pass along the word adds them
up. A text goes to the language that makes its words likeliest.

Piece probabilities come from expected piece counts over all labelled texts,
with each word's segmentations weighted by a start in which all pieces are
equally likely. Tasks add counts up by piece and language, so what reaches the
driver is bounded by the vocabulary and the number of languages.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.columns import columns_of
from churnwise.llm.shipping import column_function, map_batches

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
#: Longer runs of letters add up logarithms, as their probability may be too small for a number.
LONGEST_WORD = 32
#: No piece is less likely than this, so that a word's probability never falls to zero, however large the corpus.
LEAST_PROBABILITY = 1e-9

_SLICE = 1 << 21
_LETTERS = tb.byte_class([(0x61, 0x7A), (0x80, 0xFF)])


class Pieces:
    """The vocabulary's pieces by 64-bit hashes, in a table for lookup by the thousand.

    A hash adds up the piece's bytes, each times the factor of its distance from the piece's end.
    """

    def __init__(self, pieces: list[bytes]):
        self.count = len(pieces)
        self.longest = max(map(len, pieces))
        self.factors = np.random.default_rng(13).integers(1, 1 << 63, self.longest, np.uint64) * np.uint64(2) + np.uint64(1)
        keys = np.array([(np.frombuffer(p, np.uint8)[::-1] * self.factors[:len(p)]).sum() for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.slots = np.zeros(1 << 20, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(self.count)
        self.crowded = np.zeros(1 << 20, bool)
        slot, many = np.unique(self._slot(self.keys), return_counts=True)
        self.crowded[slot[many > 1]] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The number of each piece, or ``count`` for what is none."""
        slot = self._slot(keys)
        at = self.slots[slot]
        if (crowded := np.flatnonzero(self.crowded[slot])).size:
            at[crowded] = np.minimum(np.searchsorted(self.keys, keys[crowded]), self.count - 1)
        return np.where(self.keys[at] == keys, self.order[at], self.count)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and each piece's probability in each (one more row, of zeros, for no piece)."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...]
    probability: np.ndarray


def read_pieces(tokenizer_dir: str | None = None) -> tuple[bytes, ...]:
    """Lower-case letter pieces of the vocabulary without their leading space, and all letter bytes.

    The folder defaults to ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        tokens = [base64.b64decode(line.split()[0]).removeprefix(b" ") for line in file]
    letters = _LETTERS.astype(bool)
    kept = {t for t in tokens if t and letters[np.frombuffer(t, np.uint8)].all()}
    return tuple(sorted(kept | {bytes([b]) for b in np.flatnonzero(letters)}))


def fit_languages(labelled: DataFrame, pieces: tuple[bytes, ...], text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Fit piece probabilities on every row of ``labelled`` that has a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, even = Pieces(list(pieces)), np.full((len(pieces) + 1, 1), 1e-2)
        even[-1] = 0
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            code = names.indices.to_numpy()
            for part in tb.slices(batch.column(0), _SLICE):
                word, offsets, start, end = _distinct_words(part)
                language = np.repeat(code[part.first:part.last], np.diff(offsets))
                many = np.bincount(language * len(start) + word, minlength=len(names.dictionary) * len(start))
                many = many.reshape(len(names.dictionary), -1)
                for piece, weight, rows in _expected_pieces(part.data, start, end, table, even):
                    for k, name in enumerate(names.dictionary.to_pylist()):
                        total = totals.setdefault(name, np.zeros(len(pieces) + 1))
                        total += np.bincount(piece, weight * many[k, rows], len(pieces) + 1)
        for name, total in totals.items():
            held = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(held), pa.string()), pa.array(held, pa.int32()), pa.array(total[held])], ["language", "piece", "n"])

    rows = labelled.where(F.col(language_col).isNotNull()).select(F.lower(text_col).alias("text"), language_col)
    found = (map_batches(rows, count, "language string, piece int, n double")
             .groupBy("language", "piece").agg(F.sum("n").alias("n")).toArrow())
    languages = tuple(sorted(pc.unique(found["language"]).to_pylist()))
    counts = np.zeros((len(pieces) + 1, len(languages)))
    column = {name: k for k, name in enumerate(languages)}
    counts[found["piece"].to_numpy(), [column[x] for x in found["language"].to_pylist()]] = found["n"].to_numpy()
    # A trace of the other languages' use keeps unseen pieces possible.
    counts[:-1] += 0.1 + 1e-3 * counts[:-1].mean(axis=1, keepdims=True)
    probability = counts / np.maximum(counts.sum(axis=0), 1e-9)
    probability[:-1] = np.maximum(probability[:-1], LEAST_PROBABILITY)
    return LanguageModel(languages, pieces, probability)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the likeliest ``language`` of each text and its posterior probability, ``score``.

    Null texts and texts without a letter are ``und`` with score 0. Equally likely languages go to
    the one that sorts first.
    """
    found = column_function(_scorer(model), "language string, score double")(F.lower(text))
    known = text.rlike(r"\p{L}") & F.lit(bool(model.languages))
    return F.when(known, found).otherwise(F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score")))


def keep_identified(docs: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose language is known with at least this probability, columns as they are."""
    model = fit_languages(docs, read_pieces())
    found = docs.withColumn("_found", identify_language(F.col("text"), model))
    return found.where((F.col("_found.language") != UNKNOWN) & (F.col("_found.score") >= threshold)).select(*columns_of(docs))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted from its text; two thirds of the documents teach it.

    ``held_out`` marks those that do not: their checksum leaves 1 when divided by 3.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out), read_pieces())
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def _distinct_words(part: tb.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number among the distinct ones, offsets by text, and the distinct words' spans."""
    start, end = tb.runs(part, _LETTERS)
    _, first, word = np.unique(tb.span_hashes(part.data, start, end, tb.AS_IS), return_index=True, return_inverse=True)
    return word, np.searchsorted(start, part.starts), start[first], end[first]


def _blocks(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Rows of equally long words, their length, and the piece that ends at each byte, by its length.

    Words of more than ``LONGEST_WORD`` bytes are left to ``_long_words``.
    """
    lengths = end - start
    for length in np.unique(lengths[lengths <= LONGEST_WORD]):
        rows = np.flatnonzero(lengths == length)
        letters = data[start[rows][:, None] + np.arange(length)].astype(np.uint64)
        found = np.full((length + 1, min(length, pieces.longest) + 1, len(rows)), pieces.count)
        for stop in range(1, length + 1):
            key = np.zeros(len(rows), np.uint64)
            for size in range(1, min(stop, pieces.longest) + 1):
                key += letters[:, stop - size] * pieces.factors[size - 1]
                found[stop, size] = pieces.look_up(key)
        yield rows, int(length), found


def _forward(found: np.ndarray, length: int, probability: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each word's first k bytes, for every k."""
    reach = np.zeros((length + 1, found.shape[2], probability.shape[1]))
    reach[0] = 1
    for stop in range(1, length + 1):
        for size in range(1, min(stop, found.shape[1] - 1) + 1):
            reach[stop] += reach[stop - size] * probability[found[stop, size]]
    return reach


def _expected_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces,
                     probability: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces with their expected number in one occurrence of each word, and the word."""
    for rows, length, found in _blocks(data, start, end, pieces):
        ahead = _forward(found, length, probability)[:, :, 0]
        behind, weight = np.zeros_like(ahead), np.zeros(found.shape)
        behind[length] = 1
        for stop in range(length, 0, -1):
            for size in range(1, min(stop, found.shape[1] - 1) + 1):
                through = probability[found[stop, size], 0] * behind[stop]
                behind[stop - size] += through
                weight[stop, size] = ahead[stop - size] * through / ahead[length]
        held = np.nonzero(weight)
        yield found[held], weight[held], rows[held[2]]
    for long in _long_words(start, end, pieces.longest):
        yield from _expected_in_long(data, start[long], end[long], long, pieces, probability)


def _expected_in_long(data: np.ndarray, start: np.ndarray, end: np.ndarray, rows: np.ndarray, pieces: Pieces,
                      probability: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_expected_pieces`` for words of any length, the longest first."""
    ahead, first = _long_forward(data, start, end, pieces, probability)
    ahead, chance = ahead[:, 0], _logarithm(probability[:, 0])
    # How likely a piece is to end at each byte, from the last byte to the first
    ends = np.zeros(len(ahead))
    ends[first + end - start] = 1
    out, waiting = [], 0
    for stop, here, before, found in _long_steps(data, start, end, first, pieces, backwards=True):
        weight = ends[here][:, None] * np.exp(ahead[before] + chance[found] - ahead[here][:, None])
        ends[before] += weight
        held = np.nonzero(weight)
        out.append((found[held], weight[held], rows[held[0]]))
        waiting += len(held[0])
        if waiting > _SLICE or stop == 1:
            yield tuple(map(np.concatenate, zip(*out)))
            out, waiting = [], 0


def _long_words(start: np.ndarray, end: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Words of more than ``LONGEST_WORD`` bytes, the longest first, in groups that bound tables of this width."""
    order = np.argsort(start - end, kind="stable")[:np.count_nonzero(end - start > LONGEST_WORD)]
    step = max(1, _SLICE // width)
    for at in range(0, len(order), step):
        yield order[at:at + step]


def _long_steps(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, pieces: Pieces,
                backwards: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of bytes, the places of all words that have them, and of the starts of the pieces that end there.

    Words come with the longest first; the places of a word's bytes begin at ``first``.
    """
    longest = int((end - start).max())
    words = np.searchsorted(start - end, -np.arange(longest + 1), "right")
    for stop in range(longest, 0, -1) if backwards else range(1, longest + 1):
        active, size = words[stop], np.arange(1, min(stop, pieces.longest) + 1)
        keys = np.cumsum(data[(start[:active] + stop)[:, None] - size] * pieces.factors[:len(size)], axis=1, dtype=np.uint64)
        here = first[:active] + stop
        yield stop, here, here[:, None] - size, pieces.look_up(keys.ravel()).reshape(keys.shape)


def _long_forward(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces,
                  probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_forward`` for words of any length, the longest first: logarithms, one word after the other, and where each begins."""
    places = end - start + 1
    first, chance = np.cumsum(places) - places, _logarithm(probability)
    reach = np.zeros((places.sum(), probability.shape[1]))
    for _, here, before, found in _long_steps(data, start, end, first, pieces):
        ways = reach[before] + chance[found]
        most = ways.max(axis=1)
        reach[here] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
    return reach, first


def _logarithm(probability: np.ndarray) -> np.ndarray:
    return np.log(probability, out=np.full(probability.shape, -np.inf), where=probability > 0)


def _scorer(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    def score(column: pa.Array) -> pa.Array:
        pieces = Pieces(list(model.pieces))
        best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in tb.slices(column, _SLICE):
            word, offsets, start, end = _distinct_words(part)
            likelihood = np.zeros((len(start), len(model.languages)))
            for rows, length, found in _blocks(part.data, start, end, pieces):
                likelihood[rows] = np.log(_forward(found, length, model.probability)[length])
            for long in _long_words(start, end, pieces.longest * len(model.languages)):
                reach, first = _long_forward(part.data, start[long], end[long], pieces, model.probability)
                likelihood[long] = reach[first + end[long] - start[long]]
            total = tb.total_by_text(likelihood[word], offsets)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            best.append(total.argmax(axis=1))
            sure.append(1 / share.sum(axis=1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(sure))], names=["language", "score"])

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return score
