"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

For several n, every window of n words gets a rolling hash. A window whose hash
occurred earlier in the same text is a duplicate, and the characters of the
words it covers count as repeated; the first occurrence does not, as a text
without its repeats would keep it. Lines are treated likewise. Any text repeats
some pairs of words, so for windows of two to four words only the most frequent
one counts. A text fails when too large a share of its characters is repeated, for
any n or for lines.

All of this happens in numpy on slices of texts, so memory is bounded by the
longest text, and no row leaves the task that read it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.shipping import column_function

#: Largest share of a text's characters that may lie in duplicated n-grams, by n: the published
#: limits for filtering web text, which tighten as the n-gram grows.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for repeats of a text's most frequent n-gram, where n is smaller.
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
#: Largest share of characters that may lie in lines equal to an earlier line of the text.
LINE_LIMIT = 0.30
MIN_WORDS = 10
MAX_REPEATED_WORDS_PCT = 20

_WINDOW = 5
_LINE = 1 - tb.byte_class([(0x0A, 0x0A)])
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8)).astype(np.uint8)
_REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "dup_line_chars long, top_ngram_chars array<long>, dup_ngram_chars array<long>")


def repetition_report(text: Column) -> Column:
    """A struct of repetition measures of each text; a null text counts as empty.

    ``n_words`` (runs of anything but ASCII white space), ``word_chars`` (characters in them),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in 5-word windows found twice or more), ``dup_line_chars`` (word characters of those
    lines), ``top_ngram_chars`` (word characters in repeats of the text's most frequent n-gram, one entry
    for each n of ``TOP_NGRAM_LIMITS`` in order) and ``dup_ngram_chars`` (word characters in n-grams that
    occurred earlier in the text, likewise for ``NGRAM_LIMITS``).
    """
    return column_function(_measure_texts, _REPORT)(text)


def excess_repetition(report: Column) -> Column:
    """Whether repeated n-grams or lines cover more of the text than the limits allow."""
    chars = F.greatest(report["word_chars"], F.lit(1))
    over = [report[found][i] > limit * chars for found, limits in (("top_ngram_chars", TOP_NGRAM_LIMITS), ("dup_ngram_chars", NGRAM_LIMITS))
            for i, limit in enumerate(limits.values())]
    return F.greatest(report["dup_line_chars"] > LINE_LIMIT * chars, *over)


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition measures and whether it is kept.

    A document fails the base rule with under ten words, or with over a fifth of its words in
    repeated 5-word windows; of the rest, those with excess repetition go. Null and empty texts
    have no words and fail. Repeated rows are measured each on their own.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = docs.select("doc_id", repetition_report(F.col("text")).alias("report"))
    failed = (F.col("report.n_words") < MIN_WORDS) | (
        100 * F.col("report.n_repeat_words") > MAX_REPEATED_WORDS_PCT * F.col("report.n_words"))
    return measured.select("doc_id", "report.*", failed.alias("base_failed"),
                           (~failed & ~excess_repetition(F.col("report"))).alias("kept"))


def _found_twice(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of hashes that occur twice or more within one text: all, and all but each first."""
    keys = tb.mix(hashes + text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
    return at, np.delete(at, np.unique(keys[at], return_index=True)[1])


def _most_frequent(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of each text's most frequent hash but its first one; of equally frequent ones the earliest counts.

    Hashes found less than three times give none, as two equal pairs of words can fill much of a short sound text.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    keys = tb.mix(hashes + text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    _, key, count = np.unique(keys, return_inverse=True, return_counts=True)
    begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    owner = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(text)]))
    most = np.flatnonzero(count[key] == np.maximum.reduceat(count[key], begin)[owner])
    first = most[np.searchsorted(most, begin)]
    at = most[(key[most] == key[first][owner[most]]) & (count[key[most]] > 2)]
    return at[at != first[owner[at]]]


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the words that lie in any of the n-word windows beginning at ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps)[:-1] > 0


def _measure_slice(part: tb.Slice) -> dict[str, np.ndarray]:
    characters = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(_SYMBOL[part.data], dtype=np.int64)]
    words = tb.words(part, tb.NON_SPACE, tb.AS_IS)
    text, size = words.text, len(words.start)
    chars = characters[words.end] - characters[words.start]

    top, by_n = [], []
    for n in [*TOP_NGRAM_LIMITS, *NGRAM_LIMITS]:
        grams = tb.ngram_hashes(words.hash, n)
        at = np.flatnonzero(text[:len(grams)] == text[n - 1:]) if len(grams) else np.zeros(0, np.int64)
        if n in TOP_NGRAM_LIMITS:
            repeats = at[_most_frequent(grams[at], text[at])]
            top.append(tb.total_by_text(chars * _covered(repeats, n, size), words.offsets))
            continue
        twice, later = _found_twice(grams[at], text[at])
        by_n.append(tb.total_by_text(chars * _covered(at[later], n, size), words.offsets))
        if n == _WINDOW:
            repeated = tb.total_by_text(_covered(at[twice], n, size).astype(np.int64), words.offsets)

    start, end = tb.runs(part, _LINE)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    start, end, first, last = (x[last > first] for x in (start, end, first, last))
    line_text = np.searchsorted(part.starts, start, "right") - 1
    hashes = tb.mix(tb.span_hashes(part.data, start, end, tb.AS_IS) + line_text.astype(np.uint64))
    earlier = np.ones(len(hashes), bool)
    earlier[np.unique(hashes, return_index=True)[1]] = False
    word_chars = np.r_[0, np.cumsum(chars)]
    line_chars = (word_chars[last] - word_chars[first]) * earlier
    texts = len(part.starts) - 1
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": tb.total_by_text(chars, words.offsets),
        "n_symbols": np.diff(symbols[part.starts]),
        "n_dup_lines": np.bincount(line_text[earlier], minlength=texts),
        "n_repeat_words": repeated,
        "dup_line_chars": np.bincount(line_text, line_chars, texts).astype(np.int64),
        "top_ngram_chars": np.stack(top, axis=1),
        "dup_ngram_chars": np.stack(by_n, axis=1),
    }


def _measure_texts(column: pa.Array) -> pa.Array:
    parts = [_measure_slice(part) for part in tb.slices(column)]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")
    columns = [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k in names]
    lists = {"top_ngram_chars": TOP_NGRAM_LIMITS, "dup_ngram_chars": NGRAM_LIMITS}
    for name, limits in lists.items():
        values = np.concatenate([np.zeros(0, np.int64), *[p[name].ravel() for p in parts]])
        ends = np.arange(len(values) // len(limits) + 1) * len(limits)
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64())))
    return pa.StructArray.from_arrays(columns, names=[*names, *lists])
