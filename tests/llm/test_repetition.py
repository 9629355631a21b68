"""Repetition measures and verdicts against a plain count, word by word, of made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.llm import repetition

SPACE = r"[^\x20\x09-\x0D]+"


def counted(text):
    """(characters in repeats of the most frequent n-gram by n, in duplicated n-grams by n, in duplicated lines)."""
    words = re.findall(SPACE, text or "")

    def covered(starts, n):
        return sum(len(words[i]) for i in {s + k for s in starts for k in range(n)})

    top, duplicated = [], []
    for n in [*repetition.TOP_NGRAM_LIMITS, *repetition.NGRAM_LIMITS]:
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        if n in repetition.TOP_NGRAM_LIMITS:
            gram, times = Counter(grams).most_common(1)[0] if grams else ((), 0)
            top.append(covered([i for i, g in enumerate(grams) if g == gram][1:], n) if times > 2 else 0)
        else:
            seen = set()
            duplicated.append(covered([i for i, g in enumerate(grams) if g in seen or seen.add(g)], n))
    lines, seen = [line for line in (text or "").split("\n") if re.search(SPACE, line)], set()
    again = [line for line in lines if line in seen or seen.add(line)]
    return top, duplicated, sum(len(w) for line in again for w in re.findall(SPACE, line))


def made_up_texts():
    draw = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b a b a b a b", "é é é é é é é é é é é é"]
    for size in (3, 8, 20, 60, 300):
        for words in (2, 6, 40, 400):
            texts.append("".join(f"w{draw.randrange(words)}é{draw.choice([' ', ' ', ' ', chr(10), '  '])}" for _ in range(size)))
    line = "these few words make one line of text"
    return texts + ["\n".join([line, "another one", line, "", line]), texts[-1]]


def test_measures_match_a_plain_count(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", repetition.repetition_report(F.col("text")).alias("r")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.r.top_ngram_chars, row.r.dup_ngram_chars, row.r.dup_line_chars) == counted(texts[row.id]), texts[row.id]


PLAIN = [f"word{i}" for i in range(100)]


@pytest.mark.parametrize("text,kept", [
    (" ".join(PLAIN), True),
    (" ".join(PLAIN[:10] + PLAIN[:2]), True),                                          # a pair found twice in a short text
    (" ".join(f"{w} order now" for w in PLAIN), False),                                # the same pair after every word
    ("\n".join(w for i in range(0, 99, 3) for w in (" ".join(PLAIN[i:i + 3]), "read more here")), False),
    (" ".join(PLAIN[:9]), False),
])
def test_repetition_alone_can_reject_a_text(spark, tmp_path, text, kept):
    """Texts of ten words or more here repeat no five words in a row, so the base rule passes them."""
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = repetition.repetition_quality(spark, str(tmp_path)).first()
    assert (row.kept, row.base_failed) == (kept, len(text.split()) < 10)
