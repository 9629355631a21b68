"""Operators that look at each text by itself, against brute force over small invented rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.llm import byte_bpe, license_scan, repetition, sharding, textbytes

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile("[^\x20\x09-\x0D]+")


def frame(spark, texts, extra=()):
    """Rows with an extra column whose name an operator uses itself."""
    rows = [(i, t, "clash") for i, t in enumerate([*texts, *extra])]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aB1 é中\n|-", max_size=30), max_size=6))
def test_words_and_hashes_match_a_pattern(texts):
    found = []
    for part in textbytes.slices(pa.array(texts, pa.string()), limit=16):
        words = textbytes.words(part)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            found.append(words.hash[a:b].tolist())
    wanted = [WORD.findall(t.translate(LOWER)) for t in texts]
    assert found == [textbytes.literal_hashes(w).tolist() if w else [] for w in wanted]


def brute_repetition(text):
    words = VISIBLE.findall(text or "")
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if VISIBLE.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_repetition_report_matches_brute_force(spark, odd_texts, text):
    texts = [*odd_texts, text(2, 40) + " " + text(2, 40), text(3, 200)]
    report = frame(spark, texts).select("doc_id", repetition.repetition_report(F.col("text")).alias("r")).select("doc_id", "r.*")
    for row in report.collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == brute_repetition(texts[row.doc_id])


def test_clean_text_is_kept_and_repeated_text_is_not(spark, text):
    texts = [text(5, 300), " ".join([text(6, 20)] * 8), "\n".join([text(7, 12)] * 2 + [text(8, 4)])]
    report = repetition.repetition_report(F.col("text"))
    rows = frame(spark, texts).select("doc_id", report.alias("r")).select("doc_id", repetition.excess_repetition(F.col("r")).alias("x"))
    assert dict(rows.collect()) == {0: False, 1: True, 2: True}


def test_naming_phrases_are_found_at_all_places(spark, odd_texts, tmp_path):
    """Licence lines here are made up for the test."""
    extra = ["x Under the MIT License, and under the mit-license", "Apache License, Version 2.0", "CC BY-NC 4.0 cc by nc",
             "under the mit", "license under the", "GNU General Public License v3", "Permission is hereby granted, free of charge"]
    docs = frame(spark, odd_texts, extra)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for row in license_scan.licence_labels(spark, str(tmp_path)).collect():
        words = WORD.findall(([*odd_texts, *extra][row.doc_id] or "").translate(LOWER))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert ("gpl" in row.labels) == ("gnu" in words)


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    return byte_bpe.read_ranks()


def test_encoding_equals_the_public_library_and_decodes_back(spark, odd_texts, ranks):
    tokenizer = byte_bpe.Tokenizer(ranks)
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    texts = [*odd_texts, "don't we'LL 　  x", "<|endoftext|>", "ab" * 2_500]
    encoded = frame(spark, texts).select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    for row in encoded.select("doc_id", "ids", byte_bpe.decode_ids(F.col("ids"), ranks).alias("back")).collect():
        text = texts[row.doc_id] or ""
        if "x" * 1000 not in text:  # the public library takes quadratic time for one endless word
            assert np.frombuffer(row.ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_any_text_encodes_like_the_public_library(text):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    tokenizer = byte_bpe._tokenizer(byte_bpe.read_ranks())
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    ids = tokenizer.encode(pa.array([text]))[0].as_py()
    assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, tmp_path):
    rows = [(i if i % 50 else None, "t" * (i % 7) if i % 11 else None) for i in range(4000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards(spark, str(tmp_path)).toPandas()
    assert len(got) == len(rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    moved = got[got["shard"] != got.grown_shard]
    assert set(moved.grown_shard) <= {sharding.SHARDS} and len(moved) < len(got) / 15
    assert set(got["size"]) == {16 + n for n in range(7)}


def test_heavier_shards_take_their_share(spark):
    placed = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).groupBy("s").count()
    assert dict(placed.collect())[1] == pytest.approx(15_000, rel=0.03)
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.lit(1), [1.0, 0.0])


def test_archives_round_trip(spark, tmp_path):
    """Pages here are made up for the test."""
    from churnwise.llm import warc

    html = [None, "", "<p>one</p>", "<p>one</p>", "<p>é</p>" * 5_000, *(f"<p>page {i} of many</p>" * 9 for i in range(300))]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a b/{i}\r\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert sorted(rows) == list(range(len(html)))
    for i, h in enumerate(html):
        row, payload = rows[i], (h or "").encode()
        assert row.payload_bytes == len(payload)
        assert bytes.fromhex(hashlib.sha1(payload).hexdigest()) == __import__("base64").b32decode(row.payload_digest)
        assert (row.record_type, row.refers_to) == (("response", None) if first[h or ""] == i else ("revisit", first[h or ""]))
        assert row.payload == (payload if first[h or ""] == i else None)
