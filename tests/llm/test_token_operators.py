"""Token alignment, packing and conversation repair, against brute force over small invented rows."""

import itertools
import os
import random
import re
from bisect import bisect

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm import conversations, packing, token_alignment
from churnwise.llm.piece_memory import PieceMemory

ODD = ["a  b", "  x", " \n\n x \n y", "tab\t x", "a　 　b  ", "<s> </s> <|endoftext|> ok", "▁ bad", "é ß \U0001F600",
       "DON'T we'll a'b.c é.x a,'b x.'s ...'ll a)'s", "İstanbul ΣΑΣ. a.́b", "a\x1cb \x85 \xa0c.̈", "1.5,3 a1.b2"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts, key="doc_id"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], f"{key} long, text string, key string, n long")


def plain(tokenizer, text):
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def align_by_hand(text, first, second):
    """Tokens of both sides between the places where both have an end."""
    a, b = plain(first, " " + text), second.encode(text)
    alphabet = token_alignment.byte_alphabet()
    bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
    pieces = map(second.id_to_piece, b)
    bytes_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, 0, "", []
    ends_a, ends_b = (list(itertools.accumulate(map(len, side))) for side in (bytes_a, bytes_b))
    groups, low = [], (0, 0)
    for end in sorted(set(ends_a) & set(ends_b)):
        high = bisect(ends_a, end), bisect(ends_b, end)
        groups.append([a[low[0]:high[0]], b[low[1]:high[1]]])
        low = high
    return (len(a), len(b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
            [(g[0][-1], g[1][-1]) for g in groups])


def test_alignment_matches_tokens_cut_by_hand(spark, odd_texts, folder):
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = [*odd_texts, *ODD, ODD[0]]
    got = token_alignment.align_documents(frame(spark, texts), token_alignment.read_tokenizers(folder)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for row in got:
        found = row.n_a, row.n_b, row.n_groups, row.groups, [tuple(link) for link in row.links]
        assert found == align_by_hand(texts[row.doc_id] or "", first, second)


def test_a_text_may_end_in_a_single_blank(spark, folder):
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = ["one two ", "one\n ", "a b  ", "one "]
    for row in token_alignment.align_documents(frame(spark, texts), token_alignment.read_tokenizers(folder)).collect():
        assert row.n_groups > 1
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == align_by_hand(texts[row.doc_id], first, second)[:4]


def test_links_are_weighed_by_the_whole_corpus(spark, tmp_path, folder):
    texts = ["one two", "one two three", "one", None, "", "two,"]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    aligned = {r.doc_id: r for r in token_alignment.align_documents(frame(spark, texts), token_alignment.read_tokenizers(folder)).collect()}
    links = [tuple(link) for r in aligned.values() for link in r.links]
    best = {b: max(links.count(pair) for pair in links if pair[1] == b) for _, b in links}
    for row in token_alignment.document_alignments(spark, str(tmp_path)).collect():
        own = [tuple(link) for link in aligned[row.doc_id].links]
        assert (row.n_links, row.count_sum) == (len(own), sum(map(links.count, own)))
        assert row.n_best == sum(links.count(pair) == best[pair[1]] for pair in own)
        assert len(row.groups_sha256) == (64 if own else 0)


def test_links_are_weighed_without_whole_batches_of_texts(spark):
    rows = [(1, [(1, 5), (2, 5), (1, 5)]), (1, [(1, 5), (2, 5), (1, 5)]), (2, [(2, 6)]), (None, []), (None, [])]
    weighed = token_alignment.weigh_links(spark.createDataFrame(rows, "doc_id long, links array<struct<a: int, b: int>>"))
    # A Python function would be handed the links of thousands of texts at once
    assert "Python" not in weighed._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, weighed.collect()), key=str) == [(1, 3, 2, 10), (1, 3, 2, 10), (2, 1, 1, 1), (None, 0, 0, 0), (None, 0, 0, 0)]


def test_a_full_memory_forgets_only_what_is_not_used():
    learned = []
    memory = PieceMemory(lambda pieces: learned.extend(pieces) or [p * 2 for p in pieces], size=4)
    for start in range(10):
        texts = [["often"], [f"{start}a", f"{start}b"]]
        known = memory.recall(texts)
        assert [known(p) for text in texts for p in text] == ["oftenoften", f"{start}a{start}a", f"{start}b{start}b"]
    assert learned.count("often") == 1 and len(memory.recent) + len(memory.older) <= 8


@pytest.mark.parametrize("length", [2048, 7])
def test_packed_pieces_hold_every_token_once(spark, odd_texts, folder, length):
    texts = [*odd_texts[:8], *ODD, "same text"] + ["same text"] * 40 + ["w " * 3000]
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    pieces = packing.pack_documents(frame(spark, texts), packing.read_vocabulary(folder), length).cache()
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    found = {i: [] for i in range(len(texts))}
    for row in sorted(rows, key=lambda r: r.start):
        assert len(found[row.doc_id]) == row.start
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {i: [*plain(tokenizer, t or ""), packing.END] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(found[r.doc_id]) and r.length == len(r.ids) // 4 for r in rows)
    filled = list(itertools.accumulate(r.length for r in rows))
    assert [(r.sequence_id, r.offset) for r in rows] == [divmod(at, length) for at in [0, *filled[:-1]]]
    stored = {r.sequence_id: bytes(r.ids) for r in packing.padded_sequences(pieces, length).collect()}
    whole = b"".join(bytes(r.ids) for r in rows)
    assert all(len(ids) == 4 * length for ids in stored.values())
    assert b"".join(stored[i] for i in sorted(stored)).startswith(whole)


def test_an_empty_table_packs_and_aligns_to_nothing(spark, folder):
    empty = frame(spark, ["x"]).limit(0)
    assert packing.pack_documents(empty, packing.read_vocabulary(folder)).count() == 0
    assert token_alignment.align_documents(empty, token_alignment.read_tokenizers(folder)).count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_in_steps_of_one(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def repair_by_hand(marks):
    """The cheapest of all edits with at most two messages inserted in one place, and the first by name among equals."""
    found = []

    def edit(at, roles, audit, cost, inserted):
        if at == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua" if inserted < 2 else "":
            edit(at, roles + role, audit + "I", cost + 3, inserted + 1)
        if at == len(marks):
            return
        mark = marks[at]
        edit(at + 1, roles, audit + "D", cost + 4, 0)
        if mark != "-":
            cost += 3 * mark.isupper()
            for role in "ua":
                edit(at + 1, roles + role, audit + "R", cost + 3, 0)
            if mark.lower() != "x":
                edit(at + 1, roles + mark.lower(), audit + "K", cost, 0)

    edit(0, "", "", 0, 0)
    return min(found)


@pytest.mark.parametrize("size,kinds", [(0, "u"), (1, "uasxUASX-"), (2, "uasxUASX-"), (3, "uasX"), (3, "aU-")])
def test_repairs_are_the_cheapest_and_first_by_name(size, kinds):
    for marks in map("".join, itertools.product(kinds, repeat=size)):
        assert conversations.cheapest_repair(marks) == repair_by_hand(marks)


def test_conversations_are_repaired_by_their_faults(spark):
    """The chats here are made up for the test."""
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "So"), (1, 5, "assistant", "\t\n"),
             (2, None, "system", "Be brief."), (2, None, "user", "Go?"), (3, None, None, None), (None, 1, "user", "Null key."), (None, 2, "assistant", "Yes.")]
    got = {r.conv_id: r for r in conversations.repair_conversations(
        spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, cost int")).collect()}
    counts = {key: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for key, r in got.items()}
    assert counts == {1: (2, 1, 1, 1, 1, 12, "KKDDD"), 2: (0, 0, 0, 0, 0, 3, "KKI"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(m) for m in got[1].messages] == [("user", "Hi."), ("assistant", "Hello!")]
    assert [tuple(m) for m in got[2].messages] == [("system", "Be brief."), ("user", "Go?"), ("assistant", "")]
    assert got[3].messages == []


def test_texts_are_encoded_as_the_public_tokenizer_does(folder):
    """Made-up mixtures of contractions, marks, blanks, capitals and characters that normalization changes."""
    draw = random.Random(1)
    parts = ["'s", "'re", "don't", "''s", "!'s", "'", " ", "\n", "5", "'lx", "'ve", "\xe9", "\xc9", "\xdf", "\xb5", "\xbc", "ΑΣ", "́", "é", "\x1c",
             "\x00", "\xa0", "<|endoftext|>", "</w>", "İ", "A", "ab", "...", "漢字", "ªb", "×", " ", "\x7f", "th", "ing"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    found = packing.TextEncoder(packing.read_vocabulary(folder)).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain(tokenizer, t) for t in texts]
