"""Operators that look at a whole table, against brute force and held-out rows of invented text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import components, language, mixing, near_duplicates, quality, vector_search

EMPTY = "doc_id long, text string, lang string, source string"


def docs_of(spark, rows):
    return spark.createDataFrame(rows, EMPTY)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block_texts", [2_000, 7])
def test_near_duplicates_match_all_pairs(spark, text, odd_texts, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    texts = [text(i, 90) for i in range(20)]
    for i in range(40):  # copies of one text with some words changed
        words = texts[0].split()
        for k in range(i % 5):
            words[(17 * i + 23 * k) % 90] = f"w{i}"
        texts.append(" ".join(words))
    texts += [texts[3]] * 5
    distinct = sorted(set(texts), key=texts.index)
    sets = [shingles(t) for t in distinct]
    linked = {t: {u for u, b in zip(distinct, sets) if u != t and len(a & b) >= 0.8 * len(a | b)} for t, a in zip(distinct, sets)}
    rows = [(i, t, "en", "s") for i, t in enumerate(texts + odd_texts)]
    got = {r.doc_id: r for r in near_duplicates.similar_documents(docs_of(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        reach, front = {t}, [t]
        while front:
            new = linked[front.pop()] - reach
            reach |= new
            front += new
        assert got[i].class_id == min(texts.index(u) for u in reach)
        assert (got[i].n_links, got[i].n_copies) == (len(linked[t]), texts.count(t))
    assert got[len(texts)].class_id == len(texts)  # a null text is a copy of nothing


def test_one_row_stays_of_those_that_repeat_id_and_text(spark, text):
    rows = [(1, text(1, 30), "en", "s")] * 3 + [(2, text(2, 30), "en", "s"), (3, text(1, 30), "en", "s"), (4, None, "en", "s"), (4, None, "en", "s")]
    kept = near_duplicates.keep_one_of_each(docs_of(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


@pytest.mark.parametrize("k", [1, 5, 60])
def test_top_k_matches_brute_force(spark, k):
    draw = np.random.default_rng(k)
    vectors = [draw.normal(size=6).tolist() for _ in range(30)] + [[0.5] * 6] * 15
    odd = [None, [], [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e6] * 6, [0.1, 0.2]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    good = {i: np.floor(256 * np.pad(np.array(v, float), (0, 6 - len(v)))) for i, v in enumerate(vectors + odd)
            if v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    wanted = set()
    for q in (i for i in good if i % 10 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = vector_search.top_k(rows, rows.where("vec_id % 10 = 0"), k)
    assert {tuple(r) for r in got.collect()} == wanted


def test_a_repeated_query_counts_once_and_repeated_rows_are_all_found(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (0, [2.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0])],
                                 "vec_id long, embedding array<double>")
    got = vector_search.top_k(rows, rows.where("vec_id = 0"), 3)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 65536), (0, 2, 1, 65536), (0, 3, 2, 32768)]


LANGUAGES = {"aa": "aeinorst", "bb": "bdgkluwz", "cc": "acdhmopv"}


def test_languages_of_held_out_text(spark, text):
    rows = [(i, text(i, 12, letters), name, "s") for name, letters in LANGUAGES.items() for i in range(60)]
    model = language.fit_languages(docs_of(spark, rows + [(1, None, "aa", "s"), (2, "x", None, "s")]), language.read_pieces())
    fresh = [(i, text(1000 + i, 12, letters), name, "s") for name, letters in LANGUAGES.items() for i in range(40)]
    odd = [(0, None, "und", "s"), (0, "", "und", "s"), (0, "123 !?", "und", "s")]
    found = docs_of(spark, fresh + odd).select("lang", language.identify_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.language for r in found]) > 0.97
    assert all(r.f.language == "und" for r in found if r.lang == "und") and all(0 <= r.f.score <= 1 for r in found)


def test_letters_never_seen_leave_a_score_after_learning_from_much_text(spark, text, monkeypatch):
    """Smoothing is next to nothing beside the counts of a huge corpus; made-up counts stand in for one."""
    rows = [(i, text(i, 12, letters), name, "s") for name, letters in LANGUAGES.items() for i in range(5)]
    monkeypatch.setattr(language.F, "sum", lambda c, plain=F.sum: plain(c) * 1e15)
    model = language.fit_languages(docs_of(spark, rows), language.read_pieces())
    monkeypatch.undo()
    found = docs_of(spark, [(0, "\U00010330" * 40, None, "s")]).select(language.identify_language(F.col("text"), model).alias("f"))
    assert 0 < found.first().f.score <= 1


def test_forward_sums_every_segmentation():
    pieces = language.Pieces([b"a", b"b", b"ab", b"ba", b"aba"])
    chance = np.array([[0.3], [0.2], [0.1], [0.15], [0.05], [0.0]])
    data = np.frombuffer(b"abab", np.uint8)
    (_, length, found), = language._blocks(data, np.array([0]), np.array([4]), pieces)
    p = dict(zip((b"a", b"b", b"ab", b"ba", b"aba"), chance[:, 0]))

    def total(word):
        return 1.0 if not word else sum(p.get(word[:k], 0) * total(word[k:]) for k in range(1, len(word) + 1))

    assert language._forward(found, length, chance)[4, 0, 0] == pytest.approx(total(b"abab"))


def test_long_pieces_and_long_words_count_in_full(monkeypatch):
    vocabulary = language.read_pieces()
    assert b"international" in vocabulary and "\u043f\u0440\u0438\u0432".encode() in vocabulary
    pieces = language.Pieces([b"a", b"b", b"ab", b"abababababab"])
    chance = np.array([[0.3, 0.2], [0.2, 0.3], [0.1, 0.2], [0.05, 0.01], [0.0, 0.0]])
    data = np.frombuffer(b"ab" * 15 + b"ba" * 14, np.uint8)
    start, end = np.array([0, 30]), np.array([30, 58])
    plain = {i: np.log(language._forward(found, n, chance)[n, k]) for rows, n, found in language._blocks(data, start, end, pieces)
             for k, i in enumerate(rows)}

    def expected():
        total = np.zeros((2, 5))
        for piece, weight, rows in language._expected_pieces(data, start, end, pieces, chance[:, :1]):
            np.add.at(total, (rows, piece), weight)
        return total

    short = expected()
    assert short @ [1, 1, 2, 12, 0] == pytest.approx([30, 28])  # the pieces make up the word
    monkeypatch.setattr(language, "LONGEST_WORD", 5)
    reach, first = language._long_forward(data, start, end, pieces, chance)
    assert reach[first + end - start] == pytest.approx(np.array([plain[0], plain[1]]))
    assert expected() == pytest.approx(short)


def test_quality_of_held_out_text(spark, text, odd_texts):
    """Good texts are invented prose here, poor ones the same with symbols between the words."""
    rows = [(i, text(i, 60) if i % 3 else text(i, 60).replace(" ", " ### "), "en", "s") for i in range(600)]
    docs = docs_of(spark, rows + [(1000 + i, t, None, None) for i, t in enumerate(odd_texts)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = dict(docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(401, 600)]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    nothing = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert docs.select(quality.quality_score(F.col("text"), nothing)).distinct().first()[0] == pytest.approx(0.5)


def test_mixture_meets_its_targets_and_keeps_every_document(spark, text):
    words = {"aa": "the of and to", "bb": "der die und zu", "cc": "la que el los"}
    rows = [(100_000 * n + i, f"{text(i, 20)} {common} {text(-i, 20)} ", name, "s")
            for n, (name, common) in enumerate(words.items()) for i in range(600 >> n)]
    docs = docs_of(spark, rows + [(-1, None, None, None)])
    model, steps, table = mixing.fit_mixture(docs, {"aa": 1, "bb": 1, "cc": 1})
    rated = table.withColumn("rate", mixing.rate_of(F.col("posterior"), steps))
    totals = rated.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in range(3)]).first()
    assert model.domains == ("aa", "bb", "cc") and max(totals) / min(totals) < 1.01
    assert rated.agg(F.min("rate")).first()[0] >= 1
    mixed = mixing.mix_documents(docs, {"aa": 1, "bb": 1, "cc": 1})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()


def test_domains_are_told_by_words_in_any_case_and_script(spark):
    texts = {"aa": "the house of the man and the dog", "bb": "das haus und der hund", "cc": "我们的学校在城里"}
    model = mixing.fit_domains(docs_of(spark, [(10 * n + i, t, d, "s") for n, (d, t) in enumerate(texts.items()) for i in range(5 - n)]))
    asked = docs_of(spark, [(0, "The,\nDOG!", None, None), (1, "(Der)\nHund.", None, None), (2, "学校的城", None, None), (3, "", None, None)])
    found = {r.doc_id: r.posterior for r in mixing.domain_posteriors(asked, model).collect()}
    assert all(found[i][i] > 0.9 for i in range(3))
    assert found[3] == pytest.approx([5 / 12, 4 / 12, 3 / 12])


def test_a_scarce_domain_is_learned_and_mixed_like_any_other(spark):
    rows = [(i, "the house of the man and the dog", "aa", "s") for i in range(400)] + [(-7, "das haus und der hund", "bb", "s")]
    docs = docs_of(spark, rows)
    model = mixing.fit_domains(docs, max_labelled=20)
    assert model.domains == ("aa", "bb") and np.exp(model.log_prior) == pytest.approx([400 / 401, 1 / 401])
    assert {"hund", "dog"} <= set(model.words)
    mixed = mixing.mix_documents(docs, {"aa": 3, "bb": 1})
    assert mixed.where("lang = 'bb'").count() > 100
    with pytest.raises(ValueError, match="cc"):
        mixing.mix_documents(docs, {"aa": 1, "cc": 1})
