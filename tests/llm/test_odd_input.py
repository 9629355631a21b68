"""Corpus operators and the pipeline on empty, unlabelled and repeated rows, null ids and unusual column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.llm import language, mixing, near_duplicates, sharding, vector_search, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], DOCS)


def test_copies_without_an_id_belong_to_the_one_that_has_one(spark, text):
    rows = [(None, text(1, 40), "en"), (7, text(1, 40), "en"), (5, text(1, 40), "en"), (9, text(1, 39), "en"), (None, text(2, 40), "en")]
    got = near_duplicates.similar_documents(docs_of(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id) for r in got if r.class_id) == [(0, 5), (5, 5), (7, 5), (9, 5)]
    kept = near_duplicates.keep_one_of_each(docs_of(spark, rows + rows[-1:])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(5, text(1, 40)), (0, text(2, 40))])


def test_a_unique_text_stays_though_its_id_is_also_that_of_a_copy(spark, text):
    rows = [(0, text(1, 40), "en"), (1, text(1, 40), "en"), (1, text(2, 40), "en")]
    kept = near_duplicates.keep_one_of_each(docs_of(spark, rows).withColumn("a.b", F.lit(1)))
    assert kept.columns[-1] == "a.b"
    assert sorted((r[0], r[1]) for r in kept.collect()) == [(0, text(1, 40)), (1, text(2, 40))]


def test_an_unsound_copy_of_a_query_at_the_end_of_a_block_hides_nothing(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 2)
    vectors = [(0, [1.0, 0.0]), (1, [None, 1.0]), (1, [0.0, 1.0]), (2, [float("nan"), 1.0]), (2, [1.0, 1.0]), (3, None)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert {r.query for r in vector_search.top_k(rows, rows, 1).collect()} == {0, 1, 2}


def test_mixing_without_labels_changes_nothing(spark, text):
    docs = docs_of(spark, [(i, text(i, 9), None) for i in range(5)]).withColumn("a.b", F.lit(1))
    assert sorted(map(tuple, mixing.mix_documents(docs).collect())) == sorted(map(tuple, docs.collect()))
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_targets_that_no_rates_can_meet_are_reported(spark):
    """Both documents belong to both domains alike, so neither domain can get more than the other."""
    posteriors = spark.createDataFrame([(10, [0.5, 0.5]), (20, [0.5, 0.5])], "tokens long, posterior array<double>")
    with pytest.warns(UserWarning, match="still"):
        mixing.fit_steps(posteriors, [10.0, 40.0], max_steps=3)


def test_columns_with_dots_pass_through(spark, text):
    docs = docs_of(spark, [(i, text(i, 30), "en") for i in range(20)]).withColumn("a.b", F.lit(1))
    assert language.keep_identified(docs).columns == docs.columns
    assert sharding.number_slots(docs.withColumn("shard", F.lit(0)), "shard", "doc_id").where("slot < 20").count() == 20


def test_archives_can_be_read_whatever_limit_the_session_has(spark, tmp_path, text):
    pages = spark.createDataFrame([(i, f"http://a/{i}", text(i, 200)) for i in range(60)], "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    try:
        warc.write_archives(pages.coalesce(2), str(tmp_path / "archives"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert {(r.page_id, r.payload.decode()) for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()} == {
        (i, text(i, 200)) for i in range(60)}


@pytest.mark.parametrize("rows", ["none", "some"])
def test_the_pipeline_keeps_one_of_each_clean_document(spark, tmp_path, text, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    # Invented prose is good here, the same with symbols between the words is poor.
    clean = [(i, text(i, 60), "en") for i in range(300)]
    poor = [(1000 + i, text(i, 60).replace(" ", " ### "), "en") for i in range(300)]
    odd = [(2000, None, None), (2001, "", None), (2002, "12 34 56", None), (2003, clean[5][1], "en"), (5, clean[5][1], "en"), (None, clean[6][1], "en")]
    docs = docs_of(spark, clean + poor + odd if rows == "some" else [])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, _, _ in clean + poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in encoded)
    assert {r.doc_id for r in encoded} == ({i for i, _, _ in clean} if rows == "some" else set())
