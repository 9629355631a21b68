import pytest
from pyspark.sql import functions as F
from churnwise.plans import preparation as prep
from churnwise.sources.customers import clean_customers
from churnwise.sources.tables import import_csv_tables, read_table
from comparing import assert_same, data_dir, duck

CASES = [
    (prep.clean_training_customers, prep.CLEAN_TRAINING_CUSTOMERS_SQL),
    (prep.clean_scoring_customers, prep.CLEAN_SCORING_CUSTOMERS_SQL),
    (prep.table_shape, prep.TABLE_SHAPE_SQL),
    (prep.column_roles, prep.COLUMN_ROLES_SQL),
    (prep.constant_columns, prep.CONSTANT_COLUMNS_SQL),
    (prep.null_profile, prep.NULL_PROFILE_SQL),
    (prep.missing_share_comparison, prep.MISSING_SHARE_COMPARISON_SQL),
    (prep.category_vocabulary, prep.CATEGORY_VOCABULARY_SQL),
    (prep.encode_scoring_categories, prep.ENCODE_SCORING_CATEGORIES_SQL),
    (prep.unseen_category_report, prep.UNSEEN_CATEGORY_REPORT_SQL),
    (prep.churn_base_rate, prep.CHURN_BASE_RATE_SQL),
    (prep.label_distribution, prep.LABEL_DISTRIBUTION_SQL),
    (prep.churn_rate_by_band, prep.CHURN_RATE_BY_BAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_cleaning_keeps_text_byte_for_byte(spark):
    # Made-up rows: marker texts, case and space variants, NaN, a repeat and a conflict.
    rows = [(1, "NA", float("nan"), 0), (1, "NA", float("nan"), 0), (2, " Male", 1.0, 1), (3, "male", 2.0, 0),
            (3, "male", 3.0, 0), (4, "None", None, 2), (5, " ", 0.5, 1)]
    df = spark.createDataFrame(rows, "customer_id long, gender string, x double, churn int")
    from churnwise.sources.customers import clean_customers
    cleaned = clean_customers(df, label="churn")
    got = {r.customer_id: (r.gender, r.x) for r in cleaned.clean.collect()}
    assert got == {1: (None, None), 2: (" Male", 1.0), 5: (" ", 0.5)}
    bad = {r.customer_id: r.reason for r in cleaned.quarantined.collect()}
    assert bad == {3: "conflicting_rows", 4: "bad_label"}


def test_cleaning_compares_rows_without_a_key_apart_from_the_joins(spark, capsys):
    rows = [(1, 0), (2, 0), (2, 0), (3, 0), (3, 1), (None, 1), (None, 1)]
    cleaned = clean_customers(spark.createDataFrame(rows, "customer_id long, churn int"), label="churn")
    assert sorted(map(tuple, cleaned.clean.collect()), key=str) == [(1, 0), (2, 0), (None, 1)]
    assert cleaned.quarantined.collect() == [(3, "conflicting_rows")]
    cleaned.clean.explain(extended=True)
    # A null-safe join builds a broadcast table of many megabytes, however few customers it holds.
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("<=>" in line for line in joins)


def test_cached_table_is_read_once_and_released(spark):
    from churnwise.sources.tables import cached_table, read_table, release_tables
    folder = data_dir("sf0.001")
    first = cached_table(spark, folder, "churn_scoring")
    assert cached_table(spark, folder, "churn_scoring") is first
    assert first.storageLevel.useMemory and first.storageLevel.useDisk
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, read_table(spark, folder, "churn_scoring").collect()))
    assert release_tables(spark) >= 1
    assert not first.storageLevel.useMemory
    assert cached_table(spark, folder, "churn_scoring") is not first
    release_tables(spark)


def test_tables_imported_from_csv_clean_like_the_originals(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("churn_training", "churn_scoring"):
        read_table(spark, folder, name).write.csv(
            str(tmp_path / "csv" / f"{name}.csv"), header=True, escape='"', ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False)
    import_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "tables"), ["churn_training", "churn_scoring"])
    for job, sql in CASES[:2]:
        assert_same(job(spark, str(tmp_path / "tables")), duck(folder), sql)


def test_categories_that_begin_alike_are_numbered_in_many_tasks(spark):
    from churnwise.operators.running import row_numbers

    values = [("a", f"same beginning {i:05}") for i in range(3000)] + [("b", t) for t in ("", "é", "z", "Z", "same")]
    rows = spark.createDataFrame(values, "column_name string, category string").repartition(5)
    got = row_numbers(rows, "column_name", "category")
    for name in "ab":
        own = sorted((v for n, v in values if n == name), key=str.encode)
        assert {r.category: r.number for r in got.where(F.col("column_name") == name).collect()} == {v: i for i, v in enumerate(own)}


def test_a_cached_table_follows_its_files(spark, tmp_path):
    from churnwise.sources.schemas import CHURN_SCORING
    from churnwise.sources.tables import cached_table, release_tables, stored_table, table_path

    rows = lambda n: spark.createDataFrame([(i,) + (None,) * (len(CHURN_SCORING) - 1) for i in range(n)], CHURN_SCORING)
    path = table_path(str(tmp_path), "churn_scoring")
    rows(3).write.parquet(path)
    assert cached_table(spark, str(tmp_path), "churn_scoring").count() == 3
    assert "InMemory" in stored_table(spark, str(tmp_path), "churn_scoring")._jdf.queryExecution().toString()
    rows(2).write.mode("append").parquet(path)
    assert cached_table(spark, str(tmp_path), "churn_scoring").count() == 5
    assert release_tables(spark) == 1
