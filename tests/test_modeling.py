import math

import pytest
from pyspark.sql import functions as F
from churnwise.operators import metrics
from churnwise.plans import modeling
from churnwise.plans import preparation as prep
from churnwise.sources.customers import cleaned_scoring, cleaned_training
from comparing import data_dir

SCALES = ["sf0.001", "odd"]


def _ids(df):
    return sorted(r.customer_id for r in df.select("customer_id").collect())


@pytest.mark.parametrize("scale", SCALES)
def test_out_of_fold_scores_cover_each_customer_once(spark, scale):
    folder = data_dir(scale)
    oof = modeling.out_of_fold_scores(spark, folder)
    assert [f.name for f in oof.schema.fields] == ["customer_id", "fold", "label", "score"]
    rows = oof.collect()
    clean = cleaned_training(spark, folder).clean
    assert sorted(r.customer_id for r in rows) == _ids(clean)
    folds = {r.customer_id: (r.fold, r.label) for r in prep.stratified_folds(spark, folder).collect()}
    labels = {r.customer_id: r.churn for r in clean.select("customer_id", "churn").collect()}
    for r in rows:
        assert folds[r.customer_id] == (r.fold, r.label)
        assert r.label == labels[r.customer_id]
        assert 0.0 <= r.score <= 1.0


@pytest.mark.parametrize("scale", SCALES)
def test_out_of_fold_scores_beat_the_base_rate(spark, scale):
    folder = data_dir(scale)
    oof = modeling.out_of_fold_scores(spark, folder)
    ap = metrics.average_precision(oof, []).first().average_precision
    rate = metrics.base_rate(cleaned_training(spark, folder).clean).first().churn_rate
    assert ap > rate + 0.5 * (1 - rate)


@pytest.mark.parametrize("scale", SCALES)
def test_importances_are_shares_of_gain(spark, scale, tmp_path):
    folder = data_dir(scale)
    rows = modeling.train_churn_model(spark, folder, str(tmp_path / "model")).collect()
    plan = modeling.training_set(spark, folder).plan
    assert sorted(r.feature for r in rows) == sorted(plan.categorical + plan.numeric)
    assert not {"customer_id", "churn"} & {r.feature for r in rows}
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-6)
    assert not set(plan.dropped) & {r.feature for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_saved_model_scores_like_the_fitted_one(spark, scale, tmp_path):
    folder = data_dir(scale)
    path = str(tmp_path / "model")
    modeling.train_churn_model(spark, folder, path)
    fitted = {r.customer_id: r.churn_probability for r in modeling.score_customers(spark, folder).collect()}
    loaded = {r.customer_id: r.churn_probability for r in modeling.score_customers(spark, folder, path).collect()}
    assert fitted.keys() == loaded.keys() == set(_ids(cleaned_scoring(spark, folder).clean))
    for k, p in fitted.items():
        assert p is not None and 0.0 <= p <= 1.0
        assert math.isclose(p, loaded[k], abs_tol=1e-12)


def test_unseen_categories_and_missing_values_are_scored(spark):
    folder = data_dir("odd")
    plan = modeling.training_set(spark, folder).plan
    scoring = cleaned_scoring(spark, folder).clean
    scored = modeling.score_customers(spark, folder)
    assert scored.count() == scoring.count()
    assert scored.filter(F.col("churn_probability").isNull()).count() == 0
    unseen = prep.unseen_category_report(spark, folder).count()
    nulls = scoring.filter(F.greatest(*[F.col(c).isNull() for c in plan.numeric])).count()
    assert unseen + nulls > 0


def test_model_families_share_folds_and_rank_by_mean(spark):
    folder = data_dir("sf0.001")
    rows = sorted(modeling.compare_model_families(spark, folder).collect(), key=lambda r: r.rank)
    assert {r.family for r in rows} == {"gradient_boosted_trees", "random_forest", "logistic_regression"}
    assert [r.rank for r in rows] == [1, 2, 3]
    assert all(a.fold_ap_mean >= b.fold_ap_mean for a, b in zip(rows, rows[1:]))
    per_fold = metrics.average_precision(modeling.out_of_fold_scores(spark, folder), ["fold"]).collect()
    values = [r.average_precision for r in per_fold]
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    gbt = next(r for r in rows if r.family == "gradient_boosted_trees")
    assert math.isclose(gbt.fold_ap_mean, mean, rel_tol=1e-9)
    assert math.isclose(gbt.fold_ap_std, std, rel_tol=1e-6, abs_tol=1e-12)


def test_model_results_follow_the_stored_table(spark, tmp_path):
    """A training table written anew within one session gives new model input."""
    source, folder = data_dir("sf0.001"), str(tmp_path)
    table = spark.read.parquet(f"{source}/churn_training.parquet")
    table.write.parquet(f"{folder}/churn_training.parquet")
    before = modeling.training_set(spark, folder).data.count()
    table.filter("customer_id % 2 = 0").write.mode("overwrite").parquet(f"{folder}/churn_training.parquet")
    expected = cleaned_training(spark, folder).clean.count()
    assert modeling.training_set(spark, folder).data.count() == expected < before


def test_customers_stored_in_one_row_group_are_shared_out(spark, tmp_path):
    spark.range(20_000).withColumnRenamed("id", "customer_id").coalesce(1).write.parquet(f"{tmp_path}/churn_scoring.parquet")
    customers = modeling.customers_to_score(spark, str(tmp_path))
    tasks = [r["count"] for r in customers.groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) == min(5, spark.sparkContext.defaultParallelism) and max(tasks) < 1.2 * min(tasks)
