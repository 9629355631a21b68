import pytest
from pyspark.sql import functions as F

from churnwise.operators.running import running_totals
from churnwise.plans import evaluation as ev
from comparing import assert_same, data_dir, duck

CASES = [
    (ev.backtest_scores, ev.BACKTEST_SCORES_SQL),
    (ev.threshold_predictions, ev.THRESHOLD_PREDICTIONS_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.f1_at_threshold, ev.F1_AT_THRESHOLD_SQL),
    (ev.business_cost, ev.BUSINESS_COST_SQL),
    (ev.roc_curve, ev.ROC_CURVE_SQL),
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.pr_curve, ev.PR_CURVE_SQL),
    (ev.average_precision, ev.AVERAGE_PRECISION_SQL),
    (ev.fold_metrics, ev.FOLD_METRICS_SQL),
    (ev.cv_summary, ev.CV_SUMMARY_SQL),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL),
    (ev.best_threshold, ev.BEST_THRESHOLD_SQL),
    (ev.cost_curve, ev.COST_CURVE_SQL),
    (ev.compare_thresholds, ev.COMPARE_THRESHOLDS_SQL),
    (ev.compare_model_versions, ev.COMPARE_MODEL_VERSIONS_SQL),
    (ev.lift_by_decile, ev.LIFT_BY_DECILE_SQL),
    (ev.costly_error_groups, ev.COSTLY_ERROR_GROUPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_running_totals_spread_a_group_over_many_tasks(spark):
    """No shuffle of rows goes by the group alone, and sums are exact with most rows in one group."""
    rows = spark.range(3000).select(F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("g"), "id", F.lit(1).alias("one"))
    got = running_totals(rows, ["g"], "id", ["one"], descending=False)
    want = got.withColumn("n", F.when(F.col("g") == "b", F.col("id") / 10 + 1).otherwise(F.col("id") - F.floor(F.col("id") / 10)))
    assert want.filter("cum_one <> n").count() == 0 and want.count() == 3000
    plan = got._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("__part" in line or "__bucket" in line for line in joins)


@pytest.mark.parametrize("descending", [True, False])
def test_running_totals_split_a_frequent_value_by_the_second_column(spark, descending):
    """Half of these made-up rows share one score; counts still follow (score, id)."""
    rows = [(i, 0.5 if i % 2 else (i * 37 % 101) / 100, 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score double, one long")
    got = {r.id: r.cum_one for r in running_totals(df, [], ["score", "id"], ["one"], descending=descending).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]), reverse=descending)
    assert got == {r[0]: n for n, r in enumerate(ordered, 1)}
