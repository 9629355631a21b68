"""Model jobs: feature matrix, out-of-fold scores, final model, scoring, family comparison, full run.

Fits are the expensive part, so within one Spark application the prepared
training set, the out-of-fold scores and the final model of a folder are
kept and reused by the jobs that need them, until the folder's training table
changes. Reused frames are checkpointed
into the shared folder, which cuts their lineage and survives the loss of
executors.
"""

from __future__ import annotations

import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.grid import FN_COST, FP_COST
from churnwise.operators import folds as fold_ops
from churnwise.operators import importance, metrics, model, reasons, thresholds
from churnwise.operators.scores import live_model_version
from churnwise.plans.evaluation import load_backtest
from churnwise.plans.predictions import export_predictions
from churnwise.session import run_dir, shared_dir
from churnwise.sources.customers import cleaned_scoring, cleaned_training
from churnwise.sources.sinks import read_predictions_csv
from churnwise.sources.tables import import_csv_tables, read_table, table_version

TREES = 100
SEED = 42
FOLDS = 5


@dataclass
class TrainingSet:
    plan: model.FeaturePlan
    data: DataFrame    # customer_id, label, features
    folds: DataFrame   # customer_id, label, fold


_memo: dict = {}
_lock = threading.Lock()


def _remember(spark: SparkSession, folder: str, what: str, make):
    """What ``make`` returned for the training table as it is stored now."""
    key = (spark.sparkContext.applicationId, folder, what)
    version = table_version(spark, folder, "churn_training")
    with _lock:
        if key in _memo and _memo[key][0] == version:
            return _memo[key][1]
    value = make()
    with _lock:
        _memo[key] = (version, value)
    return value


#: Customers of one task: a small table needs no more tasks than that makes, a large one no fewer.
FEWEST_PER_TASK, MOST_PER_TASK = 5_000, 500_000
#: Categories of all columns that may be sent to every executor.
BROADCAST_CATEGORIES = 50_000


def customers_in_tasks(spark: SparkSession, folder: str, name: str, customers: DataFrame) -> DataFrame:
    """The cleaned ``customers`` of table ``name`` in tasks of equal size, as many as keep all cores busy.

    A Parquet scan can't split a row group, so one task may read a million customers. That is quick, but
    coding, fitting and scoring them there would leave the other cores idle. The customers of a small table stay
    in their stored order, as the order of rows decides between splits that are equally good.
    """
    rows, cores = read_table(spark, folder, name).count(), spark.sparkContext.defaultParallelism
    tasks = min(1 + rows // FEWEST_PER_TASK, cores * (1 + rows // (cores * MOST_PER_TASK)))
    return customers if tasks == 1 else customers.repartition(tasks, "customer_id").sortWithinPartitions("customer_id")


def customers_to_train(spark: SparkSession, folder: str) -> DataFrame:
    return customers_in_tasks(spark, folder, "churn_training", cleaned_training(spark, folder).clean)


def customers_to_score(spark: SparkSession, folder: str) -> DataFrame:
    return customers_in_tasks(spark, folder, "churn_scoring", cleaned_scoring(spark, folder).clean)


def training_set(spark: SparkSession, folder: str, k: int = FOLDS, seed: int = SEED) -> TrainingSet:
    """Cleaned training customers as model input, with the feature plan and stratified folds."""
    def make():
        shared_dir(spark)
        train = customers_to_train(spark, folder).checkpoint()
        plan = model.plan_features(train)
        if plan.vocabulary is not None:
            plan.vocabulary = plan.vocabulary.checkpoint()
            if train.count() > FEWEST_PER_TASK and plan.vocabulary.count() <= BROADCAST_CATEGORIES:
                # Its size is unknown to the optimizer, which would shuffle the wide customer table for it.
                plan.vocabulary = F.broadcast(plan.vocabulary)
        data = model.assemble(train, plan).checkpoint()
        folds = fold_ops.stratified_folds(train, k, seed).checkpoint()
        return TrainingSet(plan, data, folds)
    return _remember(spark, folder, f"training:{k}:{seed}", make)


def model_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model input of every cleaned customer: dataset, customer_id, label (training only), features.

    Features are the slots of the training feature plan as an array of
    doubles: category codes (-1 unseen) and numbers with missing values kept
    usable through sentinel slots, never imputed.
    """
    ts = training_set(spark, folder)
    scoring = model.assemble(customers_to_score(spark, folder), ts.plan, label_col=None)
    train = ts.data.select(F.lit("training").alias("dataset"), "customer_id", F.col("label").cast("int"),
                           "features")
    score = scoring.select(F.lit("scoring").alias("dataset"), "customer_id", F.lit(None).cast("int").alias("label"),
                           "features")
    return train.unionByName(score).withColumn("features", vector_to_array("features"))


def cross_validation(spark: SparkSession, folder: str, trees: int = TREES, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Each labelled customer scored by the model that did not see it, and those models by fold."""
    def make():
        ts, models = training_set(spark, folder), {}
        return model.fit_folds(ts.data, ts.folds, lambda: model.gbt(trees=trees, seed=seed), FOLDS, models=models), models
    return _remember(spark, folder, f"oof:{trees}:{seed}", make)


def oof_scores(spark: SparkSession, folder: str, trees: int = TREES, seed: int = SEED) -> DataFrame:
    """customer_id, fold, label, score: each labelled customer scored by the model that did not see it."""
    return cross_validation(spark, folder, trees, seed)[0]


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every labelled customer once with boosted trees trained on the other four folds."""
    return oof_scores(spark, folder)


def final_model(spark: SparkSession, folder: str, trees: int = TREES, seed: int = SEED) -> PipelineModel:
    """Boosted trees fitted on all cleaned training customers."""
    def make():
        ts = training_set(spark, folder)
        return model.fit_boosted(ts.data, model.gbt(trees=trees, seed=seed))
    return _remember(spark, folder, f"final:{trees}:{seed}", make)


def train_churn_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the final model, save it with its category codes and dropped columns, report importances.

    The model goes to ``out_dir`` (default: a new folder under the shared
    folder). Importances are each feature's share of the total split gain,
    read from the saved trees.
    """
    ts = training_set(spark, folder)
    fitted = final_model(spark, folder)
    path = out_dir or run_dir(spark, "train_churn_model")
    model.save_model(fitted, ts.plan, path)
    # A saved pipeline keeps stage i under stages/<i>_<uid>.
    tree_dir = os.path.join(path, "model", "stages", f"0_{fitted.stages[0].uid}")
    return model.tree_importances(spark, tree_dir, ts.plan)


def score_frame(customers: DataFrame, fitted: PipelineModel, plan: model.FeaturePlan) -> DataFrame:
    """Churn probability of each of the cleaned ``customers``."""
    scoring = model.assemble(customers, plan, label_col=None)
    return model.positive_probability(fitted.transform(scoring), "churn_probability").select(
        "customer_id", "churn_probability")


def score_customers(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Churn probability of every cleaned scoring customer from the final model.

    With ``model_dir`` a saved model (and its codes) is loaded; otherwise the
    final model of this folder is fitted or reused.
    """
    if model_dir:
        fitted, plan = model.load_model(spark, model_dir)
    else:
        fitted, plan = final_model(spark, folder), training_set(spark, folder).plan
    return score_frame(customers_to_score(spark, folder), fitted, plan)


def churn_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature raised or lowered every scoring customer's log-odds of churn in the final model.

    The baseline and a customer's contributions add up to its log-odds. Missing values and unseen
    categories are explained like any other value.
    """
    fitted, plan = final_model(spark, folder), training_set(spark, folder).plan
    path = run_dir(spark, "churn_reasons")
    fitted.stages[0].save(path)
    customers = model.assemble(customers_to_score(spark, folder), plan, label_col=None)
    scored = model.positive_probability(fitted.transform(customers), "churn_probability")
    return reasons.churn_reasons(scored, reasons.read_trees(spark, path), [feature for _, feature in plan.slots])


def permutation_importance(spark: SparkSession, folder: str, trees: int = TREES) -> DataFrame:
    """How much average precision on unseen customers is lost without each feature and each area of customer data.

    Held-out customers exchange their values at random; those of an area's features move together.
    """
    scores, models = cross_validation(spark, folder, trees)
    ts = training_set(spark, folder)
    groups: dict[tuple[str, str], list[int]] = {}
    # One row per customer column
    areas = {r["feature"]: r["subject_area"] for r in read_table(spark, folder, "feature_catalog").collect()}
    for slot, (_, feature) in enumerate(ts.plan.slots):
        groups.setdefault(("feature", feature), []).append(slot)
        if areas.get(feature) is not None:
            groups.setdefault(("area", areas[feature]), []).append(slot)
    return importance.permutation_importance(ts.data.join(ts.folds.select("customer_id", "fold"), "customer_id"), scores, models, groups)


def complaint_resolution_impact(spark: SparkSession, folder: str, fn_cost: int = FN_COST) -> DataFrame:
    """What resolving all open complaints would change, for each customer to score that has any.

    The final model scores the customer as it is and without open complaints. The expected saving is
    the difference times the cost of a lost customer; it is negative where the model expects more churn.
    """
    fitted, plan = final_model(spark, folder), training_set(spark, folder).plan
    affected = customers_to_score(spark, folder).filter("unresolved_complaint_count > 0")
    resolved = affected.withColumn("unresolved_complaint_count", F.lit(0).cast("long"))
    after = score_frame(resolved, fitted, plan).withColumnRenamed("churn_probability", "resolved_probability")
    saving = fn_cost * (F.col("churn_probability") - F.col("resolved_probability"))
    return (affected.select("customer_id", "unresolved_complaint_count").join(score_frame(affected, fitted, plan), "customer_id")
            .join(after, "customer_id").withColumn("expected_saving", saving))


def model_promotion_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Retrain on the current customers and promote the new model if it beats the live version.

    Both are judged by the mean average precision of their cross-validation folds; without a live
    version that has one, the new model is promoted. It is saved with its category codes, dropped
    columns and cheapest threshold in ``<out_dir>/<version>``, and the registry that now holds goes to
    ``<out_dir>/model_runs.parquet`` (default: a new folder under the shared folder). The tables read stay as they are.
    """
    out_dir = out_dir or run_dir(spark, "model_promotion_run")
    runs, events = read_table(spark, folder, "model_runs"), read_table(spark, folder, "score_events")
    live = spark.range(1).select(live_model_version(events)).first()[0]
    backtest = load_backtest(spark, folder, F.lit(live))
    live_ap = metrics.cv_summary(metrics.fold_metrics(backtest)).agg(F.max("ap_mean")).first()[0]

    version = f"gbt-{uuid.uuid4().hex[:12]}"
    oof = oof_scores(spark, folder)
    ap = metrics.average_precision(oof, ["fold"]).agg(F.avg("average_precision")).first()[0]
    threshold = thresholds.best_threshold(thresholds.threshold_sweep(oof, []), []).first()["threshold"]
    importances = train_churn_model(spark, folder, f"{out_dir}/{version}")
    result = spark.createDataFrame(
        [(live, live_ap, version, ap, threshold, live_ap is None or ap > live_ap)],
        "live_version string, live_ap double, candidate_version string, candidate_ap double, candidate_threshold double, promoted boolean")
    result.write.parquet(f"{out_dir}/{version}/decision")

    trees = final_model(spark, folder).stages[0]
    entry = importances.agg(F.collect_list(F.struct("feature", "importance")).alias("feature_importance")).select(
        F.lit(version).alias("model_version"), F.lit("GBTClassifier").alias("algorithm"), F.current_timestamp().alias("trained_at"),
        F.lit(TREES).alias("n_trees"), F.lit(trees.getMaxDepth()).alias("max_depth"), F.lit(trees.getStepSize()).alias("learning_rate"),
        F.lit(SEED).alias("random_state"), F.lit(FOLDS).alias("cv_folds"), "feature_importance")
    registry = runs.unionByName(entry) if result.first()["promoted"] else runs
    registry.write.parquet(f"{out_dir}/model_runs.parquet")
    return result


def compare_model_families(spark: SparkSession, folder: str, trees: int = TREES) -> DataFrame:
    """Cross-validate boosted trees, a random forest and logistic regression on shared folds.

    Each family is ranked by the mean of its five fold average precisions,
    with their population standard deviation.
    """
    ts = training_set(spark, folder)
    train = customers_to_train(spark, folder)
    logistic_data = model.logistic_frame(train, ts.plan, ts.folds)
    families = {
        "gradient_boosted_trees": lambda: oof_scores(spark, folder, trees),
        "random_forest": lambda: model.fit_folds(ts.data, ts.folds, lambda: model.random_forest(), FOLDS),
        "logistic_regression": lambda: model.fit_folds(logistic_data, ts.folds,
                                                       lambda: model.logistic_pipeline(ts.plan), FOLDS,
                                                       prepare=lambda data, fold: model.add_category_rates(data, fold, ts.plan)),
    }
    # The families' fits are independent Spark jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        scored = {family: pool.submit(fit) for family, fit in families.items()}
        results = [metrics.average_precision(scored[family].result(), ["fold"])
                   .select(F.lit(family).alias("family"), "average_precision") for family in families]
    allf = results[0].unionByName(results[1]).unionByName(results[2])
    summary = allf.groupBy("family").agg(F.avg("average_precision").alias("fold_ap_mean"),
                                         F.stddev_pop("average_precision").alias("fold_ap_std"))
    order = Window.orderBy(F.col("fold_ap_mean").desc_nulls_last(), F.col("family"))
    return summary.select("family", "fold_ap_mean", "fold_ap_std", F.row_number().over(order).cast("int").alias("rank"))


def churn_model_run(spark: SparkSession, folder: str, out_path: str | None = None,
                    fn_cost: int = FN_COST, fp_cost: int = FP_COST) -> DataFrame:
    """End-to-end run: clean, prepare, cross-validate, pick the cheapest threshold, refit, score, export.

    The threshold is the least-cost point of the 1,001-point grid over the
    out-of-fold scores (lowest on ties). Predictions are validated against
    the cleaned scoring customers (row count, no nulls) before the CSV is
    written to ``out_path`` (default: a new folder under the shared folder);
    no prediction is written when validation fails. Rows of customers left out
    for conflicting rows or a bad label go to ``<out_path>-quarantine``, one
    folder for each table.
    """
    path = out_path or os.path.join(run_dir(spark, "churn_model_run"), "predictions")
    for table, cleaned in (("training", cleaned_training(spark, folder)), ("scoring", cleaned_scoring(spark, folder))):
        cleaned.quarantined_rows().write.mode("overwrite").parquet(f"{path}-quarantine/{table}")
    training_set(spark, folder)
    # The final fit does not depend on the out-of-fold scores, so it runs alongside the fold fits.
    with ThreadPoolExecutor(max_workers=1) as pool:
        refit = pool.submit(final_model, spark, folder)
        oof = oof_scores(spark, folder)
        refit.result()
    best = thresholds.best_threshold(thresholds.threshold_sweep(oof, [], fn_cost=fn_cost, fp_cost=fp_cost), [])
    threshold = best.select("threshold").first()["threshold"]
    scored = score_customers(spark, folder)
    predictions = scored.select(
        "customer_id", (F.col("churn_probability") >= F.lit(threshold)).cast("int").alias("churn_prediction"),
        "churn_probability").checkpoint()
    expected = cleaned_scoring(spark, folder).clean.count()
    export_predictions(predictions, path, expected_rows=expected)
    return read_predictions_csv(spark, path)


def churn_model_run_from_csv(spark: SparkSession, csv_folder: str, out_path: str | None = None) -> DataFrame:
    """The end-to-end run from ``churn_training.csv`` and ``churn_scoring.csv``, both with a header.

    They are stored as Parquet under the shared folder first, as the run reads them several times.
    """
    folder = run_dir(spark, "csv_tables")
    import_csv_tables(spark, csv_folder, folder, ["churn_training", "churn_scoring"])
    return churn_model_run(spark, folder, out_path)
