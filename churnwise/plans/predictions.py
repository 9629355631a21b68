"""Jobs over the last batch predictions: export, validation, tiers, dashboard figures and reports.

The predictions are the last batch run in the score log: the batch rows on
the latest batch date, one row per customer (latest scored_at, then highest
event_id), failed rows skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.formatting import fixed, percent, rupees
from churnwise.functions.tiers import alert_band, risk_tier, status
from churnwise.operators import metrics, reports, scores, thresholds
from churnwise.plans.evaluation import shared_backtest
from churnwise.plans.preparation import class_distribution
from churnwise.session import run_dir
from churnwise.sources.customers import CLEAN_SCORING_CTE, cleaned_scoring
from churnwise.sources.sinks import read_predictions_csv, write_csv, write_json_records
from churnwise.sources.tables import read_table, stored_table


def load_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return scores.batch_predictions(read_table(spark, folder, "score_events"))


PREDICTIONS_CTE = """
batch AS (SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS batch_date FROM score_events WHERE source = 'batch'),
last_run AS (SELECT * FROM batch WHERE batch_date = (SELECT max(batch_date) FROM batch)),
predictions AS (
  SELECT customer_id, churn_prediction, churn_probability FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC) AS rn
    FROM last_run WHERE churn_probability IS NOT NULL) WHERE rn = 1)"""

PREDICTION_EXPORT_SQL = f"WITH {PREDICTIONS_CTE}\nSELECT * FROM predictions"


class ValidationError(ValueError):
    """Predictions failed validation; nothing was written."""


def check_predictions(predictions: DataFrame) -> dict:
    """One aggregate over the predictions: rows, distinct ids, null cells and out-of-range probabilities."""
    p = F.col("churn_probability")
    row = predictions.agg(
        F.count("*").alias("rows"), F.count_distinct("customer_id").alias("ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_ids"),
        (F.count_if(F.col("customer_id").isNull()) + F.count_if(F.col("churn_prediction").isNull())
         + F.count_if(p.isNull())).alias("null_cells"),
        F.count_if(F.isnan(p) | (p < 0) | (p > 1)).alias("out_of_range"),
        F.count_if(~F.col("churn_prediction").isin(0, 1)).alias("bad_predictions")).first().asDict()
    row["passed"] = (row["null_cells"] == 0 and row["ids"] + row["null_ids"] == row["rows"]
                     and row["out_of_range"] == 0 and row["bad_predictions"] == 0)
    return row


def export_predictions(predictions: DataFrame, path: str, expected_rows: int | None = None) -> dict:
    """Validate, then write the predictions as headed CSV replacing ``path``; write nothing on failure."""
    report = check_predictions(predictions)
    if expected_rows is not None and report["rows"] != expected_rows:
        report["passed"] = False
    if not report["passed"]:
        raise ValidationError(f"predictions failed validation: {report}")
    write_csv(predictions.select("customer_id", "churn_prediction", "churn_probability"), path)
    return report


def prediction_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The last batch run's predictions, validated and written as headed CSV (overwriting).

    ``out_path`` defaults to a new folder under the shared folder. Returns the
    exported rows as read back from the CSV, so the result is what was written.
    """
    preds = load_predictions(spark, folder)
    path = out_path or os.path.join(run_dir(spark, "prediction_export"), "predictions")
    export_predictions(preds, path)
    return read_predictions_csv(spark, path)


VALIDATE_PREDICTIONS_SQL = f"""WITH {CLEAN_SCORING_CTE},
batch AS (SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS batch_date FROM score_events WHERE source = 'batch'),
last_run AS (SELECT * FROM batch WHERE batch_date = (SELECT max(batch_date) FROM batch)),
run_rows AS (
  SELECT customer_id, churn_prediction, churn_probability FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC) AS rn
    FROM last_run) WHERE rn = 1),
v AS (
  SELECT (SELECT count(*) FROM run_rows) AS pred_rows, (SELECT count(*) FROM clean_scoring) AS expected_rows,
         (SELECT count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE churn_prediction IS NULL)
                 + count(*) FILTER (WHERE churn_probability IS NULL) FROM run_rows) AS null_cells,
         (SELECT count(*) FROM run_rows WHERE customer_id NOT IN (SELECT customer_id FROM clean_scoring))
           AS unknown_customers,
         (SELECT count(*) FROM clean_scoring WHERE customer_id NOT IN (SELECT customer_id FROM run_rows))
           AS missing_customers)
SELECT *, null_cells = 0 AND unknown_customers = 0 AND missing_customers = 0 AND pred_rows = expected_rows
          AS passed FROM v"""


def validate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """One report row comparing the last batch run (failed rows kept) with the cleaned scoring customers."""
    run = scores.last_batch_run(read_table(spark, folder, "score_events"), keep_failed=True)
    customers = cleaned_scoring(spark, folder).clean.select("customer_id")
    run_ids = run.select("customer_id")
    null_cells = (F.count_if(F.col("customer_id").isNull()) + F.count_if(F.col("churn_prediction").isNull())
                  + F.count_if(F.col("churn_probability").isNull()))
    pred_rows = run.select(F.count("*")).scalar()
    expected = customers.select(F.count("*")).scalar()
    nulls = run.select(null_cells).scalar()
    unknown = run_ids.join(customers, "customer_id", "left_anti").select(F.count("*")).scalar()
    missing = customers.join(run_ids, "customer_id", "left_anti").select(F.count("*")).scalar()
    one = spark.range(1).select(
        pred_rows.alias("pred_rows"), expected.alias("expected_rows"), nulls.alias("null_cells"),
        unknown.alias("unknown_customers"), missing.alias("missing_customers"))
    return one.withColumn("passed", (F.col("null_cells") == 0) & (F.col("unknown_customers") == 0)
                          & (F.col("missing_customers") == 0) & (F.col("pred_rows") == F.col("expected_rows")))


PREDICTION_DISTRIBUTION_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT churn_prediction AS class, CASE churn_prediction WHEN 0 THEN 'Active' WHEN 1 THEN 'Churned' END AS class_name,
       count(*) AS customers, 100.0 * count(*) / (SELECT count(*) FROM predictions) AS pct
FROM predictions WHERE churn_prediction IS NOT NULL GROUP BY churn_prediction"""


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of predicted churners and actives in the last batch predictions."""
    return class_distribution(load_predictions(spark, folder), "churn_prediction")


PROBABILITY_HISTOGRAM_SQL = f"""WITH {PREDICTIONS_CTE},
st AS (SELECT min(churn_probability) AS lo0, max(churn_probability) AS hi0, count(churn_probability) AS n
       FROM predictions),
st2 AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, n FROM st),
edges AS (SELECT range AS b, CASE WHEN range >= 50 THEN hi ELSE lo + range * ((hi - lo) / 50) END AS e
          FROM st2 CROSS JOIN range(0, 51) WHERE n > 0),
bins AS (SELECT e1.b AS bin, e1.e AS bin_start, e2.e AS bin_end FROM edges e1 JOIN edges e2 ON e2.b = e1.b + 1)
SELECT CAST(bin AS INTEGER) AS bin, bin_start, bin_end,
       (SELECT count(*) FROM predictions p WHERE p.churn_probability >= bin_start
          AND (p.churn_probability < bin_end OR (bin = 49 AND p.churn_probability = bin_end))) AS customers
FROM bins"""


def probability_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of predicted churn probability over its observed range."""
    return reports.probability_histogram(load_predictions(spark, folder), "churn_probability", bins)


RISK_TIERS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT customer_id, churn_probability,
       CASE WHEN churn_probability > 0.5 THEN 'High' WHEN churn_probability > 0.1 THEN 'Medium'
            WHEN churn_probability > 0.031 THEN 'Low' ELSE 'Minimal' END AS risk_tier,
       CASE WHEN churn_probability > 0.5 THEN 'red' WHEN churn_probability > 0.031 THEN 'amber'
            ELSE 'green' END AS alert_band,
       CASE WHEN churn_prediction = 1 THEN 'Churn' ELSE 'Active' END AS status
FROM predictions"""


def risk_tiers(spark: SparkSession, folder: str, low_cut: float = 0.031) -> DataFrame:
    """Risk tier, alert band and status of every batch prediction."""
    preds = load_predictions(spark, folder)
    p = F.col("churn_probability")
    return preds.select("customer_id", "churn_probability", risk_tier(p, low_cut).alias("risk_tier"),
                        alert_band(p, low_cut).alias("alert_band"),
                        status(F.col("churn_prediction")).alias("status"))


def dashboard_prediction_feed(spark: SparkSession, folder: str, n: int = 100, out_path: str | None = None) -> DataFrame:
    """The first 100 batch predictions by customer id, numbered and labelled; also written as JSON lines."""
    feed = reports.prediction_feed(load_predictions(spark, folder), n)
    path = out_path or os.path.join(run_dir(spark, "dashboard_prediction_feed"), "records")
    write_json_records(feed, path)
    return feed


DASHBOARD_SUMMARY_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT (SELECT count(*) FROM churn_training) AS train_rows, CAST(42 AS INTEGER) AS train_features,
       (SELECT count(*) FROM churn_scoring) AS test_rows, (SELECT count(*) FROM predictions) AS pred_rows,
       (SELECT avg(churn) FROM churn_training) AS churn_rate_train,
       (SELECT avg(churn_prediction) FROM predictions) AS churn_rate_pred,
       (SELECT count(*) FILTER (WHERE churn_prediction = 1) FROM predictions) AS pred_churners,
       (SELECT count(*) FILTER (WHERE churn_prediction = 0) FROM predictions) AS pred_active,
       (SELECT count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE churn_prediction IS NULL)
               + count(*) FILTER (WHERE churn_probability IS NULL) FROM predictions) AS null_count"""


def summary_frame(spark: SparkSession, train: DataFrame, test: DataFrame, preds: DataFrame) -> DataFrame:
    """One row of key figures: one aggregate pass over each of the three tables, no joins.

    Each table's figures come from a single scalar subquery returning a
    struct, so every table is read once.
    """
    pred = F.col("churn_prediction")
    nulls = sum((F.count_if(F.col(c).isNull()) for c in preds.columns), F.lit(0).cast("long"))
    t = train.select(F.struct(F.count("*").alias("rows"),
                              F.avg(F.col("churn").cast("double")).alias("rate")).alias("t")).scalar()
    s = test.select(F.count("*")).scalar()
    p = preds.select(F.struct(F.count("*").alias("rows"), F.avg(pred.cast("double")).alias("rate"),
                              F.count_if(pred == 1).alias("churners"), F.count_if(pred == 0).alias("active"),
                              nulls.alias("nulls")).alias("p")).scalar()
    return spark.range(1).select(t.alias("t"), s.alias("test_rows"), p.alias("p")).select(
        F.col("t.rows").alias("train_rows"),
        F.lit(len(train.columns) - 2).cast("int").alias("train_features"),
        "test_rows",
        F.col("p.rows").alias("pred_rows"),
        F.col("t.rate").alias("churn_rate_train"),
        F.col("p.rate").alias("churn_rate_pred"),
        F.col("p.churners").alias("pred_churners"),
        F.col("p.active").alias("pred_active"),
        F.col("p.nulls").alias("null_count"))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Key figures of the retention dashboard: table sizes, churn rates, predicted classes, nulls."""
    return summary_frame(spark, stored_table(spark, folder, "churn_training"),
                         stored_table(spark, folder, "churn_scoring"), load_predictions(spark, folder))


def live_version(spark: SparkSession, folder: str):
    """Scalar: the model version of the latest batch row."""
    return scores.live_model_version(read_table(spark, folder, "score_events"))


def formatted_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures as display text, for the live model version.

    Every input is one row keyed by the live version, so the pieces are
    joined on the version rather than crossed.
    """
    version = live_version(spark, folder)
    summary = dashboard_summary(spark, folder).withColumn("model_version", version)
    bt = shared_backtest(spark, folder, version)
    cv = metrics.cv_summary(metrics.fold_metrics(bt)).select("model_version", "ap_mean")
    compared = thresholds.compare_thresholds(thresholds.threshold_sweep(bt))
    drivers = reports.label_drivers(reports.top_drivers(read_table(spark, folder, "model_runs"), version),
                                    read_table(spark, folder, "feature_catalog"))
    top = drivers.filter(F.col("rank") == 1).select(
        version.alias("model_version"),
        F.concat(F.col("display_name"), F.lit(" ("), percent(F.col("importance"), 1), F.lit(")")).alias("top_driver"))
    joined = (summary.join(cv, "model_version", "left").join(compared, "model_version", "left")
              .join(top, "model_version", "left"))
    return joined.select(
        percent(F.col("churn_rate_train"), 1).alias("churn_rate_train"),
        percent(F.col("churn_rate_pred"), 1).alias("churn_rate_pred"),
        fixed(F.col("ap_mean"), 5).alias("pr_auc"),
        fixed(F.col("default_f1"), 5).alias("f1_default"),
        fixed(F.col("tuned_f1"), 5).alias("f1_optimized"),
        fixed(F.col("tuned_threshold"), 4).alias("threshold"),
        rupees(F.col("default_cost")).alias("cost_default"),
        rupees(F.col("tuned_cost")).alias("cost_optimized"),
        rupees(F.col("savings")).alias("cost_savings"),
        F.concat(fixed(F.col("savings_pct"), 1), F.lit("%")).alias("cost_savings_pct"),
        "top_driver")


TOP_DRIVERS_SQL = """
WITH v AS (SELECT model_version FROM model_runs WHERE feature_importance IS NOT NULL
           ORDER BY trained_at DESC, model_version DESC LIMIT 1),
e AS (SELECT unnest(feature_importance) AS e FROM model_runs WHERE model_version = (SELECT model_version FROM v)),
f AS (SELECT e.feature AS feature, max(e.importance) AS importance FROM e
      WHERE e.feature IS NOT NULL AND e.importance IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
      FROM f),
top_drivers AS (SELECT rank, feature, importance, rank <= 2 AS deck_highlight, importance >= 0.10 AS strong
                FROM r WHERE rank <= 10)"""


def top_drivers(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """The ten most important churn drivers of a registered model (default: latest with importances)."""
    return reports.top_drivers(read_table(spark, folder, "model_runs"), version)


LABEL_DRIVERS_SQL = TOP_DRIVERS_SQL + """
SELECT t.rank, t.feature, t.importance, coalesce(c.display_name, t.feature) AS display_name
FROM top_drivers t LEFT JOIN feature_catalog c ON c.feature = t.feature"""

TOP_DRIVERS_SQL = TOP_DRIVERS_SQL + "\nSELECT * FROM top_drivers"


def label_drivers(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """Top drivers with readable names from the feature catalog."""
    return reports.label_drivers(reports.top_drivers(read_table(spark, folder, "model_runs"), version),
                                 read_table(spark, folder, "feature_catalog"))


def dashboard_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Data behind the dashboard's five charts as one long table: chart, position, label, value.

    Charts: label_classes and predicted_classes (customers per class),
    probability_histogram (customers per bin, labelled by its start),
    top_drivers (importance per readable name, for the latest model with
    importances) and cost_comparison (default against tuned cost of the live
    model version, in rupees).
    """
    train = read_table(spark, folder, "churn_training")
    preds = load_predictions(spark, folder)

    def classes(df, col, chart):
        dist = class_distribution(df, col)
        return dist.select(F.lit(chart).alias("chart"), F.col("class").alias("position"),
                           F.col("class_name").alias("label"), F.col("customers").cast("double").alias("value"))

    hist = reports.probability_histogram(preds).select(
        F.lit("probability_histogram").alias("chart"), F.col("bin").alias("position"),
        F.format_string("%.4f", F.col("bin_start")).alias("label"), F.col("customers").cast("double").alias("value"))
    drivers = reports.label_drivers(reports.top_drivers(read_table(spark, folder, "model_runs")),
                                    read_table(spark, folder, "feature_catalog")).select(
        F.lit("top_drivers").alias("chart"), F.col("rank").alias("position"), F.col("display_name").alias("label"),
        F.col("importance").alias("value"))
    version = live_version(spark, folder)
    bt = shared_backtest(spark, folder, version)
    compared = thresholds.compare_thresholds(thresholds.threshold_sweep(bt))
    costs = compared.select(F.explode(F.array(
        F.struct(F.lit(0).alias("position"), F.lit("Default (0.5)").alias("label"),
                 F.col("default_cost").cast("double").alias("value")),
        F.struct(F.lit(1).alias("position"), F.concat(F.lit("Optimized ("), fixed(F.col("tuned_threshold"), 3),
                                                      F.lit(")")).alias("label"),
                 F.col("tuned_cost").cast("double").alias("value")))).alias("c")).select(
        F.lit("cost_comparison").alias("chart"), "c.position", "c.label", "c.value")
    return (classes(train, "churn", "label_classes").unionByName(classes(preds, "churn_prediction", "predicted_classes"))
            .unionByName(hist).unionByName(drivers).unionByName(costs)
            .select("chart", F.col("position").cast("int"), "label", "value"))


def evaluation_report(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """Evaluation pack of one model version as a long table: section, point, label, x, y.

    Sections: class_counts (customers per label), roc (fpr, tpr), pr (recall,
    precision), areas (roc_auc, pooled average_precision, fold mean and
    spread), cost_curve (threshold, cost in millions), f1_curve (threshold,
    F1) and top_drivers (importance per readable name). The version defaults
    to the live one.
    """
    chosen = F.lit(version) if version else live_version(spark, folder)
    bt = shared_backtest(spark, folder, chosen)
    labels = class_distribution(bt, "label").select(
        F.lit("class_counts").alias("section"), F.col("class").alias("point"), F.col("class_name").alias("label"),
        F.lit(None).cast("double").alias("x"), F.col("customers").cast("double").alias("y"))
    roc = metrics.roc_curve(bt).select(
        F.lit("roc").alias("section"), "point", F.col("threshold").cast("string").alias("label"),
        F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    pr = metrics.pr_curve(bt).select(
        F.lit("pr").alias("section"), "point", F.col("threshold").cast("string").alias("label"),
        F.col("recall").alias("x"), F.col("precision").alias("y"))
    auc = metrics.roc_auc(bt).select(F.col("roc_auc").alias("y")).withColumn("label", F.lit("roc_auc"))
    ap = metrics.average_precision(bt).select(F.col("average_precision").alias("y")) \
        .withColumn("label", F.lit("average_precision"))
    cv = metrics.cv_summary(metrics.fold_metrics(bt))
    cv_rows = cv.select(F.explode(F.array(
        F.struct(F.lit("fold_ap_mean").alias("label"), F.col("ap_mean").alias("y")),
        F.struct(F.lit("fold_ap_std").alias("label"), F.col("ap_std").alias("y")))).alias("r")).select("r.label", "r.y")
    areas = auc.unionByName(ap).unionByName(cv_rows).select(
        F.lit("areas").alias("section"), F.lit(0).alias("point"), "label", F.lit(None).cast("double").alias("x"), "y")
    curve = thresholds.cost_curve(bt)
    cost = curve.select(F.lit("cost_curve").alias("section"), F.col("j").alias("point"),
                        F.lit(None).cast("string").alias("label"), F.col("threshold").alias("x"),
                        F.col("cost_millions").alias("y"))
    f1 = curve.select(F.lit("f1_curve").alias("section"), F.col("j").alias("point"),
                      F.lit(None).cast("string").alias("label"), F.col("threshold").alias("x"), F.col("f1").alias("y"))
    drivers = reports.label_drivers(reports.top_drivers(read_table(spark, folder, "model_runs"), chosen),
                                    read_table(spark, folder, "feature_catalog")).select(
        F.lit("top_drivers").alias("section"), F.col("rank").alias("point"), F.col("display_name").alias("label"),
        F.lit(None).cast("double").alias("x"), F.col("importance").alias("y"))
    return (labels.unionByName(roc).unionByName(pr).unionByName(areas).unionByName(cost).unionByName(f1)
            .unionByName(drivers).select("section", F.col("point").cast("int"), "label", "x", "y"))
