"""Evaluation jobs over the backtest scores in the score log.

Each job reads the score log and the labelled customers from a folder of
tables, builds the backtest frame (latest out-of-fold score of each customer
per model version, joined to its label) and evaluates it per model version.
Next to each job is a DuckDB statement that states the same result naively
(a plain window, a cross join with the grid); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import error_groups, metrics, thresholds
from churnwise.operators.scores import backtest_scores as _backtest_scores
from churnwise.session import shared_dir
from churnwise.sources.customers import CLEAN_TRAINING_CTE, cleaned_training
from churnwise.sources.schemas import CHURN_TRAINING, LABEL_COLUMN
from churnwise.sources.tables import read_table

VERSION = ["model_version"]


def load_backtest(spark: SparkSession, folder: str, version: Column | None = None) -> DataFrame:
    """Latest usable out-of-fold score per (model_version, customer_id) with the customer's label.

    With ``version``, only that model version's events are read.
    """
    events = read_table(spark, folder, "score_events")
    if version is not None:
        events = events.filter(F.col("model_version") == version)
    return _backtest_scores(events, cleaned_training(spark, folder).clean)


def shared_backtest(spark: SparkSession, folder: str, version: Column | None = None) -> DataFrame:
    """The backtest frame written once to the shared checkpoint folder, for jobs that read it many times.

    Without it, every curve, sweep and area of a report would repeat the scan
    and cleaning of the wide customer table; the checkpoint holds five
    narrow columns and also cuts the lineage.
    """
    shared_dir(spark)
    return load_backtest(spark, folder, version).checkpoint()


BACKTEST_CTE = CLEAN_TRAINING_CTE + """,
backtest_latest AS (
  SELECT *, row_number() OVER (PARTITION BY model_version, customer_id
                               ORDER BY scored_at DESC, event_id DESC) AS rn
  FROM score_events WHERE source = 'backtest' AND churn_probability IS NOT NULL),
backtest_scores AS (
  SELECT b.model_version, b.customer_id, b.fold, c.churn AS label, b.churn_probability AS score
  FROM backtest_latest b JOIN clean_training c ON b.customer_id = c.customer_id WHERE b.rn = 1)"""

BACKTEST_SCORES_SQL = f"WITH {BACKTEST_CTE}\nSELECT * FROM backtest_scores"


def backtest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold backtest scores joined to churn labels: the input of every evaluation metric."""
    return load_backtest(spark, folder)


THRESHOLD_PREDICTIONS_SQL = f"""WITH {BACKTEST_CTE}
SELECT model_version, customer_id, label, score, CAST(score >= 0.5 AS INTEGER) AS prediction
FROM backtest_scores"""


def threshold_predictions(spark: SparkSession, folder: str, t: float = 0.5) -> DataFrame:
    """0/1 churn predictions of backtest scores at threshold ``t``, inclusive."""
    bt = load_backtest(spark, folder)
    return metrics.apply_threshold(bt, t).select("model_version", "customer_id", "label", "score", "prediction")


_CONFUSION_SELECT = """
  count(*) FILTER (WHERE label = 0 AND NOT score >= 0.5) AS tn,
  count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE label = 1 AND NOT score >= 0.5) AS fn,
  count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp"""

CONFUSION_MATRIX_SQL = f"""WITH {BACKTEST_CTE}
SELECT model_version, {_CONFUSION_SELECT} FROM backtest_scores GROUP BY model_version"""


def confusion_matrix(spark: SparkSession, folder: str, t: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp of backtest scores at threshold ``t`` per model version."""
    return metrics.confusion_matrix(load_backtest(spark, folder), VERSION, t)


F1_AT_THRESHOLD_SQL = f"""WITH {BACKTEST_CTE},
cm AS (SELECT model_version, {_CONFUSION_SELECT} FROM backtest_scores GROUP BY model_version)
SELECT model_version, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM cm"""


def f1_at_threshold(spark: SparkSession, folder: str, t: float = 0.5) -> DataFrame:
    """F1 of the churn class for backtest scores at threshold ``t`` per model version."""
    return metrics.f1_at_threshold(load_backtest(spark, folder), VERSION, t)


BUSINESS_COST_SQL = f"""WITH {BACKTEST_CTE},
cm AS (SELECT model_version, {_CONFUSION_SELECT} FROM backtest_scores GROUP BY model_version)
SELECT model_version, fn, fp, CAST(40000 * fn + 500 * fp AS BIGINT) AS cost FROM cm"""


def business_cost(spark: SparkSession, folder: str, t: float = 0.5) -> DataFrame:
    """Retention cost at threshold ``t``: 40,000 per missed churner plus 500 per needless offer."""
    return metrics.business_cost(load_backtest(spark, folder), VERSION, t)


_POINTS_CTE = """,
pts AS (SELECT model_version, score,
               count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM backtest_scores GROUP BY model_version, score),
cum AS (SELECT *,
          CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
          row_number() OVER w AS n_desc,
          CAST(sum(pos) OVER (PARTITION BY model_version) AS BIGINT) AS P,
          CAST(sum(neg) OVER (PARTITION BY model_version) AS BIGINT) AS N,
          count(*) OVER (PARTITION BY model_version) AS D,
          lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg
        FROM pts
        WINDOW w AS (PARTITION BY model_version ORDER BY score DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

ROC_CURVE_SQL = f"""WITH {BACKTEST_CTE}{_POINTS_CTE},
kept AS (SELECT * FROM cum WHERE NOT (n_desc > 1 AND next_pos IS NOT NULL AND pos = next_pos AND neg = next_neg))
SELECT model_version, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN N = 0 THEN NULL ELSE 0.0 END AS fpr, CASE WHEN P = 0 THEN NULL ELSE 0.0 END AS tpr
FROM (SELECT DISTINCT model_version, P, N FROM cum)
UNION ALL
SELECT model_version, CAST(row_number() OVER (PARTITION BY model_version ORDER BY score DESC) AS INTEGER),
       score, CASE WHEN N = 0 THEN NULL ELSE fp / N END, CASE WHEN P = 0 THEN NULL ELSE tp / P END
FROM kept"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of backtest scores per model version, one per kept distinct score."""
    return metrics.roc_curve(load_backtest(spark, folder), VERSION)


ROC_AUC_SQL = f"""WITH {BACKTEST_CTE}{_POINTS_CTE}
SELECT model_version, max(P) AS positives, max(N) AS negatives,
       CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
            ELSE sum(CAST(neg AS DOUBLE) * (2 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
FROM cum GROUP BY model_version"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of backtest scores per model version, ties counting half."""
    return metrics.roc_auc(load_backtest(spark, folder), VERSION)


PR_CURVE_SQL = f"""WITH {BACKTEST_CTE}{_POINTS_CTE}
SELECT model_version, CAST(D - n_desc + 1 AS INTEGER) AS point, score AS threshold,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall, CAST(tp AS DOUBLE) / (tp + fp) AS precision
FROM cum
UNION ALL
SELECT model_version, CAST(max(D) + 1 AS INTEGER), CAST(NULL AS DOUBLE), 0.0, 1.0 FROM cum GROUP BY model_version"""


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points of backtest scores per model version, plus the end point."""
    return metrics.pr_curve(load_backtest(spark, folder), VERSION)


AVERAGE_PRECISION_SQL = f"""WITH {BACKTEST_CTE}{_POINTS_CTE}
SELECT model_version, CAST(sum(pos + neg) AS BIGINT) AS rows, max(P) AS positives,
       CASE WHEN max(P) = 0 THEN NULL ELSE sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / max(P) END
         AS average_precision
FROM cum GROUP BY model_version"""


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise PR area (the reported PR-AUC) of pooled backtest scores per model version."""
    return metrics.average_precision(load_backtest(spark, folder), VERSION)


_FOLD_CTE = """,
fpts AS (SELECT model_version, fold, score,
                count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
         FROM backtest_scores WHERE fold IS NOT NULL GROUP BY model_version, fold, score),
fcum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
                sum(pos) OVER (PARTITION BY model_version, fold) AS P
         FROM fpts
         WINDOW w AS (PARTITION BY model_version, fold ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
fold_metrics AS (
  SELECT model_version, fold, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(max(P) AS BIGINT) AS positives,
         CASE WHEN max(P) = 0 THEN NULL ELSE sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / max(P) END
           AS average_precision
  FROM fcum GROUP BY model_version, fold)"""

FOLD_METRICS_SQL = f"WITH {BACKTEST_CTE}{_FOLD_CTE}\nSELECT * FROM fold_metrics"


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision of backtest scores within each cross-validation fold per model version."""
    return metrics.fold_metrics(load_backtest(spark, folder))


_CV_CTE = _FOLD_CTE + """,
cv_summary AS (
  SELECT model_version, count(average_precision) AS folds, avg(average_precision) AS ap_mean,
         stddev_pop(average_precision) AS ap_std
  FROM fold_metrics GROUP BY model_version)"""

CV_SUMMARY_SQL = f"WITH {BACKTEST_CTE}{_CV_CTE}\nSELECT * FROM cv_summary"


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population spread of fold average precision per model version."""
    return metrics.cv_summary(metrics.fold_metrics(load_backtest(spark, folder)))


_SWEEP_CTE = """,
grid AS (SELECT CAST(range AS INTEGER) AS k, CAST(range AS DOUBLE) * CAST(0.001 AS DOUBLE) AS threshold
         FROM range(0, 1001)),
counted AS (
  SELECT b.model_version, g.k, g.threshold,
         count(*) FILTER (WHERE label = 0 AND NOT score >= threshold) AS tn,
         count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT score >= threshold) AS fn,
         count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp
  FROM backtest_scores b CROSS JOIN grid g GROUP BY b.model_version, g.k, g.threshold),
sweep AS (
  SELECT model_version, k, threshold, tn, fp, fn, tp, CAST(40000 * fn + 500 * fp AS BIGINT) AS cost,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
  FROM counted),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY cost, k) AS rn FROM sweep) WHERE rn = 1)"""

THRESHOLD_SWEEP_SQL = f"WITH {BACKTEST_CTE}{_SWEEP_CTE}\nSELECT * FROM sweep"


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, cost and F1 of backtest scores at 1,001 thresholds per model version."""
    return thresholds.threshold_sweep(load_backtest(spark, folder), VERSION)


BEST_THRESHOLD_SQL = f"WITH {BACKTEST_CTE}{_SWEEP_CTE}\nSELECT * FROM best"


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest grid threshold per model version with its counts, cost and F1."""
    return thresholds.best_threshold(thresholds.threshold_sweep(load_backtest(spark, folder), VERSION), VERSION)


COST_CURVE_SQL = f"""WITH {BACKTEST_CTE}{_SWEEP_CTE}
SELECT model_version, CAST(k / 10 AS INTEGER) AS j, threshold, cost / 1000000.0 AS cost_millions, f1
FROM sweep WHERE k % 10 = 0"""


def cost_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cost in millions and F1 of backtest scores at 101 thresholds per model version."""
    return thresholds.cost_curve(load_backtest(spark, folder), VERSION)


_COMPARE_CTE = """,
compared AS (
  SELECT d.model_version, d.tp AS default_tp, d.fp AS default_fp, d.fn AS default_fn, d.tn AS default_tn,
         d.cost AS default_cost, d.f1 AS default_f1, b.threshold AS tuned_threshold, b.cost AS tuned_cost,
         b.f1 AS tuned_f1, d.cost - b.cost AS savings,
         CASE WHEN d.cost = 0 THEN NULL ELSE 100.0 * (d.cost - b.cost) / d.cost END AS savings_pct
  FROM sweep d JOIN best b ON d.model_version = b.model_version WHERE d.k = 500)"""

COMPARE_THRESHOLDS_SQL = f"WITH {BACKTEST_CTE}{_SWEEP_CTE}{_COMPARE_CTE}\nSELECT * FROM compared"


def compare_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The default 0.5 threshold against the tuned one per model version, with savings."""
    sweep = thresholds.threshold_sweep(load_backtest(spark, folder), VERSION)
    return thresholds.compare_thresholds(sweep, VERSION)


def threshold_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How far chance moves each model version's cheapest threshold and its savings: bounds of 95% of 1,000 resamples."""
    shared_dir(spark)
    sweep = thresholds.threshold_sweep(load_backtest(spark, folder), VERSION).checkpoint()
    tuned = thresholds.compare_thresholds(sweep, VERSION).select("model_version", F.col("tuned_threshold").alias("threshold"), "savings")
    return thresholds.threshold_confidence(sweep).join(tuned, "model_version").select(
        "model_version", "customers", "threshold", "threshold_low", "threshold_high", "savings", "savings_low", "savings_high")


TEXT_FEATURES = [f.name for f in CHURN_TRAINING.fields if f.dataType.typeName() == "string"]

_PLAIN_CATEGORIES = " UNION ALL ".join(
    f"SELECT customer_id, '{c}' AS feature, coalesce(nullif(trim(lower({c})), ''), 'unknown') AS value FROM clean_training" for c in TEXT_FEATURES)

COSTLY_ERROR_GROUPS_SQL = f"""WITH {BACKTEST_CTE}{_SWEEP_CTE},
plain AS MATERIALIZED ({_PLAIN_CATEGORIES}),
judged AS MATERIALIZED (
  SELECT b.model_version, customer_id, label = 1 AS churner, label = 1 AND score < threshold AS missed,
         label <> 1 AND score >= threshold AS needless
  FROM backtest_scores b JOIN best ON b.model_version = best.model_version),
placed AS (
  SELECT j.*, feature AS feature_1, value AS value_1, 'all' AS feature_2, 'all' AS value_2
  FROM judged j JOIN plain p ON j.customer_id = p.customer_id
  UNION ALL
  SELECT j.*, p.feature, p.value, q.feature, q.value
  FROM judged j JOIN plain p ON j.customer_id = p.customer_id
  JOIN plain q ON p.customer_id = q.customer_id AND p.feature < q.feature),
totals AS (
  SELECT model_version, (40000 * count(*) FILTER (WHERE missed) + 500 * count(*) FILTER (WHERE needless)) / count(*) AS each
  FROM judged GROUP BY model_version)
SELECT p.model_version, feature_1, value_1, feature_2, value_2, count(*) AS customers,
       count(*) FILTER (WHERE churner) AS churners, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE needless) AS needless,
       40000 * count(*) FILTER (WHERE missed) + 500 * count(*) FILTER (WHERE needless) AS cost,
       count(*) * any_value(each) AS average_cost
FROM placed p JOIN totals t ON p.model_version = t.model_version GROUP BY ALL"""


def costly_error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """What each model version's mistakes at its best threshold cost, for customers who share one or two categories."""
    shared_dir(spark)
    customers = cleaned_training(spark, folder).clean.select("customer_id", LABEL_COLUMN, *TEXT_FEATURES).checkpoint()
    scores = _backtest_scores(read_table(spark, folder, "score_events"), customers).checkpoint()
    best = thresholds.best_threshold(thresholds.threshold_sweep(scores, VERSION), VERSION)
    return error_groups.costly_error_groups(scores, best, customers, TEXT_FEATURES)


COMPARE_MODEL_VERSIONS_SQL = f"""WITH {BACKTEST_CTE}{_POINTS_CTE}{_CV_CTE}{_SWEEP_CTE},
pooled AS (
  SELECT model_version,
         CASE WHEN max(P) = 0 THEN NULL ELSE sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / max(P) END AS pooled_ap,
         CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
              ELSE sum(CAST(neg AS DOUBLE) * (2 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
  FROM cum GROUP BY model_version)
SELECT p.model_version, c.ap_mean, c.ap_std, p.pooled_ap, p.roc_auc, b.cost AS best_cost,
       CAST(row_number() OVER (ORDER BY c.ap_mean DESC NULLS LAST, p.model_version) AS INTEGER) AS rank
FROM pooled p LEFT JOIN cv_summary c ON p.model_version = c.model_version
JOIN best b ON p.model_version = b.model_version"""


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank model versions by cross-validated average precision, with pooled AP, ROC area and best cost.

    The four inputs read one checkpointed backtest frame; the ranking is a
    window over one row per model version.
    """
    bt = shared_backtest(spark, folder)
    cv = metrics.cv_summary(metrics.fold_metrics(bt))
    pooled = metrics.average_precision(bt, VERSION).select("model_version", F.col("average_precision").alias("pooled_ap"))
    auc = metrics.roc_auc(bt, VERSION).select("model_version", "roc_auc")
    best = thresholds.best_threshold(thresholds.threshold_sweep(bt, VERSION), VERSION) \
        .select("model_version", F.col("cost").alias("best_cost"))
    joined = pooled.join(auc, "model_version").join(best, "model_version").join(cv, "model_version", "left")
    order = Window.orderBy(F.col("ap_mean").desc_nulls_last(), F.col("model_version"))
    return joined.select("model_version", "ap_mean", "ap_std", "pooled_ap", "roc_auc", "best_cost",
                         F.row_number().over(order).cast("int").alias("rank"))


LIFT_BY_DECILE_SQL = f"""WITH {BACKTEST_CTE},
ranked AS (
  SELECT model_version, label, score,
         row_number() OVER (PARTITION BY model_version ORDER BY score DESC, customer_id DESC) AS pos,
         count(*) OVER (PARTITION BY model_version) AS n FROM backtest_scores),
per AS (
  SELECT model_version, CAST(((pos - 1) * 10) // n + 1 AS INTEGER) AS decile, count(*) AS customers,
         count(*) FILTER (WHERE label = 1) AS churners, min(score) AS min_score, avg(score) AS mean_score
  FROM ranked GROUP BY ALL),
tot AS (SELECT model_version, sum(churners) AS p, sum(customers) AS n FROM per GROUP BY model_version)
SELECT per.model_version, decile, customers, churners, min_score, mean_score,
       churners * 1.0 / customers AS churn_rate,
       CASE WHEN tot.p = 0 THEN NULL ELSE sum(churners) OVER (PARTITION BY per.model_version ORDER BY decile
                                                             ROWS UNBOUNDED PRECEDING) * 1.0 / tot.p END
         AS cum_churner_share,
       CASE WHEN tot.p = 0 THEN NULL ELSE (churners * 1.0 / customers) / (tot.p * 1.0 / tot.n) END AS lift
FROM per JOIN tot ON per.model_version = tot.model_version"""


def lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative gains and lift of backtest scores by score decile, per model version.

    Tells a retention team how many of the highest-scored customers it must
    contact to reach a given share of the churners, and how much better than
    random each tenth of the ranking is.
    """
    return metrics.lift_by_decile(load_backtest(spark, folder), VERSION)
