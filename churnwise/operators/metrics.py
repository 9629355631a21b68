"""Exact evaluation metrics of scored, labelled rows.

Every function takes a frame with a 0/1 ``label`` and a ``score`` column plus
grouping columns (a model version, a fold), so it works for any model. Curve
metrics first collapse rows to one per distinct score (a map-side combined
aggregation), then walk the distinct scores from the top with the bucketed
running sums of :mod:`churnwise.operators.running`, so no window ever spans a
whole group in one task. Ties form one point, as the curves require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.grid import cost_expr, f1_expr
from churnwise.operators.running import running_totals


def _ratio(numerator, denominator):
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(
        numerator.cast("double") / denominator.cast("double"))


def apply_threshold(df: DataFrame, t: float = 0.5, score: str = "score", out: str = "prediction") -> DataFrame:
    """Predict 1 when ``score >= t`` (inclusive), else 0."""
    return df.withColumn(out, (F.col(score) >= F.lit(float(t))).cast("int"))


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = ("model_version",), t: float = 0.5,
                     label: str = "label", score: str = "score") -> DataFrame:
    """tn, fp, fn, tp per group at threshold ``t``; all four always present."""
    positive = F.col(score) >= F.lit(float(t))
    is_one = F.col(label) == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(~is_one & ~positive).alias("tn"),
        F.count_if(~is_one & positive).alias("fp"),
        F.count_if(is_one & ~positive).alias("fn"),
        F.count_if(is_one & positive).alias("tp"))


def f1_at_threshold(df: DataFrame, group_cols: Sequence[str] = ("model_version",), t: float = 0.5) -> DataFrame:
    cm = confusion_matrix(df, group_cols, t)
    return cm.select(*group_cols, "tp", "fp", "fn", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def business_cost(df: DataFrame, group_cols: Sequence[str] = ("model_version",), t: float = 0.5,
                  fn_cost: int = 40000, fp_cost: int = 500) -> DataFrame:
    cm = confusion_matrix(df, group_cols, t)
    return cm.select(*group_cols, "fn", "fp", cost_expr(F.col("fn"), F.col("fp"), fn_cost, fp_cost).alias("cost"))


def base_rate(df: DataFrame, label: str = "churn") -> DataFrame:
    """Customers, churners and their share (NULL for an empty table)."""
    agg = df.agg(F.count("*").alias("customers"), F.count_if(F.col(label) == 1).alias("churners"))
    return agg.select("customers", "churners", _ratio(F.col("churners"), F.col("customers")).alias("churn_rate"))


def score_points(df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score",
                 lead: bool = False) -> DataFrame:
    """One row per (group, distinct score) with pos, neg, running tp, fp, rank and group totals.

    ``tp`` and ``fp`` count the positives and negatives scoring at or above the
    row's score; ``n_desc`` is the row's 1-based position from the top;
    ``P``, ``N`` and ``D`` are the group's positives, negatives and distinct scores.
    """
    counts = df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
        F.lit(1).alias("one"))
    walked = running_totals(counts, list(group_cols), score, ["pos", "neg", "one"], descending=True,
                            lead_cols=["pos", "neg"] if lead else ())
    return (walked.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .withColumnRenamed("cum_one", "n_desc").withColumnRenamed("tot_pos", "P")
            .withColumnRenamed("tot_neg", "N").withColumnRenamed("tot_one", "D"))


def average_precision(df: DataFrame, group_cols: Sequence[str] = ("model_version",),
                      label: str = "label", score: str = "score") -> DataFrame:
    """Step-wise area under the precision-recall curve: sum(pos * tp / (tp + fp)) / P."""
    pts = score_points(df, group_cols, label, score)
    agg = pts.groupBy(*group_cols).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.first("P").alias("positives"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("__area"))
    return agg.select(*group_cols, "rows", "positives",
                      _ratio(F.col("__area"), F.col("positives")).alias("average_precision"))


def roc_auc(df: DataFrame, group_cols: Sequence[str] = ("model_version",),
            label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve, ties counting half: sum(neg * (2 tp - pos)) / (2 P N)."""
    pts = score_points(df, group_cols, label, score)
    agg = pts.groupBy(*group_cols).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")).cast("double")).alias("__area"))
    denominator = 2.0 * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*group_cols, "positives", "negatives", _ratio(F.col("__area"), denominator).alias("roc_auc"))


def roc_curve(df: DataFrame, group_cols: Sequence[str] = ("model_version",),
              label: str = "label", score: str = "score") -> DataFrame:
    """ROC points per group: point 0 at the origin, then kept distinct scores from the top.

    An interior distinct score is dropped when its (pos, neg) equals that of
    the next lower distinct score; the highest and lowest are always kept.
    """
    group_cols = list(group_cols)
    pts = score_points(df, group_cols, label, score, lead=True)
    interior = (F.col("n_desc") > 1) & F.col("has_next")
    same_as_next = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = pts.filter(~(interior & same_as_next)).select(*group_cols, score, "tp", "fp", "P", "N",
                                                        F.lit(1).alias("kept"))
    numbered = running_totals(kept, group_cols, score, ["kept"], descending=True)
    points = numbered.select(
        *group_cols, F.col("cum_kept").cast("int").alias("point"), F.col(score).alias("threshold"),
        _ratio(F.col("fp"), F.col("N")).alias("fpr"), _ratio(F.col("tp"), F.col("P")).alias("tpr"))
    origin = pts.groupBy(*group_cols).agg(F.first("N").alias("N"), F.first("P").alias("P")).select(
        *group_cols, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") == 0, None).otherwise(F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") == 0, None).otherwise(F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)


def pr_curve(df: DataFrame, group_cols: Sequence[str] = ("model_version",),
             label: str = "label", score: str = "score") -> DataFrame:
    """Precision-recall points, numbered by ascending score, plus the end point (recall 0, precision 1)."""
    group_cols = list(group_cols)
    pts = score_points(df, group_cols, label, score)
    points = pts.select(
        *group_cols, (F.col("D") - F.col("n_desc") + 1).cast("int").alias("point"),
        F.col(score).alias("threshold"), _ratio(F.col("tp"), F.col("P")).alias("recall"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    end = pts.groupBy(*group_cols).agg(F.first("D").alias("D")).select(
        *group_cols, (F.col("D") + 1).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    return points.unionByName(end)


def fold_metrics(df: DataFrame, version_col: str = "model_version") -> DataFrame:
    """Average precision within each (version, fold) with a fold."""
    with_fold = df.filter(F.col("fold").isNotNull())
    return average_precision(with_fold, [version_col, "fold"])


def cv_summary(folds: DataFrame, version_col: str = "model_version") -> DataFrame:
    """Folds with an average precision, their unweighted mean and population standard deviation."""
    ap = F.col("average_precision")
    return folds.groupBy(version_col).agg(
        F.count(ap).alias("folds"), F.avg(ap).alias("ap_mean"), F.stddev_pop(ap).alias("ap_std"))


def lift_by_decile(df: DataFrame, group_cols: Sequence[str] = ("model_version",), key: str = "customer_id",
                   label: str = "label", score: str = "score", parts: int = 10) -> DataFrame:
    """Gains and lift per score decile: decile 1 holds the highest-scored tenth of each group.

    Rows are ranked by (score, key) from the top with the bucketed running
    count, so every row has an exact position p of n and falls in decile
    ((p - 1) * parts) div n + 1; deciles differ in size by at most one. Per
    decile: customers, churners, lowest and mean score, churn rate, the
    share of all churners caught down to this decile, and lift (the
    decile's churn rate over the group's).
    """
    group_cols = list(group_cols)
    ranked = running_totals(df.select(*group_cols, key, label, score, F.lit(1).alias("__one")), group_cols,
                            [score, key], ["__one"], descending=True)
    decile = (F.expr(f"((cum___one - 1) * {int(parts)}) div tot___one") + 1).cast("int")
    per = ranked.groupBy(*group_cols, decile.alias("decile")).agg(
        F.count("*").alias("customers"), F.count_if(F.col(label) == 1).alias("churners"),
        F.min(score).alias("min_score"), F.avg(score).alias("mean_score"))
    whole = Window.partitionBy(*group_cols)
    down = whole.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_churners = F.sum("churners").over(whole)
    rate = _ratio(F.col("churners"), F.col("customers"))
    base = _ratio(total_churners, F.sum("customers").over(whole))
    return per.select(
        *group_cols, "decile", "customers", "churners", "min_score", "mean_score", rate.alias("churn_rate"),
        _ratio(F.sum("churners").over(down), total_churners).alias("cum_churner_share"),
        F.when(base == 0, F.lit(None).cast("double")).otherwise(rate / base).alias("lift"))
