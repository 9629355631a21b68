"""Correct churn probabilities by the churn rates that backtests showed at each score."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correct_probabilities(predictions: DataFrame, backtest: DataFrame, group_col: str = "model_version",
                          probability_col: str = "churn_probability") -> DataFrame:
    """Add ``corrected_probability``, the value of the group's correction curve at the row's probability.

    Of all curves that never fall, a group's is the one nearest to the labels of its ``backtest`` rows
    (``score``, ``label``) in squares. Between neighbouring scores it is a straight line, beyond the last ones
    level. Probabilities outside 0 to 1, and groups without a backtest, have no correction. Groups are model
    versions, of which one run has few; each has a fit of its own, over its distinct scores.
    """
    in_range = F.col(probability_col).between(0, 1)
    rates = (backtest.where("score between 0 and 1").groupBy(group_col, "score")
             .agg(F.avg(F.col("label").cast("double")).alias("label"), F.count("*").cast("double").alias("weight")))
    fitted = [r[0] for r in predictions.select(group_col).distinct().join(rates.select(group_col).distinct(), group_col).collect()]
    corrected = predictions.where(~F.coalesce(in_range & F.col(group_col).isin(fitted), F.lit(False))).withColumn(
        "corrected_probability", F.lit(None).cast("double"))
    for group in fitted:
        curve = IsotonicRegression(featuresCol="score", weightCol="weight", predictionCol="corrected_probability").fit(
            rates.where(F.col(group_col) == group))
        rows = predictions.where(in_range & (F.col(group_col) == group)).withColumn("score", F.col(probability_col))
        corrected = corrected.unionByName(curve.transform(rows).drop("score"))
    return corrected
