"""Refresh everything that the retention dashboard shows, in one run."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.plans import evaluation, predictions, preparation
from churnwise.session import run_dir
from churnwise.sources.tables import cached_table, release_tables


def _measures(rows: DataFrame, item: Column, names: list[str]) -> DataFrame:
    """One row for each measure of each item, in the layout that all reports share."""
    cells = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names])
    return rows.select(item.cast("string").alias("item"), F.inline(cells))


def _reports(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, Column, list[str]]]:
    """Each report with the column that names its items and the measures that it gives."""
    summary = predictions.dashboard_summary(spark, folder)
    classes = F.col("class_name"), ["customers", "pct"]
    return {
        "summary": (summary, F.lit("all"), summary.columns),
        "class_dist": (preparation.label_distribution(spark, folder), *classes),
        "pred_dist": (predictions.prediction_distribution(spark, folder), *classes),
        "prob_hist": (predictions.probability_histogram(spark, folder), F.col("bin"), ["bin_start", "bin_end", "customers"]),
        "feature_imp": (predictions.top_drivers(spark, folder), F.col("feature"), ["rank", "importance"]),
        "cost_compare": (evaluation.compare_thresholds(spark, folder), F.col("model_version"), ["default_cost", "tuned_cost", "savings"]),
        "predictions": (predictions.dashboard_prediction_feed(spark, folder), F.col("customer_id"),
                        ["row_number", "churn_prediction", "churn_probability"]),
    }


def dashboard_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Key figures, class shares, histogram, drivers, costs and prediction table as (report, item, measure, value).

    The customer tables, the model registry and the last batch run's predictions are read once and kept
    while the reports run, so all of them agree, even if a table changes meanwhile. They are released
    afterwards, and the next refresh reads the tables anew. Each
    refresh is stored as ``<out_dir>/refresh=<milliseconds>`` (default: a new folder under the shared
    folder) and takes the place of the one before in :func:`latest_refresh`.
    """
    out_dir = out_dir or run_dir(spark, "dashboard_refresh")
    path = f"{out_dir}/refresh={time.time_ns() // 1_000_000}"
    # Spark reads what is kept wherever a report's plan holds the same steps.
    for name in ("churn_training", "churn_scoring", "model_runs"):
        cached_table(spark, folder, name)
    shared = predictions.load_predictions(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = _reports(spark, folder)

        def store(report: str) -> None:
            _measures(*reports[report]).write.parquet(f"{path}/report={report}")

        with ThreadPoolExecutor(max_workers=len(reports)) as pool:  # the reports are independent jobs, so they run together
            list(pool.map(store, reports))
    finally:
        shared.unpersist()
        release_tables(spark)
    return latest_refresh(spark, out_dir)


def latest_refresh(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the newest refresh stored in ``out_dir``."""
    stored = spark.read.parquet(out_dir)
    newest = stored.agg(F.max("refresh")).first()[0]
    return stored.filter(F.col("refresh") == newest).select("report", "item", "measure", "value")
