"""Report operators: probability histogram, driver rankings, prediction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.formatting import fixed
from churnwise.functions.tiers import risk_tier, status


def probability_histogram(df: DataFrame, col: str = "churn_probability", bins: int = 50) -> DataFrame:
    """Equal-width bins over the observed [min, max] of ``col``, empty bins kept.

    Bin b holds e_b <= v < e_(b+1) with e_b = lo + b * width, and the last bin
    also holds the maximum; a constant column widens by 0.5 each way. One
    aggregate finds the range (three numbers reach the driver), then each row
    is binned against literal edges in one pass and only the per-bin counts
    are shuffled.
    """
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, customers long"
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(b):
        return F.when(b >= bins, F.lit(hi)).otherwise(F.lit(lo) + b.cast("double") * F.lit(width))

    v = F.col(col)
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(0)), F.lit(bins - 1))
    # Floating-point division can land one bin off; compare with the edges themselves.
    lowered = F.when((guess > 0) & (v < edge(guess)), guess - 1).otherwise(guess)
    raised = F.when((lowered < bins - 1) & (v >= edge(lowered + 1)), lowered + 1).otherwise(lowered)
    counts = df.filter(v.isNotNull()).select(raised.alias("bin")).groupBy("bin").agg(F.count("*").alias("customers"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), edge(F.col("bin")).alias("bin_start"), edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"))


def default_importance_version(model_runs: DataFrame):
    """Scalar: the latest-trained model version that has importances."""
    with_fi = model_runs.filter(F.col("feature_importance").isNotNull())
    return with_fi.select(F.max(F.struct("trained_at", "model_version")).alias("m")) \
        .select(F.col("m.model_version")).scalar()


def top_drivers(model_runs: DataFrame, version=None, k: int = 10) -> DataFrame:
    """The k largest importances of one model version with the deck and dashboard highlights.

    Entries with a NULL feature or importance are ignored and a repeated
    feature keeps its highest importance; ties go to the feature name in
    code-point order. ``version`` is a name or a scalar Column; by default the
    latest-trained version with importances.
    """
    chosen = default_importance_version(model_runs) if version is None else (
        version if isinstance(version, F.Column) else F.lit(version))
    entries = (model_runs.filter(F.col("model_version") == chosen)
               .select(F.explode("feature_importance").alias("e"))
               .select("e.feature", "e.importance")
               .filter(F.col("feature").isNotNull() & F.col("importance").isNotNull())
               .groupBy("feature").agg(F.max("importance").alias("importance")))
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = entries.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("rank", "feature", "importance", (F.col("rank") <= 2).alias("deck_highlight"),
                         (F.col("importance") >= 0.10).alias("strong"))


def label_drivers(drivers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readable names from the catalog for exactly matching features, else the feature name."""
    names = catalog.select(F.col("feature").alias("__f"), F.col("display_name").alias("__name"))
    joined = drivers.join(names, drivers.feature == F.col("__f"), "left")
    return joined.select("rank", "feature", "importance",
                         F.coalesce(F.col("__name"), F.col("feature")).alias("display_name"))


def prediction_feed(predictions: DataFrame, n: int = 100, low_cut: float = 0.031) -> DataFrame:
    """The n predictions with the smallest customer_id, numbered, with percentage, tier and status.

    The first n rows come from a distributed top-k; numbering them is a window
    over at most n rows.
    """
    first = predictions.orderBy("customer_id").limit(n)
    order = Window.orderBy("customer_id")
    p = F.col("churn_probability")
    return first.select(
        F.row_number().over(order).cast("int").alias("row_number"), "customer_id", "churn_prediction",
        "churn_probability", fixed(p * F.lit(100.0), 2, half_even=False).alias("probability_pct"),
        risk_tier(p, low_cut).alias("risk_tier"), status(F.col("churn_prediction")).alias("status"))
