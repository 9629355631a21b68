"""Which groups of customers a model's mistakes cost most, by one or two categories at a time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.grid import FN_COST, FP_COST, cost_expr


def plain_category(column: Column) -> Column:
    """The text in lower case without outer spaces; 'unknown' if nothing is left."""
    text = F.trim(F.lower(column))
    return F.when(text != "", text).otherwise(F.lit("unknown"))


def costly_error_groups(scores: DataFrame, best: DataFrame, customers: DataFrame, features: list[str],
                        fn_cost: int = FN_COST, fp_cost: int = FP_COST) -> DataFrame:
    """Mistakes at each version's best threshold, for every value of a feature and every pair of values of two.

    ``scores`` holds model_version, customer_id, label and score, ``best`` a threshold per version, ``customers`` the
    text columns ``features``. ``average_cost`` is what the group would cost if its mistakes were
    as costly as everyone's. Customers are counted within each task before any are shuffled.
    """
    names = sorted(features)
    single = [(i, None) for i in range(len(names))]
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).cast("int").alias("j")) for i, j in single + list(combinations(range(len(names)), 2))])
    churner, predicted = F.col("label") == 1, F.col("score") >= F.col("threshold")
    judged = scores.join(best.select("model_version", "threshold"), "model_version").select(
        "model_version", "customer_id", churner.alias("churner"), (churner & ~predicted).alias("missed"), (~churner & predicted).alias("needless"))
    plain = customers.select("customer_id", F.array(*[plain_category(F.col(c)) for c in names]).alias("values"))

    def counted(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count("*").alias("customers"), *[F.count_if(c).alias(f"{c}{end}") for c, end in (
            ("churner", "s"), ("missed", ""), ("needless", ""))]).withColumn("cost", cost_expr(F.col("missed"), F.col("needless"), fn_cost, fp_cost))

    placed = judged.join(plain, "customer_id").select("*", F.inline(pairs)).select(
        "model_version", "churner", "missed", "needless", "i", "j", F.get("values", "i").alias("value_1"),
        F.coalesce(F.get("values", "j"), F.lit("all")).alias("value_2"))
    groups = counted(placed, "model_version", "i", "j", "value_1", "value_2")
    totals = counted(judged, "model_version").select("model_version", (F.col("cost") / F.col("customers")).alias("__each"))
    named = F.array(*map(F.lit, names))
    return groups.join(totals, "model_version").select(
        "model_version", F.get(named, "i").alias("feature_1"), "value_1", F.coalesce(F.get(named, "j"), F.lit("all")).alias("feature_2"),
        "value_2", "customers", "churners", "missed", "needless", "cost", (F.col("customers") * F.col("__each")).alias("average_cost"))
