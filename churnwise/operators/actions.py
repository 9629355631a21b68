"""Retention worklists: escalations, deposit incentives, re-engagement and outreach.

Each list is a filter over the cleaned scoring customers, sometimes against
a portfolio statistic (a mean, a quantile) computed as a scalar subquery, so
the customer table is scanned without any join for the statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.running import running_totals

ACTIONS = ("complaint_escalation", "deposit_incentive", "digital_reengagement", "rm_outreach")


def exact_quantile(df: DataFrame, col: str, q: float) -> DataFrame:
    """One row, ``value``: the exact q-quantile of ``col``, linear between sorted values at q (n - 1).

    Values are counted per distinct value (combined map-side), ranked with
    the bucketed running sums, and the two values around position q (n - 1)
    are picked by their rank ranges; no task ever holds the whole column.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("__n"))
    ranked = running_totals(counts, [], col, ["__n"], descending=False)
    n = F.col("tot___n")
    pos = F.lit(float(q)) * (n - 1).cast("double")
    lower = F.floor(pos).cast("long")
    upper = F.least(lower + 1, n - 1)
    start = F.col("cum___n") - F.col("__n")

    def holds(i):
        return (start <= i) & (i < F.col("cum___n"))

    picked = ranked.select(
        F.when(holds(lower), F.col(col)).alias("__lo"), F.when(holds(upper), F.col(col)).alias("__hi"),
        (pos - lower.cast("double")).alias("__frac"))
    agg = picked.agg(F.max("__lo").alias("lo"), F.max("__hi").alias("hi"), F.max("__frac").alias("frac"))
    lo, hi, frac = F.col("lo").cast("double"), F.col("hi").cast("double"), F.col("frac")
    return agg.select(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias("value"))


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10000) -> DataFrame:
    """One row, ``value``: a value of ``col`` whose rank is within n / accuracy of q (n - 1), in one pass."""
    return df.agg(F.percentile_approx(F.col(col), float(q), accuracy).cast("double").alias("value"))


def complaint_escalations(customers: DataFrame, predictions: DataFrame, high_cut: float = 0.5) -> DataFrame:
    """High-risk customers (probability above the High cut) with an unresolved complaint."""
    high = predictions.filter(F.col("churn_probability") > F.lit(high_cut)).select("customer_id", "churn_probability")
    open_complaints = customers.filter(F.col("unresolved_complaint_count") > 0).select(
        "customer_id", "unresolved_complaint_count", "escalation_count")
    return high.join(open_complaints, "customer_id", "inner").select(
        "customer_id", "churn_probability", "unresolved_complaint_count", "escalation_count")


def balance_decline_alerts(customers: DataFrame, pct: float = 15.0) -> DataFrame:
    """Customers whose balance fell by more than ``pct`` percent; a missing decline never qualifies."""
    decline = F.col("balance_decline_percentage")
    return customers.filter(~F.isnan(decline) & (decline > F.lit(float(pct)))).select(
        "customer_id", "balance_decline_percentage", "avg_monthly_balance")


def reengagement_targets(customers: DataFrame) -> DataFrame:
    """Customers with fewer digital logins than the portfolio mean."""
    baseline = customers.select(F.avg("total_digital_logins")).scalar()
    return customers.filter(F.col("total_digital_logins") < baseline).select(
        "customer_id", "total_digital_logins", baseline.alias("baseline"))


def outreach_targets(customers: DataFrame, q: float = 0.75, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """High-value customers with many escalations: both above their q-quantile."""
    quantile = exact_quantile if exact else (lambda df, c, qq: approx_quantile(df, c, qq, accuracy))
    balance_cut: Column = quantile(customers, "avg_monthly_balance", q).scalar()
    escalation_cut: Column = quantile(customers, "escalation_count", q).scalar()
    chosen = customers.filter((F.col("avg_monthly_balance") > balance_cut)
                              & (F.col("escalation_count") > escalation_cut))
    return chosen.select("customer_id", "avg_monthly_balance", "escalation_count",
                         balance_cut.alias("balance_cut"), escalation_cut.alias("escalation_cut"))


def retention_action_list(lists: dict[str, DataFrame], predictions: DataFrame) -> DataFrame:
    """(customer_id, action) for every list a customer is on, with probability and action count.

    The count is a window per customer over at most one row per action.
    """
    tagged = None
    for action, df in lists.items():
        part = df.select("customer_id", F.lit(action).alias("action"))
        tagged = part if tagged is None else tagged.unionByName(part)
    probs = predictions.select("customer_id", "churn_probability")
    per_customer = Window.partitionBy("customer_id")
    return tagged.join(probs, "customer_id", "left").select(
        "customer_id", "action", "churn_probability", F.count("*").over(per_customer).cast("int").alias("actions"))
