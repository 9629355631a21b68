"""Retention worklist jobs over the cleaned scoring customers and the last batch predictions."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import actions, outreach
from churnwise.plans.predictions import PREDICTIONS_CTE, load_predictions
from churnwise.session import run_dir
from churnwise.sources.customers import CLEAN_SCORING_CTE, cleaned_scoring
from churnwise.streaming.source import complete_folders

_CTE = f"{CLEAN_SCORING_CTE},{PREDICTIONS_CTE}"

_LISTS_CTE = """,
escalations AS (
  SELECT p.customer_id, p.churn_probability, c.unresolved_complaint_count, c.escalation_count
  FROM predictions p JOIN clean_scoring c ON p.customer_id = c.customer_id
  WHERE p.churn_probability > 0.5 AND c.unresolved_complaint_count > 0),
declines AS (
  SELECT customer_id, balance_decline_percentage, avg_monthly_balance FROM clean_scoring
  WHERE balance_decline_percentage > 15),
reengage AS (
  SELECT customer_id, total_digital_logins, (SELECT avg(total_digital_logins) FROM clean_scoring) AS baseline
  FROM clean_scoring WHERE total_digital_logins < (SELECT avg(total_digital_logins) FROM clean_scoring)),
cuts AS (
  SELECT quantile_cont(avg_monthly_balance, 0.75) AS balance_cut,
         CAST(quantile_cont(escalation_count, 0.75) AS DOUBLE) AS escalation_cut FROM clean_scoring),
outreach AS (
  SELECT c.customer_id, c.avg_monthly_balance, c.escalation_count, k.balance_cut, k.escalation_cut
  FROM clean_scoring c, cuts k
  WHERE c.avg_monthly_balance > k.balance_cut AND c.escalation_count > k.escalation_cut)"""

COMPLAINT_ESCALATIONS_SQL = f"WITH {_CTE}{_LISTS_CTE}\nSELECT * FROM escalations"
BALANCE_DECLINE_ALERTS_SQL = f"WITH {_CTE}{_LISTS_CTE}\nSELECT * FROM declines"
REENGAGEMENT_TARGETS_SQL = f"WITH {_CTE}{_LISTS_CTE}\nSELECT * FROM reengage"
OUTREACH_TARGETS_SQL = f"WITH {_CTE}{_LISTS_CTE}\nSELECT * FROM outreach"
RETENTION_ACTION_LIST_SQL = f"""WITH {_CTE}{_LISTS_CTE},
tagged AS (
  SELECT customer_id, 'complaint_escalation' AS action FROM escalations
  UNION ALL SELECT customer_id, 'deposit_incentive' FROM declines
  UNION ALL SELECT customer_id, 'digital_reengagement' FROM reengage
  UNION ALL SELECT customer_id, 'rm_outreach' FROM outreach)
SELECT t.customer_id, t.action, p.churn_probability,
       CAST(count(*) OVER (PARTITION BY t.customer_id) AS INTEGER) AS actions
FROM tagged t LEFT JOIN predictions p ON t.customer_id = p.customer_id"""


def complaint_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk customers with an unresolved complaint, for a priority resolution desk."""
    return actions.complaint_escalations(cleaned_scoring(spark, folder).clean, load_predictions(spark, folder))


def balance_decline_alerts(spark: SparkSession, folder: str, pct: float = 15.0) -> DataFrame:
    """Customers whose balance fell by more than ``pct`` percent, for deposit incentives."""
    return actions.balance_decline_alerts(cleaned_scoring(spark, folder).clean, pct)


def reengagement_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with fewer digital logins than the portfolio mean, for re-engagement campaigns."""
    return actions.reengagement_targets(cleaned_scoring(spark, folder).clean)


def outreach_targets(spark: SparkSession, folder: str, q: float = 0.75) -> DataFrame:
    """High-value customers with many escalations (both above their exact upper quartile)."""
    return actions.outreach_targets(cleaned_scoring(spark, folder).clean, q, exact=True)


def approx_outreach_targets(spark: SparkSession, folder: str, q: float = 0.75) -> DataFrame:
    """Outreach targets with one-pass approximate quartile cuts (rank error at most n / 10,000)."""
    return actions.outreach_targets(cleaned_scoring(spark, folder).clean, q, exact=False)


def retention_action_list(spark: SparkSession, folder: str) -> DataFrame:
    """One worklist of all four retention actions with each customer's churn probability."""
    customers = cleaned_scoring(spark, folder).clean
    preds = load_predictions(spark, folder)
    lists = {
        "complaint_escalation": actions.complaint_escalations(customers, preds),
        "deposit_incentive": actions.balance_decline_alerts(customers),
        "digital_reengagement": actions.reengagement_targets(customers),
        "rm_outreach": actions.outreach_targets(customers),
    }
    return actions.retention_action_list(lists, preds)


def retention_outreach_plan(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whom each team contacts if it can reach a tenth of its worklist, for the highest total saving.

    Each plan is stored as ``<out_dir>/plan=<milliseconds>`` (default: a new folder under the shared folder),
    with one headed CSV folder per action, and takes the place of the one before in :func:`latest_plan`.
    """
    out_dir = out_dir or run_dir(spark, "retention_outreach_plan")
    plan = outreach.outreach_plan(retention_action_list(spark, folder))
    plan.write.partitionBy("action").option("header", True).csv(f"{out_dir}/plan={time.time_ns() // 1_000_000}")
    return latest_plan(spark, out_dir)


def latest_plan(spark: SparkSession, out_dir: str) -> DataFrame:
    """The contact lists of the last outreach plan that was written to the end."""
    path = f"{out_dir}/plan={complete_folders(spark, out_dir, 'plan')[-1]}"
    listed = spark.read.schema("customer_id long, churn_probability double, expected_saving double, action string") \
        .option("header", True).csv(path)
    return listed.select("customer_id", "action", "churn_probability", "expected_saving")
