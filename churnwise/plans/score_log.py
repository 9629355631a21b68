"""Jobs over the score log: latest scores, validation, daily monitors and sketches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import scores
from churnwise.session import run_dir
from churnwise.sources.tables import read_table

LATEST_CUSTOMER_SCORES_SQL = """
WITH u AS (SELECT DISTINCT * FROM score_events WHERE churn_probability IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version
                                         ORDER BY scored_at DESC, event_id DESC) AS rn FROM u),
n AS (SELECT customer_id, model_version, count(DISTINCT event_id) AS n_scores FROM u GROUP BY ALL)
SELECT r.customer_id, r.model_version, r.event_id, r.source, r.scored_at, r.churn_probability,
       r.churn_prediction, n.n_scores
FROM ranked r JOIN n ON r.customer_id = n.customer_id AND r.model_version = n.model_version WHERE r.rn = 1"""


def latest_customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable score of each customer under each model version, whatever the arrival order."""
    return scores.latest_customer_scores(read_table(spark, folder, "score_events"))


def known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id of both customer tables as stored."""
    return read_table(spark, folder, "churn_training").select("customer_id").unionByName(
        read_table(spark, folder, "churn_scoring").select("customer_id"))


QUARANTINE_CTE = """
known_customers AS (SELECT customer_id FROM churn_training UNION SELECT customer_id FROM churn_scoring),
flagged AS (
  SELECT e.event_id,
         e.churn_probability IS NULL AS failed,
         coalesce(CAST(e.churn_probability AS VARCHAR) IN ('nan', '-nan') OR e.churn_probability < 0
                  OR e.churn_probability > 1, false)
           OR NOT coalesce(e.churn_prediction IN (0, 1), false) AS out_of_range,
         NOT coalesce(e.source IN ('backtest', 'batch', 'online'), false) AS unknown_source,
         e.model_version NOT IN (SELECT model_version FROM model_runs WHERE model_version IS NOT NULL)
           AS unknown_model,
         e.customer_id NOT IN (SELECT customer_id FROM known_customers WHERE customer_id IS NOT NULL)
           AS unknown_customer,
         CASE WHEN e.source = 'backtest' THEN NOT coalesce(e.fold BETWEEN 0 AND 4, false)
              ELSE e.fold IS NOT NULL END AS bad_fold,
         coalesce(e.ingested_at < e.scored_at, false) AS early_arrival
  FROM score_events e),
conflicts AS (SELECT event_id FROM (SELECT DISTINCT * FROM score_events) GROUP BY event_id HAVING count(*) > 1),
per_event AS (
  SELECT event_id, count(*) AS copies, event_id IN (SELECT event_id FROM conflicts) AS conflicting_copies,
         bool_or(failed) AS failed, bool_or(out_of_range) AS out_of_range, bool_or(unknown_source) AS unknown_source,
         bool_or(unknown_model) AS unknown_model, bool_or(unknown_customer) AS unknown_customer,
         bool_or(bad_fold) AS bad_fold, bool_or(early_arrival) AS early_arrival
  FROM flagged GROUP BY event_id),
quarantine AS (
  SELECT event_id,
         CASE WHEN conflicting_copies THEN 'conflicting_copies' WHEN failed THEN 'failed'
              WHEN out_of_range THEN 'out_of_range' WHEN unknown_source THEN 'unknown_source'
              WHEN unknown_model THEN 'unknown_model' WHEN unknown_customer THEN 'unknown_customer'
              WHEN bad_fold THEN 'bad_fold' WHEN early_arrival THEN 'early_arrival' END AS reason,
         copies
  FROM per_event)"""

SCORE_EVENT_QUARANTINE_SQL = f"WITH {QUARANTINE_CTE}\nSELECT * FROM quarantine WHERE reason IS NOT NULL"


def quarantine_frame(spark: SparkSession, folder: str) -> DataFrame:
    return scores.score_event_quarantine(read_table(spark, folder, "score_events"),
                                         read_table(spark, folder, "model_runs"), known_customers(spark, folder))


def score_event_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Events breaking a rule of the log, with the first broken rule; also written with their rows.

    The quarantined events' stored rows, with the reason, go to ``out_dir``
    (default: a new folder under the shared folder) as Parquet. The events and
    their reasons are found once and stored, for that and for the result.
    """
    run = run_dir(spark, "score_event_quarantine")
    quarantine_frame(spark, folder).write.parquet(f"{run}/reasons")
    quarantine = spark.read.parquet(f"{run}/reasons")
    events = read_table(spark, folder, "score_events")
    path = out_dir or os.path.join(run, "events")
    events.join(quarantine.select("event_id", "reason"), "event_id", "inner").write.mode("overwrite").parquet(path)
    return quarantine


DAILY_SCORE_MONITOR_SQL = """
WITH d AS (SELECT DISTINCT event_id, customer_id, model_version, source, scored_at, churn_probability,
                           churn_prediction FROM score_events)
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS score_date, model_version, source, count(*) AS events,
       count(*) FILTER (WHERE churn_probability IS NULL) AS failed, count(DISTINCT customer_id) AS customers,
       avg(churn_probability) AS mean_probability, avg(churn_prediction) AS churn_share
FROM d GROUP BY ALL"""


def daily_score_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, failures, customers and mean probability per model version and source."""
    return scores.daily_score_monitor(read_table(spark, folder, "score_events"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of churn probability per model version over the whole log."""
    return scores.approx_score_quantiles(read_table(spark, folder, "score_events"))


def approx_daily_scored_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact events and approximately distinct customers scored per UTC day."""
    return scores.approx_daily_scored_customers(read_table(spark, folder, "score_events"))


def exact_daily_scored_customers(events: DataFrame) -> DataFrame:
    """The exact counterpart of the daily customer sketch, for checking its error."""
    return events.groupBy(scores.utc_date(F.col("scored_at")).alias("score_date")).agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("customer_id").alias("customers"))
