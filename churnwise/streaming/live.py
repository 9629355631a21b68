"""Live tables over the score stream: latest scores, tier counts and hourly volume.

Each job keeps its state in Spark's state store (keyed streaming
aggregations) and writes every micro-batch's
updates exactly once to a changelog, which each run then merges into a stored
current table. No watermark drops late rows from these aggregations, so late
scores always count, and a late older score never replaces a newer one
because the state keeps the greatest (scored_at, event_id).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.tiers import TIERS, risk_tier
from churnwise.session import run_dir
from churnwise.streaming.source import batch_writer, run_until_caught_up, score_stream, upserted, without_copies

LIVE_SOURCES = ("batch", "online")

LATEST_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("model_version", T.StringType()),
    T.StructField("event_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("scored_at", T.TimestampType()), T.StructField("churn_probability", T.DoubleType()),
    T.StructField("churn_prediction", T.IntegerType()), T.StructField("n_scores", T.LongType()),
])

LIVE_SCORE_TABLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM score_events
           WHERE churn_probability IS NOT NULL AND source IN ('batch', 'online')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version
                                         ORDER BY scored_at DESC, event_id DESC) AS rn FROM u),
n AS (SELECT customer_id, model_version, count(DISTINCT event_id) AS n_scores FROM u GROUP BY ALL)
SELECT r.customer_id, r.model_version, r.event_id, r.source, r.scored_at, r.churn_probability,
       r.churn_prediction, n.n_scores
FROM ranked r JOIN n ON r.customer_id = n.customer_id AND r.model_version = n.model_version WHERE r.rn = 1"""


def live_score_table(spark: SparkSession, folder: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest batch or online score of each customer per model version, upserted as events stream in."""
    out_dir = out_dir or run_dir(spark, "live_score_table")
    events = without_copies(score_stream(spark, folder, max_files_per_trigger))
    usable = events.filter(F.col("source").isin(*LIVE_SOURCES) & F.col("churn_probability").isNotNull())
    latest = usable.groupBy("customer_id", "model_version").agg(
        F.max(F.struct("scored_at", "event_id", "source", "churn_probability", "churn_prediction")).alias("m"),
        F.count("*").alias("n_scores"))
    updates = latest.select("customer_id", "model_version", "m.event_id", "m.source", "m.scored_at",
                            "m.churn_probability", "m.churn_prediction", "n_scores")
    changelog = os.path.join(out_dir, "changelog")
    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(batch_writer(changelog)),
                        os.path.join(out_dir, "_checkpoint"))
    return upserted(spark, changelog, os.path.join(out_dir, "current"), LATEST_SCHEMA, ["customer_id", "model_version"])


CURRENT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("event_id", T.LongType()), T.StructField("churn_probability", T.DoubleType()),
])


LIVE_TIER_COUNTS_SQL = """
WITH u AS (SELECT * FROM score_events WHERE churn_probability IS NOT NULL AND source IN ('batch', 'online')),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC)
                       AS rn FROM u) WHERE rn = 1),
tiered AS (SELECT CASE WHEN churn_probability > 0.5 THEN 'High' WHEN churn_probability > 0.1 THEN 'Medium'
                       WHEN churn_probability > 0.031 THEN 'Low' ELSE 'Minimal' END AS tier FROM cur),
tiers AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low'), ('Minimal')) t(tier))
SELECT t.tier, count(x.tier) AS customers FROM tiers t LEFT JOIN tiered x ON t.tier = x.tier GROUP BY t.tier"""


def live_tier_counts(spark: SparkSession, folder: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Customers per risk tier by each customer's most recent score, kept current as scores arrive.

    A keyed streaming aggregation keeps each customer's newest row by
    (scored_at, event_id) over all model versions; every micro-batch writes
    the customers whose current score changed, and the counts are taken
    over the stored current table. A late, older score never replaces a
    newer one, and copies of an event cannot change the result.
    """
    out_dir = out_dir or run_dir(spark, "live_tier_counts")
    events = score_stream(spark, folder, max_files_per_trigger).filter(
        F.col("source").isin(*LIVE_SOURCES) & F.col("churn_probability").isNotNull())
    current = events.groupBy("customer_id").agg(
        F.max(F.struct("scored_at", "event_id", "churn_probability")).alias("m"))
    updates = current.select("customer_id", "m.scored_at", "m.event_id", "m.churn_probability")
    changelog = os.path.join(out_dir, "changelog")
    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(batch_writer(changelog)),
                        os.path.join(out_dir, "_checkpoint"))
    latest = upserted(spark, changelog, os.path.join(out_dir, "current"), CURRENT_SCHEMA, ["customer_id"])
    return tier_counts(latest.select(risk_tier(F.col("churn_probability")).alias("tier")))


def tier_counts(tiered: DataFrame) -> DataFrame:
    """Customers per tier from one row per customer with its tier, all four tiers present."""
    spark = tiered.sparkSession
    tiers = spark.createDataFrame([(t,) for t in TIERS], "tier string")
    totals = tiered.groupBy("tier").agg(F.count("*").alias("customers"))
    return tiers.join(totals, "tier", "left").select(
        "tier", F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"))


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("model_version", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("failed", T.LongType()), T.StructField("mean_probability", T.DoubleType()),
])

HOURLY_SCORE_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT event_id, model_version, scored_at, churn_probability FROM score_events)
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', scored_at)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', scored_at)) + INTERVAL 1 HOUR AS window_end,
       model_version, count(*) AS events, count(*) FILTER (WHERE churn_probability IS NULL) AS failed,
       avg(churn_probability) AS mean_probability
FROM d GROUP BY ALL"""


def hourly_score_volume(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly events, failures and mean probability per model version, by event time.

    Windows are updated in place as late events arrive (update mode), so the
    final table counts every event however late; copies count once.
    """
    out_dir = out_dir or run_dir(spark, "hourly_score_volume")
    events = without_copies(score_stream(spark, folder, max_files_per_trigger))
    hourly = events.groupBy(F.window("scored_at", "1 hour").alias("w"), "model_version").agg(
        F.count("*").alias("events"), F.count_if(F.col("churn_probability").isNull()).alias("failed"),
        F.avg("churn_probability").alias("mean_probability"))
    updates = hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "model_version", "events", "failed", "mean_probability")
    changelog = os.path.join(out_dir, "changelog")
    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(batch_writer(changelog)),
                        os.path.join(out_dir, "_checkpoint"))
    return upserted(spark, changelog, os.path.join(out_dir, "current"), HOURLY_SCHEMA, ["window_start", "model_version"])
