"""High-risk alert stream: one alert per customer at its first score above the High cut.

A keyed streaming aggregation keeps, per customer, the earliest batch or
online row above 0.5 by (scored_at, event_id). Every micro-batch writes the
customers whose earliest row is new or moved earlier (a late arrival) to the
alert sink exactly once. It leaves out those whose earliest row was delivered
before, and marks whether the customer was alerted before, so retention teams
are alerted once and late corrections are kept. The final
alert table is each customer's earliest such row, whatever the arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.tiers import HIGH_CUT
from churnwise.session import run_dir
from churnwise.streaming.source import current_rows, run_until_caught_up, score_stream, upserted

ALERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("model_version", T.StringType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("churn_probability", T.DoubleType()), T.StructField("first_alert", T.BooleanType()),
])

HIGH_RISK_ALERT_STREAM_SQL = """
WITH h AS (SELECT * FROM score_events WHERE source IN ('batch', 'online') AND churn_probability > 0.5
           AND NOT CAST(churn_probability AS VARCHAR) IN ('nan', '-nan'))
SELECT customer_id, event_id, model_version, scored_at, churn_probability FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at, event_id) AS rn FROM h) WHERE rn = 1"""


def high_risk_alert_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's earliest batch or online score above 0.5, delivered once as an alert."""
    out_dir = out_dir or run_dir(spark, "high_risk_alert_stream")
    sink, latest = os.path.join(out_dir, "alerts"), os.path.join(out_dir, "current")
    p = F.col("churn_probability")
    high = score_stream(spark, folder, max_files_per_trigger).filter(
        F.col("source").isin("batch", "online") & (p > F.lit(HIGH_CUT)) & ~F.isnan(p))
    earliest = high.groupBy("customer_id").agg(
        F.min(F.struct("scored_at", "event_id", "model_version", "churn_probability")).alias("m"))
    updates = earliest.select("customer_id", "m.event_id", "m.model_version", "m.scored_at", "m.churn_probability")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        last = current_rows(spark, sink, latest, ALERT_SCHEMA, ["customer_id"], before=batch_id).select(
            "customer_id", F.col("event_id").alias("__event"))
        marked = batch.join(last, "customer_id", "left") \
            .filter(~F.col("__event").eqNullSafe(F.col("event_id"))) \
            .withColumn("first_alert", F.col("__event").isNull()).drop("__event")
        marked.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(deliver),
                        os.path.join(out_dir, "_checkpoint"))
    # A correction always moves a customer's alert to an earlier row, so the last one delivered is the earliest.
    return upserted(spark, sink, latest, ALERT_SCHEMA, ["customer_id"]).drop("first_alert")
