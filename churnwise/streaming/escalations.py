"""Escalations of customers with open complaints who stay at high churn risk, as their scores stream in.

A late score can split or join spells of high risk that were already seen, so every score is kept, in four
narrow columns. Each micro-batch works out the overdue spells anew from them and delivers only what changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.tiers import HIGH_CUT
from churnwise.session import run_dir
from churnwise.sources.customers import CLEAN_SCORING_CTE, cleaned_scoring
from churnwise.streaming.source import latest_by_batch, read_batches, run_until_caught_up, score_stream

SCORE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("event_id", T.LongType()), T.StructField("high", T.BooleanType()),
])
DELIVERY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("high_since", T.TimestampType()),
    T.StructField("event_id", T.LongType()), T.StructField("due_at", T.TimestampType()),
    T.StructField("withdrawn", T.BooleanType()),
])

OVERDUE_ESCALATIONS_SQL = f"""WITH {CLEAN_SCORING_CTE},
scores AS (
  SELECT DISTINCT event_id, customer_id, scored_at, churn_probability > 0.5 AS high FROM score_events
  WHERE source IN ('batch', 'online') AND churn_probability BETWEEN 0 AND 1),
flagged AS (
  SELECT *, lag(high) OVER (PARTITION BY customer_id ORDER BY scored_at, event_id) AS before FROM scores),
spells AS (
  SELECT customer_id, event_id, scored_at AS high_since, high,
         lead(scored_at) OVER (PARTITION BY customer_id ORDER BY scored_at, event_id) AS high_until
  FROM flagged WHERE before IS DISTINCT FROM high)
SELECT s.customer_id, high_since, event_id, high_since + INTERVAL 168 HOURS AS due_at, high_until,
       unresolved_complaint_count
FROM spells s JOIN clean_scoring c ON c.customer_id = s.customer_id
WHERE high AND unresolved_complaint_count > 0
  AND coalesce(high_until, (SELECT max(scored_at) FROM scores)) >= high_since + INTERVAL 168 HOURS"""


def overdue_spells(scores: DataFrame, complaints: DataFrame, days: int = 7) -> DataFrame:
    """Spells of high scores that lasted ``days`` times 24 hours, of the customers in ``complaints``.

    ``scores`` holds customer_id, scored_at, event_id and high, in any order; copies of an event change nothing. A
    spell without an end lasts until the latest score of any customer. Scores that repeat the one before
    them on the same day go first, so an account with most of the scores is sorted in many tasks.
    """
    order = [F.col("scored_at"), F.col("event_id")]
    by_day = Window.partitionBy("customer_id", F.to_date("scored_at")).orderBy(*order)
    by_customer = Window.partitionBy("customer_id").orderBy(*order)
    changes = scores.join(complaints, "customer_id")
    for window in (by_day, by_customer):
        changes = changes.withColumn("__before", F.lag("high").over(window)).filter(~F.col("__before").eqNullSafe(F.col("high")))
    spells = changes.withColumn("high_until", F.lead("scored_at").over(by_customer)).filter("high")
    latest = scores.agg(F.max("scored_at").alias("__latest"))
    due = F.col("scored_at") + F.make_dt_interval(hours=F.lit(24 * days))
    return (spells.withColumn("due_at", due).join(latest, F.coalesce("high_until", "__latest") >= F.col("due_at"))
            .select("customer_id", F.col("scored_at").alias("high_since"), "event_id", "due_at", "high_until",
                    "unresolved_complaint_count"))


def overdue_escalations(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None, days: int = 7) -> DataFrame:
    """Customers with open complaints whose scores stayed above 0.5 for a week: one row per such spell.

    Each spell is delivered to ``<out_dir>/escalations`` once, in the micro-batch in which it falls due. If late scores or a
    resolved complaint show that it was none, a row with ``withdrawn`` follows. Scores without a
    probability from 0 to 1 don't count.
    """
    out_dir = out_dir or run_dir(spark, "overdue_escalations")
    history, sink = os.path.join(out_dir, "scores"), os.path.join(out_dir, "escalations")
    p = F.col("churn_probability")
    scores = score_stream(spark, folder, max_files_per_trigger).filter(F.col("source").isin("batch", "online") & p.between(0, 1)) \
        .select("customer_id", "scored_at", "event_id", (p > HIGH_CUT).alias("high"))
    complaints = cleaned_scoring(spark, folder).clean.filter("unresolved_complaint_count > 0") \
        .select("customer_id", "unresolved_complaint_count")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{history}/batch_id={batch_id}")
        due = overdue_spells(read_batches(session, history, SCORE_SCHEMA).drop("batch_id"), complaints, days) \
            .select("customer_id", "high_since", "event_id", "due_at", F.lit(False).alias("withdrawn"))
        # A replayed batch must not see what its first attempt delivered.
        earlier = read_batches(session, sink, DELIVERY_SCHEMA).filter(F.col("batch_id") < batch_id)
        told = latest_by_batch(earlier, ["event_id"]).filter("NOT withdrawn")
        changed = due.join(told, "event_id", "left_anti").unionByName(
            told.join(due, "event_id", "left_anti").withColumn("withdrawn", F.lit(True)))
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_until_caught_up(scores.writeStream.foreachBatch(deliver), os.path.join(out_dir, "_checkpoint"))
    return overdue_spells(read_batches(spark, history, SCORE_SCHEMA).drop("batch_id"), complaints, days)
