"""Streaming ingest of the score log into a clean table and a quarantine side table.

Redelivered copies are dropped across micro-batches by Spark's watermarked
deduplication, each remaining event is checked against the log's rules with
stream-static lookups (model registry, known customers), and each
micro-batch is written exactly once: valid events to ``clean/``, invalid
ones with their reason to ``quarantine/``.

Copies of one event are identical by the log's contract, so a conflict
between copies cannot show up after deduplication; the batch quarantine job
reports conflicting copies should they ever occur.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.scores import RULES, first_broken_rule, flag_rules
from churnwise.plans.score_log import QUARANTINE_CTE, known_customers
from churnwise.session import run_dir
from churnwise.sources.schemas import SCORE_EVENTS
from churnwise.sources.tables import read_table
from churnwise.streaming.source import read_batches, run_until_caught_up, score_stream, without_copies

EVENT_COLUMNS = [f.name for f in SCORE_EVENTS.fields]

SCORE_LOG_INGEST_SQL = f"""WITH {QUARANTINE_CTE}
SELECT DISTINCT * FROM score_events
WHERE event_id NOT IN (SELECT event_id FROM quarantine WHERE reason IS NOT NULL)"""


def start_ingest(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream from its checkpoint in ``out_dir`` until it has caught up."""
    registry = read_table(spark, folder, "model_runs").select("model_version").persist()
    customers = known_customers(spark, folder).distinct().persist()
    events = without_copies(score_stream(spark, folder, max_files_per_trigger))
    row_rules = [r for r in RULES if r != "conflicting_copies"]
    clean_path, quarantine_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Lookups join each micro-batch as ordinary tables, kept in memory across batches.
        batch = flag_rules(batch, registry, customers).withColumn("reason", first_broken_rule(row_rules)).persist()
        batch.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS) \
            .write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        batch.filter(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason") \
            .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    try:
        run_until_caught_up(events.writeStream.foreachBatch(write), os.path.join(out_dir, "_checkpoint"))
    finally:
        registry.unpersist()
        customers.unpersist()


def clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean score table written so far: one row per valid event."""
    return read_batches(spark, os.path.join(out_dir, "clean"), SCORE_EVENTS).select(*EVENT_COLUMNS)


def score_log_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the score log as a stream and return the clean table: each valid event exactly once.

    ``out_dir`` holds the checkpoint and both tables; running again with the
    same folder resumes where the last run stopped.
    """
    out_dir = out_dir or run_dir(spark, "score_log_ingest")
    start_ingest(spark, folder, out_dir, max_files_per_trigger)
    return clean_events(spark, out_dir)
