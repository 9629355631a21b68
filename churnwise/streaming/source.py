"""Score-log stream source, exactly-once batch sinks and the run helper.

The log is read as a file stream with its declared schema. Sinks write each
micro-batch into its own folder, ``<sink>/batch_id=<n>``, replacing it if the
batch is replayed after a failure, so output is exactly once. After each run
the new folders are merged into a stored current table, so neither a reader nor
the next run goes through the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import SCORE_EVENTS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def score_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 table: str = "score_events") -> DataFrame:
    """The score log as a stream; ``<folder>/<table>.parquet`` may be a folder of files or one file.

    Without ``max_files_per_trigger`` a micro-batch takes all files that have arrived.
    """
    path = os.path.join(folder, f"{table}.parquet")
    reader = spark.readStream.schema(SCORE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def without_copies(stream: DataFrame) -> DataFrame:
    """Drop redelivered events across micro-batches and restarts.

    The state store keeps every event_id seen, so a copy is recognised however
    late or out of order it arrives; no watermark can drop a first arrival.
    The state grows with the number of events, which the RocksDB state store
    keeps on local disk and in the checkpoint rather than in memory.
    """
    return stream.dropDuplicates(["event_id"])


def batch_writer(path: str):
    """foreachBatch function writing each micro-batch to ``<path>/batch_id=<n>``, replacing a replay."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders of a sink with a ``batch_id`` column; empty if nothing was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_by_batch(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent entry of each key in a changelog of full-value updates."""
    payload = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    newest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("__v"))
    ordered = [c for c in changelog.columns if c != "batch_id"]
    return newest.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in ordered])


def complete_folders(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of all folders ``<path>/<column>=<n>`` that were written to the end."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def current_rows(spark: SparkSession, changelog: str, table: str, schema: T.StructType, keys: list[str],
                 before: int | None = None) -> DataFrame:
    """The latest row of each key: the stored ``table`` with the newer batches of ``changelog`` on top.

    ``before`` leaves out that batch and later ones.
    """
    stored = [n for n in complete_folders(spark, table, "through") if before is None or n < before]
    batches = read_batches(spark, changelog, schema)
    if before is not None:
        batches = batches.filter(F.col("batch_id") < before)
    if not stored:
        return latest_by_batch(batches, keys)
    merged = spark.read.schema(schema).parquet(f"{table}/through={stored[-1]}").withColumn("batch_id", F.lit(stored[-1]).cast("long"))
    return latest_by_batch(merged.unionByName(batches.filter(F.col("batch_id") > stored[-1])), keys)


def upserted(spark: SparkSession, changelog: str, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Merge the batches since the last run into the stored ``table`` and return it.

    Every merge writes a new version, ``<table>/through=<last batch>``. Older versions and merged
    batches are no longer read and may be deleted by whoever keeps the folder.
    """
    stored = complete_folders(spark, table, "through")
    last = max([*complete_folders(spark, changelog, "batch_id"), *stored], default=None)
    if last is None:
        return spark.createDataFrame([], schema)
    path = f"{table}/through={last}"
    if last not in stored:
        current_rows(spark, changelog, table, schema, keys).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now from the checkpointed position, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
