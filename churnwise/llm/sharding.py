"""Deal records over weighted shards by rendezvous hashing.

Every shard draws a score from a hash of the record's key and the shard's
number, scaled by the shard's weight, and the highest score takes the record.
The choice depends on the key and the shards alone, so equal keys meet, runs
repeat, and a shard that is added takes records only into itself: a share of
them equal to its share of the weights.

Everything is a column expression; no step looks at a whole shard in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.columns import columns_of

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16
#: Rows numbered together, about.
ROWS_PER_GROUP = 10_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of each key; ``weights`` has one positive weight for each shard.

    Keys are hashed as text, so the same number of another integer type goes to the same shard. All
    null keys share one shard. Equal scores, hardly ever met, go to the smaller shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((F.lit(-float(weight)) / F.ln(draw)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return -(F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(df: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot", n_rows: int | None = None) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in order of the key's hash and then the key.

    A shard is cut into groups by ranges of the hash; rows are numbered within their group, and a
    small table of group sizes says where each group begins. Rows that repeat a key get slots of
    their own, in any order. ``n_rows`` (default: counted) only decides how many groups there are.
    """
    groups = max(1, (df.count() if n_rows is None else n_rows) // ROWS_PER_GROUP)
    order = F.xxhash64(F.lit("slot"), F.col(key_col).cast("string"))
    grouped = df.withColumn("_order", order).withColumn(
        "_group", F.floor((F.shiftrightunsigned("_order", 11) / F.lit(2.0**53)) * F.lit(groups)))
    sizes = grouped.groupBy(shard_col, "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(shard_col, "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy(shard_col, "_group").orderBy("_order", key_col)
    numbered = grouped.withColumn("_row", F.row_number().over(within)).join(begins, [shard_col, "_group"])
    return numbered.select(*columns_of(df), (F.col("_begin") + F.col("_row") - 1).alias(slot_col))


def write_shards(sharded: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write one folder of Parquet files for each shard; a shard's files come from many tasks."""
    sharded.write.partitionBy(shard_col).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 40 equal ones, its slot there, and its shard among 41.

    The document's id and the number of shards decide alone. A null text has no bytes.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return number_slots(placed, "shard", "doc_id", n_rows=docs.count()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
