"""Read headed CSV files whose quoted fields may hold line breaks, with many tasks for each file.

A line break ends a record only where the quotes before it are even in number.
So the quotes of each block of a file are counted first. Their running parity
tells whether a block starts inside a field; within a block, it tells which
lines start a record. A record that runs over the end of its block is joined
with the lines that go on in the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PARSING = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record, ``record``, and whether it is the first of its file, ``is_first``.

    Line breaks within fields are kept as they are, those between records are left out, and so are
    blank lines. Files may be of any size and number.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", F.regexp_count("value", F.lit('"')).alias("quotes"))

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "block").agg(F.sum("quotes").alias("in_block"), F.max(F.col("quotes") % 2).alias("uneven"))
    inside = counted.withColumn("inside", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)) % 2)
    # A block that starts between records, or has a line with an uneven number of quotes, starts a record itself.
    starts = F.when((F.col("inside") == 0) | (F.col("uneven") == 1), F.col("block"))
    blocks = inside.select("file", "block", "inside", F.last(starts, True).over(earlier).alias("origin"))

    block = Window.partitionBy("file", "block")
    upto = block.orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("inside") + F.sum("quotes").over(upto) - F.col("quotes")
    opened = lines.join(blocks, ["file", "block"]).withColumn("opens", (before % 2 == 0).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(upto)).withColumn("last", F.sum("opens").over(block))
    # Records are numbered from the end of their block, so that the last is 0, which lines in later blocks can know.
    goes_on = F.col("number") == 0
    keyed = numbered.select(
        "file", F.when(goes_on, F.col("origin")).otherwise(F.col("block")).alias("start"),
        F.when(goes_on, 0).otherwise(F.col("last") - F.col("number")).alias("place"),
        ((F.col("block") == 0) & (F.col("number") == 1)).alias("is_first"), F.struct("block", "line", "value").alias("part"))
    whole = keyed.groupBy("file", "start", "place").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.max("is_first").alias("is_first"))
    record = F.regexp_replace(F.array_join("parts.value", "\n"), r"\r\z", "")
    return whole.select(record.alias("record"), "is_first").where("record <> ''")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All records of headed CSV files as text columns named by the header; empty fields are null.

    The files of one export must have the same header.
    """
    names = spark.read.options(header=True, escape='"').csv(path).columns
    fields = F.from_csv("record", ", ".join(f"`{name}` string" for name in names), _PARSING)
    rows = csv_records(spark, path).where("not is_first").select(fields.alias("fields"))
    return rows.select([F.col("fields").getField(name).alias(name) for name in names])
