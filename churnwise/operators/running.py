"""Exact running sums over an ordered column, spread over many tasks.

A window ordered over a whole group runs in one task, so a group with most of
the rows (one model version, one label) would serialise the job. Here each
group is cut into ordered buckets at approximate quantiles of the ordering
column. Every bucket's total and first row are computed (a small table of
groups x buckets), prefix-summed into offsets, and joined back, so the
window itself only runs within one bucket. The result is exact: the
quantile cuts only decide how the work is split, never the answer.

Rows with equal ordering values always share a bucket, so ties are never
split across tasks. Where two columns order the rows, a value of the first that
many rows share gets buckets of its own, cut by the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import shared_dir

_GROUP = "__group"

#: Parts that a group's rows are dealt into when they meet the group's cuts.
_SPREAD = 256


def _bucket_of(order_col: str, cuts: str) -> Column:
    # Number of cuts strictly below the value: 0..len(cuts). Equal values share a bucket.
    return F.aggregate(F.col(cuts), F.lit(0),
                       lambda acc, cut: acc + F.when(F.col(order_col) > cut, 1).otherwise(0))


def _is_cut(order_col: str, cuts: str) -> Column:
    return F.array_contains(F.col(cuts), F.col(order_col))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str | Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = True,
    lead_cols: Sequence[str] = (),
    buckets: int | None = None,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add inclusive running sums, group totals and next-row values.

    ``df`` holds one row per (group, order value). For each column ``c`` of
    ``sum_cols`` the result has ``cum_c``, the sum of ``c`` over the rows of
    the group up to and including this one in the chosen order, and ``tot_c``,
    the group's total. For each column ``c`` of ``lead_cols`` it has
    ``next_c``, the value on the following row in that order (NULL on the
    last row) and ``has_next``.

    ``order_col`` may be several columns, compared in turn. The buckets are cut
    on ``bucket_col`` (default: the first ordering column), which must be
    numeric and never decrease along the order. A second ordering column must be numeric
    too, unless ``bucket_col`` is given. There are as many buckets as shuffle
    partitions, and 128 at least, unless ``buckets`` says otherwise.
    """
    buckets = buckets or max(128, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    group_cols = list(group_cols)
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    if not group_cols:
        df = df.withColumn(_GROUP, F.lit(0))
        keys = [_GROUP]
    else:
        keys = group_cols
    probs = [i / buckets for i in range(1, buckets)]
    cut_cols = {"__cuts": bucket_col or order_cols[0]}
    raw_bucket, last = _bucket_of(cut_cols["__cuts"], "__cuts"), buckets - 1
    if bucket_col is None and len(order_cols) > 1:
        # A frequent value is a cut itself. It sorts last in its bucket, so it can have the next ones alone.
        cut_cols["__more"] = order_cols[1]
        alone = F.when(_is_cut(order_cols[0], "__cuts"), 1 + _bucket_of(order_cols[1], "__more")).otherwise(0)
        raw_bucket, last = raw_bucket * (buckets + 1) + alone, buckets * (buckets + 1)
    cuts = df.groupBy(*keys).agg(*[F.percentile_approx(c, probs, 20 * buckets).alias(name) for name, c in cut_cols.items()])
    bucket = (F.lit(last) - raw_bucket) if descending else raw_bucket
    # Each group's cuts are repeated for every part, so a group with most of the rows still meets them in many tasks.
    cuts = cuts.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    part = F.pmod(F.xxhash64(*order_cols), F.lit(_SPREAD)).cast("int")
    placed = (df.withColumn("__part", part).join(cuts, [*keys, "__part"], "inner")
              .withColumn("__bucket", bucket).drop(*cut_cols, "__part"))

    # Totals of each bucket, and the first row of each bucket in traversal order.
    first_of = F.max_by if descending else F.min_by
    bucket_aggs = [F.sum(c).alias(f"__b_{c}") for c in sum_cols]
    if lead_cols:
        order_key = F.struct(*[F.col(c) for c in order_cols])
        bucket_aggs.append(first_of(F.struct(*[F.col(c) for c in lead_cols]), order_key).alias("__first"))
    per_bucket = placed.groupBy(*keys, "__bucket").agg(*bucket_aggs)
    ordered = Window.partitionBy(*keys).orderBy("__bucket")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = [F.coalesce(F.sum(f"__b_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols]
    offsets += [F.sum(f"__b_{c}").over(whole).alias(f"tot_{c}") for c in sum_cols]
    if lead_cols:
        offsets.append(F.lead("__first").over(ordered).alias("__next_first"))
    offsets_df = per_bucket.select(*keys, "__bucket", *offsets)

    within = Window.partitionBy(*keys, "__bucket").orderBy(
        *[F.col(c).desc() if descending else F.col(c).asc() for c in order_cols])
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = placed.join(offsets_df, keys + ["__bucket"], "inner")
    cols = [F.col(c) for c in df.columns if c != _GROUP]
    cols += [(F.col(f"__off_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in sum_cols]
    cols += [F.col(f"tot_{c}") for c in sum_cols]
    if lead_cols:
        last_in_bucket = F.lead(F.lit(1)).over(within).isNull()
        for c in lead_cols:
            cols.append(F.when(last_in_bucket, F.col(f"__next_first.{c}"))
                        .otherwise(F.lead(c).over(within)).alias(f"next_{c}"))
        cols.append(F.when(last_in_bucket, F.col("__next_first").isNotNull())
                    .otherwise(F.lit(True)).alias("has_next"))
    return out.select(*cols)


def row_numbers(df: DataFrame, group_col: str, order_col: str, number_col: str = "number") -> DataFrame:
    """Add each row's place in its group, from 0, by an ordering column of any type.

    Rows are range-partitioned on both columns whole, so however alike the values begin, each task
    sorts about the same share of them. A row's place is its index within its partition's part of the
    group plus what earlier partitions hold of it. The sorted rows are checkpointed, as those numbers
    must not change between the two readings.
    """
    shared_dir(df.sparkSession)
    # The id counts rows within a partition from the partition's number times 2**33.
    placed = (df.repartitionByRange(group_col, order_col).sortWithinPartitions(group_col, order_col)
              .withColumn("__id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("__id", 33).alias("__part")
    held = placed.groupBy(group_col, part).agg(F.min("__id").alias("__first"), F.count("*").alias("__n"))
    before = Window.partitionBy(group_col).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(group_col, "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__offset"))
    return (placed.withColumn("__part", part).join(offsets, [group_col, "__part"])
            .select(*df.columns, (F.col("__id") + F.col("__offset")).alias(number_col)))
