"""Exact top-k search by inner product, found through histograms of all scores.

Every query is scored against every row. The k-th highest score of a query is
located without sorting or moving the scores: tasks count them in bins, the
summed histogram shows which bin holds the k-th, and the next round counts only
that bin, more finely, until it is one score wide. A last pass keeps what
reaches the k-th score, and ties go to the smallest id.

Vectors are never shuffled. Queries are taken in blocks of bounded size, each
sent to the tasks that read the rows, so any number of queries works.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.shipping import map_batches

#: Components become whole numbers after scaling by this.
SCALE = 256
#: Queries handled at once.
QUERY_BLOCK = 4096
BINS = 1024

_SCORES_AT_ONCE = 1 << 21
_RESULT = "query long, vec_id long, score long"


def top_k(rows: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each query, apart from the row of the query's own id.

    Both frames have ids and vectors. Components are scaled and rounded down to whole numbers, and a
    score is their exact inner product; of vectors of unequal length, the shorter counts as padded
    with zeros. Rows with a null id, a null vector, or a null or non-finite component take no part.
    Repeated rows are found as often as they occur; a query whose id repeats counts once, with its least vector.
    Returns ``query``, ``rank`` (from 1), ``vec_id`` and ``score``; all rows where there are fewer than k.
    """
    rows, queries = (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                     .where(F.col(id_col).isNotNull()) for df in (rows, queries))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    queries = queries.where(sound)  # before they are cut into blocks, so that an id's unsound copy never hides a sound one
    longest = _longest(rows)
    found = [rows.sparkSession.createDataFrame([], _RESULT)]
    last = None
    while True:
        block = queries if last is None else queries.where(F.col("id") > last)
        table = block.orderBy("id", "vector").limit(QUERY_BLOCK).toArrow()
        if not table.num_rows:
            break
        last = table["id"][-1].as_py()
        batch = table.combine_chunks().to_batches()[0]
        ids, vectors = _vectors(batch)
        ids, once = np.unique(ids, return_index=True)
        if len(ids):
            found.append(_search(rows, ids, vectors[once], longest, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-scoring embeddings for each embedding whose id is divisible by 50."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(rows, rows.where(F.col("vec_id") % 50 == 0), 5).withColumnRenamed("query", "query_id")


def _vectors(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors of the rows that take part, cut or padded to ``width``."""
    lists = batch.column(1)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(lists.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    good = np.bincount(row[~np.isfinite(values)], minlength=len(lengths)) == 0
    good &= lists.is_valid().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    vectors = np.zeros((len(lengths), width))
    inside = (column < width) & good[row]
    vectors[row[inside], column[inside]] = np.floor(values[inside] * SCALE)
    return batch.column(0).to_numpy(zero_copy_only=False)[good], vectors[good]


def _longest(rows: DataFrame) -> float:
    """The largest length of any row's whole-number vector."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = max((float(np.linalg.norm(_vectors(b)[1], axis=1).max(initial=0)) for b in batches), default=0.0)
        yield pa.RecordBatch.from_arrays([pa.array([top])], ["longest"])

    return map_batches(rows, measure, "longest double").agg(F.max("longest")).first()[0] or 0.0


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row ids, scores by query and row, and a mask without each query's own row."""
    step = max(1, _SCORES_AT_ONCE // len(ids))
    reach = np.abs(queries).max(initial=0) * max(1, queries.shape[1])
    for batch in batches:
        row_ids, vectors = _vectors(batch, queries.shape[1])
        # Doubles hold every whole number up to 2**53; beyond it, 64-bit integers are exact but slower.
        exact = reach * np.abs(vectors).max(initial=0) < 2.0**53
        for at in range(0, len(row_ids), step):
            some = vectors[at:at + step]
            scores = (queries @ some.T).astype(np.int64) if exact else queries.astype(np.int64) @ some.T.astype(np.int64)
            yield row_ids[at:at + step], scores, ids[:, None] != row_ids[at:at + step]


def _search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> DataFrame:
    """Rows that can be among the k best of each query of one block; a few too many where scores tie."""
    reach = np.ceil(np.linalg.norm(queries, axis=1) * longest).astype(np.int64) + 1
    low, high, width = -reach, reach, np.maximum(1, -(-2 * reach // BINS))
    wanted = np.full(len(ids), k)
    while True:
        counts = map_batches(rows, _histogram(ids, queries, low, high, width, k), "query int, bin int, n long")
        above = Window.partitionBy("query").orderBy(F.desc("bin"))
        summed = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("above", F.sum("n").over(above) - F.col("n"))
        limits = rows.sparkSession.createDataFrame(pa.table({"query": pa.array(np.arange(len(ids)), pa.int32()), "wanted": wanted}))
        kth = summed.join(F.broadcast(limits), "query").where((F.col("above") < F.col("wanted")) & (
            F.col("above") + F.col("n") >= F.col("wanted"))).select("query", "bin", "above").toArrow()
        at, bins = kth["query"].to_numpy(), kth["bin"].to_numpy()
        # A query with fewer than k rows has no k-th score, and its range stays open below.
        short = np.ones(len(ids), bool)
        short[at] = False
        low[at] += bins * width[at]
        high[at] = np.minimum(high[at], low[at] + width[at])
        wanted[at] -= kth["above"].to_numpy()
        if (width[~short] == 1).all():
            return map_batches(rows, _reaching(ids, queries, low, k), _RESULT)
        width = np.where(short, width, np.maximum(1, -(-width // BINS)))


def _histogram(ids: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray,
               width: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts each query's scores from ``low`` to below ``high`` in bins.

    Bins below the one with the task's own k-th highest score cannot hold the k-th of all, so they stay.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ids), BINS), np.int64)
        offset = np.arange(len(ids))[:, None] * BINS
        for _, scores, others in _scores(batches, ids, queries):
            bins = (scores - low[:, None]) // width[:, None]
            inside = others & (bins >= 0) & (scores < high[:, None])
            total += np.bincount((bins + offset)[inside], minlength=total.size).reshape(total.shape)
        above = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        query, bins = np.nonzero((total > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(bins, pa.int32()), pa.array(total[query, bins])],
                                         ["query", "bin", "n"])

    return count


def _reaching(ids: np.ndarray, queries: np.ndarray, kth: np.ndarray,
              k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps rows whose score reaches the query's k-th; of a task's ties, the k smallest ids are enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for row_ids, scores, others in _scores(batches, ids, queries):
            query, row = np.nonzero(others & (scores >= kth[:, None]))
            best = [np.concatenate(x) for x in zip(best, (query, row_ids[row], scores[query, row]))]
            order = np.lexsort((best[1], -best[2], best[0]))
            query = best[0][order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = [x[order][place < k] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]], pa.int64()), pa.array(best[1]), pa.array(best[2])],
                                         ["query", "vec_id", "score"])

    return keep
