"""Explain a boosted-tree score by what each feature adds to it.

Every node of a tree has a value: the mean, over the training customers in it,
of the tree's share of the log-odds. A customer's way through the tree goes from
value to value, and each step is put down to the feature that it splits on. So
the steps of all trees add up to the customer's log-odds, from a baseline that
all customers share.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.schemas import ID_COLUMN


@dataclass(frozen=True)
class Trees:
    """All nodes of an ensemble, one entry each; a leaf leads to itself."""

    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    @property
    def baseline(self) -> float:
        """The log-odds before any split."""
        return float(self.value[self.roots].sum())


def read_trees(spark: SparkSession, model_path: str) -> Trees:
    """The trees of a saved ensemble of boosted classification trees, which is small at any number of customers.

    The class probability is 1 / (1 + exp(-2 s)) for the weighted sum s of the trees, so each leaf counts twice.
    """
    weight = {r[0]: r[2] for r in spark.read.parquet(f"{model_path}/treesMetadata").collect()}
    rows = sorted(spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*").collect(), key=lambda r: (r.treeID, r.id))
    at = {(r.treeID, r.id): i for i, r in enumerate(rows)}
    left, right = ([at.get((r.treeID, child), i) for i, r in enumerate(rows) for child in [r[side]]] for side in ("leftChild", "rightChild"))
    value, depth = np.zeros(len(rows)), np.zeros(len(rows), int)
    for i in range(len(rows) - 1, -1, -1):  # children have higher ids than their parent
        a, b = left[i], right[i]
        if a == i:
            value[i] = 2 * weight[rows[i].treeID] * rows[i].prediction
        else:
            value[i] = np.average([value[a], value[b]], weights=[rows[a].rawCount, rows[b].rawCount])
            depth[i] = 1 + max(depth[a], depth[b])
    split = [(r.split.featureIndex, r.split.leftCategoriesOrThreshold[0]) if left[i] != i else (0, 0.0) for i, r in enumerate(rows)]
    slot, threshold = zip(*split)
    roots = [i for (_, number), i in at.items() if number == 0]
    return Trees(np.array(roots), np.array(slot), np.array(threshold), np.array(left), np.array(right), value, int(depth.max()))


def contributions(slots: Column, trees: Trees, source: list[int]) -> Column:
    """What each feature adds to each row's log-odds, an array of ``contribution`` and ``rank``.

    ``slots`` has the model's input as an array, and ``source`` says which feature each slot comes from.
    Rank 1 is the highest contribution; of equal ones, the earlier feature comes first.
    """
    owner, features = np.array(source), max(source) + 1
    roots, slot, threshold, left, right, value, depth = astuple(trees)  # plain arrays, as workers may lack this library

    def explain(column: pa.Array) -> pa.Array:
        data = column.flatten().to_numpy().reshape(len(column), -1)
        row, added = np.arange(len(data)), np.zeros((len(data), features))
        for root in roots:
            node = np.full(len(data), root)
            for _ in range(depth):
                down = np.where(data[row, slot[node]] <= threshold[node], left[node], right[node])
                added[row, owner[slot[node]]] += value[down] - value[node]
                node = down
        rank = np.empty(added.shape, np.int32)
        np.put_along_axis(rank, np.argsort(-added, axis=1, kind="stable"), np.arange(1, features + 1, dtype=np.int32)[None], axis=1)
        pairs = pa.StructArray.from_arrays([pa.array(added.ravel()), pa.array(rank.ravel())], names=["contribution", "rank"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(data) + 1) * features, pa.int32()), pairs)

    explain.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(explain, "array<struct<contribution: double, rank: int>>")(slots)


def churn_reasons(scored: DataFrame, trees: Trees, slot_features: list[str], id_col: str = ID_COLUMN) -> DataFrame:
    """One row for each customer and feature: ``contribution``, ``rank``, ``baseline`` and ``churn_probability``.

    ``scored`` has the model's input, ``features``, and its ``churn_probability``; ``slot_features`` names
    the feature behind each slot of the input.
    """
    names = sorted(set(slot_features))
    parts = contributions(vector_to_array("features"), trees, [names.index(f) for f in slot_features])
    named = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), parts.alias("part"))
    return scored.select(id_col, "churn_probability", F.explode(named).alias("reason")).select(
        id_col, "reason.feature", "reason.part.contribution", "reason.part.rank", F.lit(trees.baseline).alias("baseline"), "churn_probability")
