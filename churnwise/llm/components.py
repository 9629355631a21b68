"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge, with the smallest node of its component: ``node``, ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeats and loops do not
    matter. Every round hangs the neighbours of each node onto the smallest among them, first the
    larger and then the smaller ones, until each component is a star. The rounds grow with the
    logarithm of a component's width, and each is checkpointed.
    """
    shared_dir(edges.sparkSession)
    links = _downward(edges).checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _downward(larger)
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _downward(smaller.unionAll(least.select("a", F.col("m").alias("b")))).checkpoint()
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("b", "b"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
