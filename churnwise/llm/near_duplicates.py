"""Link documents whose word 5-grams overlap, with a MinHash forest and exact verification.

Each text has a MinHash signature for every tree of the forest: one byte for
each value, packed into a whole number whose order is that of the tree's sorted
prefix trie. Texts whose signatures begin alike stand under one node of the trie
and meet there. The prefix that they must share starts at the whole signature
and is shortened value by value. It is short enough once two texts exactly at
the threshold meet with the target probability, and the last step has also
shown that the longer prefix had found the target share of all links. Each step
compares only the groups that it changed.

Texts that meet form candidate groups. Within a group, Jaccard similarities are
exact and computed in blocks of bounded size, so a group of any size spreads
over many tasks. A block returns a row for each linked text, never its pairs.
Equal texts are compared once, through the copy with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.components import components
from churnwise.llm.shipping import column_function, ship_library
from churnwise.session import shared_dir

NGRAM = 5
THRESHOLD = 0.8
TREES = 24
SIGNATURE = 8
TARGET_RECALL = 0.995

#: N-grams and texts that one side of a comparison block holds, about.
BLOCK_NGRAMS = 400_000
BLOCK_TEXTS = 2_000

_CELLS = 1 << 22
_VERIFIED = "node long, root long, links long"


def meeting_chance(similarity: float, length: int) -> float:
    """How likely two texts are to share a signature prefix of this length in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def forest_signatures(text: Column) -> Column:
    """A struct of each text's number of distinct n-grams, ``size``, and its signature in every tree, ``trees``.

    A text of fewer than five words has one n-gram of all its words. Texts without words have none
    and stand in no tree.
    """
    factors = np.random.default_rng(3).integers(1, 1 << 63, (TREES, SIGNATURE), np.uint64) | np.uint64(1)

    def signatures(column: pa.Array) -> pa.Array:
        sizes, trees = [np.zeros(0, np.int64)], [np.zeros((0, TREES), np.int64)]
        for part in tb.slices(column):
            grams, offsets = _ngrams(part)
            full = np.flatnonzero(np.diff(offsets) > 0)
            found = np.zeros((len(offsets) - 1, TREES), np.uint64)
            if len(full):
                for tree, row in enumerate(factors):
                    packed = np.zeros(len(full), np.uint64)
                    for factor in row:
                        least = tb.mix(np.minimum.reduceat(grams * factor, offsets[:-1][full]))
                        packed = packed << np.uint64(8) | least >> np.uint64(56)
                    found[full, tree] = packed
            sizes.append(np.diff(offsets))
            trees.append(found.view(np.int64))
        size, rows = np.concatenate(sizes), np.concatenate(trees)
        ends = np.r_[0, np.cumsum(np.where(size > 0, TREES, 0))]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows[size > 0].ravel()))
        return pa.StructArray.from_arrays([pa.array(size), lists], names=["size", "trees"])

    signatures.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return column_function(signatures, "size long, trees array<long>")(text)


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL,
                      key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its class of near duplicates.

    Returns the key, ``class_id`` (the smallest key of all documents that chains of links join to this
    one), ``n_links`` (other distinct texts with a Jaccard similarity of at least ``threshold``) and
    ``n_copies`` (documents with exactly this text, itself included). Words are runs of letters and
    digits, without regard to the case of A-Z. Null texts are copies of nothing. Keys are whole
    numbers and should be unique; rows that repeat a key and text count as copies. Rows without a key
    are copies of those with one; a text that only such rows have is compared with no other.
    """
    return _classified(docs, threshold, target_recall, key_col, text_col).drop("digest")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of an earlier one: of each class, the smallest id stays.

    Of rows that repeat both id and text, one stays. Different texts that share an id are judged each
    on their own, and rows without an id go if their text is also found with one.
    """
    classified = _classified(docs, THRESHOLD, TARGET_RECALL, "doc_id", "text")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_key")
    later = classified.where(~F.col("class_id").eqNullSafe(F.col("doc_id"))).select(key, F.col("digest").alias("_digest")).distinct()
    marked = docs.withColumns({"_key": key, "_digest": F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))})
    kept = marked.join(later, ["_key", "_digest"], "left_anti")
    shared = marked.groupBy("_key").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_key")
    if shared.isEmpty():
        return kept.drop("_key", "_digest")
    # Only rows with a shared id are compared by text, so that the other texts are not shuffled for it.
    once = kept.join(shared, "_key", "left_semi").dropDuplicates(["_key", "_digest"])
    return kept.join(shared, "_key", "left_anti").unionByName(once).drop("_key", "_digest")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, links and copies of every document, by word 5-grams at a similarity of 0.8."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def _classified(docs: DataFrame, threshold: float, target_recall: float, key_col: str, text_col: str) -> DataFrame:
    """The same with each text's ``digest``, by which rows that share a key can be told apart."""
    shared_dir(docs.sparkSession)
    keyed = docs.select(F.col(key_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    signed = keyed.where(F.col("text").isNotNull()).select(
        "node", F.md5(F.col("text").cast("binary")).alias("digest"),
        forest_signatures(F.col("text")).alias("forest"))
    smallest = F.min(F.struct(F.col("node").isNull(), "node", "forest"))
    texts = signed.groupBy("digest").agg(smallest.alias("first"), F.count("*").alias("n_copies"))
    texts = texts.select("digest", "first.node", "first.forest.size", "first.forest.trees", "n_copies").checkpoint()

    linked = _links(texts, keyed, threshold, target_recall)
    classes = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (texts.select("digest", "node", "n_copies").join(links, "node", "left").join(classes, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"), "n_copies"))
    every = docs.select(key_col, F.md5(F.col(text_col).cast("binary")).alias("digest"))
    return every.join(known, "digest", "left").select(
        key_col, "digest", F.coalesce("class_id", F.col(key_col).cast("long")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))


def _ngrams(part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, and where each text's begin."""
    words = tb.words(part)
    size = np.diff(words.offsets)
    grams = tb.ngram_hashes(words.hash, NGRAM)
    text = words.text
    inside = np.flatnonzero(text[:len(grams)] == text[NGRAM - 1:]) if len(grams) else np.zeros(0, np.int64)
    short = np.flatnonzero((size > 0) & (size < NGRAM))
    # The words of a short text, combined in order
    whole = np.zeros(len(short), np.uint64)
    for k in range(NGRAM - 1):
        held = size[short] > k
        whole[held] = tb.mix(whole[held] + words.hash[words.offsets[short[held]] + k])
    owner, value = np.r_[text[inside], short], np.r_[grams[inside], whole]
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(size) + 1))


def _links(texts: DataFrame, keyed: DataFrame, threshold: float, target_recall: float) -> DataFrame:
    """Links of each text, found under ever shorter prefixes until the target recall is reached."""
    length, groups, linked, found = SIGNATURE, None, None, 0
    while True:
        before, known, found_before = groups, linked, found
        groups = changed = _groups(texts, length).checkpoint()
        if before is not None:  # a group only ever grows, so one with as many texts is the same
            changed = groups.join(before.select("component", "texts").distinct(), ["component", "texts"], "left_anti")
        linked = _verify(_blocks(changed), keyed, threshold)
        if known is not None:
            linked = linked.unionAll(known.join(changed.select("node"), "node", "left_anti"))
        linked = linked.checkpoint()
        found = linked.agg(F.sum("links")).first()[0] or 0
        if length == 1 or meeting_chance(threshold, length) >= target_recall and found_before >= target_recall * found:
            return linked
        length -= 1


def _groups(texts: DataFrame, length: int) -> DataFrame:
    """Texts that share a prefix of this length with another in some tree, and the group that such meetings join."""
    prefix = F.shiftrightunsigned("signature", 8 * (SIGNATURE - length)).alias("prefix")
    placed = texts.select("node", F.posexplode("trees").alias("tree", "signature")).select("node", "tree", prefix)
    shared = placed.groupBy("tree", "prefix").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    edges = placed.join(shared, ["tree", "prefix"]).where("node > first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    members = components(edges).join(texts.select("node", "size"), "node").checkpoint()
    return members.join(members.groupBy("component").agg(F.sum("size").alias("ngrams"), F.count("*").alias("texts")), "component")


def _blocks(groups: DataFrame) -> DataFrame:
    """Each text's place in its group's blocks of bounded size.

    Small groups are packed together; each pair of blocks of a large one is a task of its own.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    blocks = F.greatest(F.ceil(F.col("ngrams") / BLOCK_NGRAMS), F.ceil(F.col("texts") / BLOCK_TEXTS)).cast("int")
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(1 + total // BLOCK_NGRAMS))).otherwise(F.col("component"))
    return groups.withColumn("blocks", blocks).select(
        "node", "component", "blocks", pack.alias("pack"), F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))


def _verify(candidates: DataFrame, keyed: DataFrame, threshold: float) -> DataFrame:
    """Links of each candidate text: how many in a block, and the smallest text they lead to there."""
    ship_library(candidates.sparkSession)
    texts = candidates.join(keyed, "node")
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select("pack", (F.col("blocks") > 1).alias("large"), F.least("block", "other").alias("left"),
                       F.greatest("block", "other").alias("right"), "component", "node", "block", "text")
    return pairs.groupBy("pack", "large", "left", "right").applyInArrow(_comparer(threshold), _VERIFIED)


def _comparer(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        component, block = table["component"].to_numpy(), table["block"].to_numpy()
        grams, sizes = [], []
        for part in tb.slices(table["text"]):
            found, offsets = _ngrams(part)
            grams.append(found)
            sizes.append(np.diff(offsets))
        value, size = np.concatenate(grams), np.concatenate(sizes)
        begin = np.cumsum(size) - size
        left = table["left"][0].as_py()
        within = left == table["right"][0].as_py()
        order = np.lexsort((node, component))
        bounds = np.flatnonzero(np.r_[True, np.diff(component[order]) != 0, True])
        out = []
        for first, last in zip(bounds[:-1], bounds[1:]):
            rows = order[first:last]
            rows = rows[np.r_[True, np.diff(node[rows]) != 0]]  # a repeated key counts once
            one, two = (rows, rows) if within else (rows[block[rows] == left], rows[block[rows] != left])
            linked = _similar(value, begin, size, one, two, threshold)
            if within:
                np.fill_diagonal(linked, False)
            out += _linked_texts(node[one], node[two], linked, within)
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("node", "root", "links"), columns)})

    compare.__annotations__ = {"table": pa.Table, "return": pa.Table}
    return compare


def _similar(value: np.ndarray, begin: np.ndarray, size: np.ndarray, one: np.ndarray, two: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts of ``one`` and ``two`` have at least the threshold's share of n-grams in common."""
    rows = np.unique(np.r_[one, two])
    owner = np.repeat(np.arange(len(rows)), size[rows])
    at = np.arange(len(owner)) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows]) + begin[rows][owner]
    _, gram, count = np.unique(value[at], return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # an n-gram of one text adds to no overlap
    owner, gram = owner[count[gram] > 1], number[gram[count[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(one), len(two)), np.float32)
    step = max(1, _CELLS // len(rows))
    left, right = np.searchsorted(rows, one), np.searchsorted(rows, two)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, step):
        here = slice(*np.searchsorted(gram, (low, low + step)))
        held = np.zeros((len(rows), step), np.float32)
        held[owner[here], gram[here] - low] = 1
        common += held[left] @ held[right].T
    total = size[one][:, None] + size[two] - common
    return common >= threshold * total - 1e-6


def _linked_texts(one: np.ndarray, two: np.ndarray, linked: np.ndarray, within: bool) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each text with a link, the smallest text that links in this block lead to, and its number of links."""
    if not linked.any():
        return []
    some, other = linked.any(axis=1), linked.any(axis=0)
    one, two, linked = one[some], two[other], linked[np.ix_(some, other)]
    most = np.iinfo(np.int64).max
    root, before = one.copy(), None
    while before is None or (root != before).any():
        before = root
        reached = np.minimum(two, np.where(linked, root[:, None], most).min(axis=0))
        root = np.minimum(root, np.where(linked, reached, most).min(axis=1))
    found = [(one, root, linked.sum(axis=1))]
    return found if within else [*found, (two, np.minimum(two, np.where(linked, root[:, None], most).min(axis=0)), linked.sum(axis=0))]
