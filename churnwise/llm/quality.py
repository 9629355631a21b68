"""Score documents for quality with word vectors and a small neural network.

Word vectors come from random indexing: every token has a fixed sparse random
vector, and a token's word vector sums those of its neighbours over the whole
corpus. Tokens are hashed into a fixed number of rows, so the vectors are a
small matrix however large the corpus is, and each task adds up its own copy.

A document's input is the mean and spread of its tokens' word vectors, how
alike neighbouring ones are, and the logarithm of its length. A two-layer network, fitted on labelled documents,
scores it, and a temperature fitted on documents that training has not seen
turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.shipping import column_function, map_batches

#: Rows of the word-vector matrix; tokens share a row when their hashes do.
ROWS = 1 << 14
DIMENSIONS = 24
#: Neighbours on either side that make up a token's context.
REACH = 2
#: Labelled documents that the network is fitted on, at most.
MAX_LABELLED = 20_000
HIDDEN = 32

_INPUTS = 2 * DIMENSIONS + 2

# Tokens are runs of letters and digits, or runs of other visible characters.
_TOKEN = (tb.NON_SPACE + tb.WORD).astype(np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the scaling of inputs, both layers' weights, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """The calibrated probability of good quality for each row of pooled inputs."""
        score = _forward(self.layers, (inputs - self.centre) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One unit vector for each row of hashed tokens, from the contexts in all of ``docs``."""
    index = _index_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS, ROWS))
        for batch in batches:
            for part in tb.slices(batch.column(0)):
                row, offsets = _token_rows(part)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                near = np.zeros((len(row), DIMENSIONS), np.int16)
                for step in range(1, REACH + 1):
                    same = (text[step:] == text[:-step])[:, None]
                    near[step:] += index[row[:-step]] * same
                    near[:-step] += index[row[step:]] * same
                for k in range(DIMENSIONS):
                    total[k] += np.bincount(row, near[:, k], ROWS)
        held = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), *(pa.array(total[k, held].astype(np.int64)) for k in range(DIMENSIONS))],
            names=["row", *(f"v{k}" for k in range(DIMENSIONS))])

    columns = [f"v{k}" for k in range(DIMENSIONS)]
    sums = map_batches(docs.select(text_col), contexts, "row int, " + ", ".join(f"{c} long" for c in columns))
    table = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    if table.num_rows:
        vectors[table["row"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors


def fit_quality(docs: DataFrame, labelled: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit a model on all of ``docs`` and the labels (0 or 1) of ``labelled``, which go by key.

    At most ``max_labelled`` labels are used, picked by hash of the key. Null labels are ignored.
    Without labels of both kinds every score is the share of good ones, or 0.5 without any.
    """
    vectors = word_vectors(docs, text_col)
    labels = labelled.where(F.col(label_col).isNotNull()).select(key_col, F.col(label_col).cast("int").alias("_label"))
    sample = labels.orderBy(F.xxhash64(key_col), key_col).limit(max_labelled)
    table = (docs.select(key_col, text_col).join(F.broadcast(sample), key_col)
             .select(key_col, "_label", column_function(_pooler(vectors), "array<float>")(F.col(text_col)).alias("inputs"))
             .toArrow())
    label = table["_label"].to_numpy().astype(np.float64)
    if len(set(label)) < 2:
        share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
        layers = (np.zeros((_INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share)))
        return QualityModel(vectors, np.zeros(_INPUTS), np.ones(_INPUTS), layers, 1.0)
    order = np.argsort(table[key_col].to_numpy(), kind="stable")
    inputs = np.stack(table["inputs"].to_numpy())[order].astype(np.float64)
    return _train(vectors, inputs, label[order])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that each text is good; null texts count as empty, which have a score too."""
    pool = _pooler(model.vectors)

    def score(column: pa.Array) -> pa.Array:
        rows = pool(column)
        inputs = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.float64)
        return pa.array(model.probability(inputs), pa.float64())

    return column_function(_typed(score), "double")(text)


def learnable(key: Column) -> Column:
    """Whether a document may serve for learning: two thirds of all may, by checksum of the key."""
    return F.crc32(key.cast("string").cast("binary")) % 3 != 1


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least ``threshold``, with their columns as they are."""
    model = fit_quality(docs, labels.where(learnable(F.col("doc_id"))))
    return docs.where(quality_score(F.col("text"), model) >= threshold)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and prediction, learned from two thirds of the labels.

    ``held_out`` marks documents whose labels were not used. Scores depend on text alone.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.where(learnable(F.col("doc_id"))))
    scored = docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _typed(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    function.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return function


def _index_vectors() -> np.ndarray:
    """Sparse random vectors: a third of the entries are 1 or -1."""
    return np.random.default_rng(11).choice(np.array([-1, 0, 0, 0, 0, 1], np.int8), (ROWS, DIMENSIONS))


def _token_rows(part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """The matrix row of each token, and where each text's tokens begin."""
    tokens = tb.words(part, _TOKEN, tb.AS_IS)
    return (tokens.hash % np.uint64(ROWS)).astype(np.int64), tokens.offsets


def _pooler(vectors: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the pooled inputs of the network."""
    def pool(column: pa.Array) -> pa.Array:
        out = [np.zeros((0, _INPUTS), np.float32)]
        for part in tb.slices(column):
            row, offsets = _token_rows(part)
            size = np.diff(offsets)[:, None]
            seen = vectors[row]
            mean = tb.total_by_text(seen, offsets) / np.maximum(size, 1)
            square = tb.total_by_text(seen * seen, offsets) / np.maximum(size, 1)
            spread = np.sqrt(np.maximum(square - mean * mean, 0))
            alike = np.zeros(len(row), np.float32)
            alike[1:] = np.einsum("ij,ij->i", seen[1:], seen[:-1])
            alike[offsets[:-1][size[:, 0] > 0]] = 0  # a text's first token has no token before it
            near = tb.total_by_text(alike, offsets)[:, None] / np.maximum(size - 1, 1)
            out.append(np.hstack([mean, spread, near, np.log1p(size)]).astype(np.float32))
        rows = np.concatenate(out)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))

    return _typed(pool)


def _forward(layers: tuple[np.ndarray, ...], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights, bias, output, output_bias = layers
    hidden = np.maximum(inputs @ weights + bias, 0)
    return hidden, hidden @ output + output_bias


def _train(vectors: np.ndarray, inputs: np.ndarray, label: np.ndarray, epochs: int = 60, batch: int = 256) -> QualityModel:
    """Fit both layers by Adam on four fifths of the rows, and the temperature on the rest."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(label))
    held, fit = order[:len(label) // 5], order[len(label) // 5:]
    centre, scale = inputs[fit].mean(axis=0), inputs[fit].std(axis=0) + 1e-6
    scaled = (inputs - centre) / scale
    layers = [rng.normal(0, np.sqrt(2 / inputs.shape[1]), (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    step = 0
    for epoch in range(epochs):
        rate = 3e-3 * (1 - epoch / epochs)
        rows = rng.permutation(fit)
        for at in range(0, len(rows), batch):
            x, y = scaled[rows[at:at + batch]], label[rows[at:at + batch]]
            hidden, score = _forward(tuple(layers), x)
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y) / len(y)
            back = np.outer(error, layers[2]) * (hidden > 0)
            gradients = (x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum())
            step += 1
            for k, gradient in enumerate(gradients):
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
                layers[k] = layers[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, tuple(layers), 1.0)
    if not len(held):
        return model
    score = _forward(model.layers, scaled[held])[1]

    def loss(temperature: float) -> float:
        return float(np.mean(np.logaddexp(0, -(2 * label[held] - 1) * score / temperature)))

    return QualityModel(vectors, centre, scale, tuple(layers), min(np.geomspace(0.25, 16, 61), key=loss))
