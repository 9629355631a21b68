"""Turn raw documents into a training corpus of token ids, in five stages.

Each stage takes (spark, docs, folder), works on every document that the stage
before it kept, and returns a DataFrame. ``run`` writes each stage's result as
Parquet under the cluster's shared folder and hands what it reads back to the
next, so a lost executor never repeats more than one stage. All stages but the
last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import encode_text, read_ranks
from churnwise.llm.language import keep_identified
from churnwise.llm.mixing import mix_documents
from churnwise.llm.near_duplicates import keep_one_of_each
from churnwise.llm.quality import keep_good
from churnwise.session import run_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, taught by the folder's ``labels``, finds good."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of scarce languages repeated, so that languages meet their target weights."""
    return mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit integers) and their number."""
    encoded = docs.select("doc_id", "lang", "source", encode_text(F.col("text"), read_ranks()).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("language identification", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_languages),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
