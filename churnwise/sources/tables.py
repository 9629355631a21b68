"""Readers for the Parquet and CSV tables the jobs use."""

from __future__ import annotations

import os
import threading
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.missing import null_if_marker
from churnwise.sources.records import read_csv_text
from churnwise.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    The declared schema keeps column types fixed; filters and projections
    applied later are pushed into the Parquet scan by the optimizer.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` with the columns and types that it is stored with."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """A value that changes whenever a file of the table is added, removed or written again.

    It comes from the files' names, sizes and modification times; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(folder, name))
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    return tuple(files.agg(F.count("*"), F.sum("file")).first())


_cached: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}
_cache_lock = threading.Lock()


def cached_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table read once per application and kept for later reports, until its files change.

    While it is kept, Spark also takes it from there wherever another plan reads the same table. Blocks
    stay in executor memory and spill to disk under pressure; a lost executor's blocks are rebuilt from
    the Parquet scan. Release them with :func:`release_tables`.
    """
    key = (spark.sparkContext.applicationId, table_path(folder, name))
    version = table_version(spark, folder, name)
    with _cache_lock:
        if key in _cached and _cached[key][0] != version:
            _cached.pop(key)[1].unpersist()
        if key not in _cached:
            _cached[key] = version, read_table(spark, folder, name).persist(StorageLevel.MEMORY_AND_DISK)
        return _cached[key][1]


def release_tables(spark: SparkSession) -> int:
    """Unpersist every table that this application keeps; returns how many were released."""
    app = spark.sparkContext.applicationId
    with _cache_lock:
        keys = [k for k in _cached if k[0] == app]
        for k in keys:
            _cached.pop(k)[1].unpersist()
    return len(keys)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files, treating the usual missing markers as NULL.

    CSV readers accept one null token only, so every field is read as text,
    markers become NULL, and values are converted with ``try_cast``: a bad
    value becomes NULL instead of failing the job. Without a schema, each
    column takes the narrowest of bigint, double, boolean and string that
    holds all of its non-null values, found in one aggregate pass.

    Quoted values may hold line breaks; large files are read by many tasks all the same.
    """
    raw = read_csv_text(spark, path)
    text = raw.select([null_if_marker(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is None:
        schema = _infer_types(text)
    return text.select([
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")).alias(f.name)
        for f in schema.fields
    ])


def import_csv_tables(spark: SparkSession, csv_folder: str, folder: str, names: Sequence[str]) -> None:
    """Store ``<csv_folder>/<name>.csv`` of each name as a table in ``folder``, which every job can then read.

    Nothing is stored unless all of them exist.
    """
    tables = {name: read_csv_table(spark, os.path.join(csv_folder, f"{name}.csv"), SCHEMAS.get(name)) for name in names}
    for name, table in tables.items():
        table.write.parquet(table_path(folder, name))


_CANDIDATES = (("bigint", T.LongType()), ("double", T.DoubleType()), ("boolean", T.BooleanType()))


def _infer_types(text: DataFrame) -> T.StructType:
    checks = []
    for c in text.columns:
        checks.append(F.count(F.col(c)).alias(f"{c}__n"))
        for name, _ in _CANDIDATES:
            checks.append(F.count(F.expr(f"try_cast(`{c}` AS {name})")).alias(f"{c}__{name}"))
    counts = text.agg(*checks).first().asDict()
    fields = []
    for c in text.columns:
        chosen: T.DataType = T.StringType()
        for name, dtype in _CANDIDATES:
            if counts[f"{c}__n"] > 0 and counts[f"{c}__{name}"] == counts[f"{c}__n"]:
                chosen = dtype
                break
        fields.append(T.StructField(c, chosen, True))
    return T.StructType(fields)
