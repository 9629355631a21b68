"""Run the library's Python functions on executors that have no copy of the library."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(_PACKAGE)
    path = os.path.join(tempfile.mkdtemp(prefix="library-"), f"{os.path.basename(_PACKAGE)}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(_PACKAGE):
            for name in sorted(files):
                if not name.endswith(".pyc"):
                    archive.write(os.path.join(folder, name), os.path.relpath(os.path.join(folder, name), root))
    context.addPyFile(path)
    _shipped.add(context.applicationId)


def column_function(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """A column function that runs ``function`` on Arrow arrays; it must carry type hints."""
    ship_library(SparkSession.active())
    return arrow_udf(function, returns)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with the library at hand on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)
