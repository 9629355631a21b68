"""Missing-value markers and their normalisation to SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing by common CSV readers; compared exactly, case and spaces included.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
    "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_if_marker(column: Column) -> Column:
    """NULL when the text equals a missing marker, else the text byte for byte."""
    return F.when(column.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(column)


def null_if_nan(column: Column) -> Column:
    """NULL in place of a floating-point NaN."""
    return F.when(F.isnan(column), F.lit(None).cast("double")).otherwise(column)


def normalise_missing(df: DataFrame) -> DataFrame:
    """Turn marker texts and NaN floats into NULL, keeping names, order and types."""
    out = []
    for field in df.schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            column = null_if_marker(column)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            column = null_if_nan(column).cast(field.dataType)
        out.append(column.alias(field.name))
    return df.select(out)
