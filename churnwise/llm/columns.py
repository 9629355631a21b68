"""Select all columns of a frame, whatever characters their names have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def columns_of(df: DataFrame) -> list[Column]:
    """The columns of ``df`` in order, to select beside others."""
    return [df[f"`{name.replace('`', '``')}`"] for name in df.columns]
