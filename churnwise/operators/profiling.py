"""Profiling of customer tables: shape, column roles, constant columns and nulls.

Each profile is one aggregation pass over the table with one expression per
column, never a job per column, so a wide table costs one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import ID_COLUMN, LABEL_COLUMN

ROLE_EXCLUDE = (ID_COLUMN, LABEL_COLUMN)


def feature_columns(df: DataFrame, exclude: Sequence[str] = ROLE_EXCLUDE) -> list[str]:
    """All columns but the identifier and the label, in table order."""
    return [c for c in df.columns if c not in exclude]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ROLE_EXCLUDE) -> list[str]:
    """String-typed features in table order."""
    return [f.name for f in df.schema.fields
            if f.name not in exclude and isinstance(f.dataType, T.StringType)]


def table_shape(df: DataFrame, table_name: str, exclude: Sequence[str] = ROLE_EXCLUDE) -> DataFrame:
    """One row: table_name, rows, columns, features (columns less id and label where present)."""
    n_features = len(feature_columns(df, exclude))
    return df.agg(F.count("*").alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"),
        F.lit(n_features).alias("features"))


def column_roles(spark: SparkSession, schema: T.StructType, id_col: str = ID_COLUMN,
                 label_col: str = LABEL_COLUMN) -> DataFrame:
    """One row per column: position, type name, role (id, label, feature) and whether it is categorical."""
    rows = []
    for i, f in enumerate(schema.fields, start=1):
        role = "id" if f.name == id_col else "label" if f.name == label_col else "feature"
        rows.append((f.name, i, f.dataType.simpleString(), role,
                     role == "feature" and isinstance(f.dataType, T.StringType)))
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, role string, "
                                       "categorical boolean")


def _as_text(df: DataFrame, c: str) -> F.Column:
    # Text form for counting distinct values across types; +0.0 folds -0.0 into 0.0 as equality does.
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (F.col(c) + F.lit(0.0)).cast("string")
    return F.col(c).cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column: column_name, distinct_values.

    The table is unpivoted to (column, value) pairs and reduced by a
    map-side combined aggregation, so low-cardinality columns shrink before
    any shuffle.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols])).alias("p")) \
        .select("p.column_name", "p.value").filter(F.col("value").isNotNull())
    values = long.select("column_name", "value").distinct()
    counted = values.groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"))


def constant_columns(df: DataFrame, exclude: Sequence[str] = ROLE_EXCLUDE) -> DataFrame:
    """Features with at most one distinct non-null value: column_name, distinct_values, constant."""
    counts = distinct_counts(df, feature_columns(df, exclude))
    return counts.withColumn("constant", F.col("distinct_values") <= 1)


def constant_column_names(df: DataFrame, exclude: Sequence[str] = ROLE_EXCLUDE) -> list[str]:
    """Names of the constant features, from one pass of min and max per column.

    A column is constant when its least and greatest non-null values agree
    (or it has none), which needs no distinct aggregation. The list is small
    and drives the schema of later steps, so it comes back to the driver.
    """
    cols = feature_columns(df, exclude)
    aggs = []
    for c in cols:
        value = _as_text(df, c) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c)
        aggs += [F.min(value).alias(f"{c}__lo"), F.max(value).alias(f"{c}__hi")]
    row = df.agg(*aggs).first().asDict()
    return [c for c in cols if row[f"{c}__lo"] is None or row[f"{c}__lo"] == row[f"{c}__hi"]]


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column and in total: table_name, column_name, rows, nulls, null_share.

    The total row has column_name '*' and share nulls / (rows x columns).
    """
    cols = df.columns
    agg = df.agg(F.count("*").alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    per_column = agg.select(F.col("__rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("p")) \
        .select(F.lit(table_name).alias("table_name"), "p.column_name", "rows", "p.nulls")
    share = F.when(F.col("rows") == 0, F.lit(None).cast("double")).otherwise(
        F.col("nulls").cast("double") / F.col("rows"))
    per_column = per_column.withColumn("null_share", share)
    total_nulls = sum((F.col(c) for c in cols), F.lit(0).cast("long"))
    cells = F.col("__rows") * F.lit(len(cols))
    total = agg.select(F.lit(table_name).alias("table_name"), F.lit("*").alias("column_name"),
                       F.col("__rows").alias("rows"), total_nulls.alias("nulls"),
                       F.when(cells == 0, F.lit(None).cast("double"))
                       .otherwise(total_nulls.cast("double") / cells).alias("null_share"))
    return per_column.unionByName(total)


def missing_share_comparison(train_profile: DataFrame, score_profile: DataFrame,
                             exclude: Sequence[str] = ROLE_EXCLUDE) -> DataFrame:
    """Per feature in both tables: train_share, score_share and their gap."""
    def shares(p, name):
        return p.filter((F.col("column_name") != "*") & ~F.col("column_name").isin(*exclude)) \
            .select("column_name", F.col("null_share").alias(name))
    joined = shares(train_profile, "train_share").join(shares(score_profile, "score_share"), "column_name")
    return joined.withColumn("share_gap", F.col("score_share") - F.col("train_share"))
