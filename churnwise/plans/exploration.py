"""How well each customer feature alone separates churners from active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.running import running_totals
from churnwise.sources.customers import CLEAN_TRAINING_CTE, cleaned_training
from churnwise.sources.schemas import CHURN_TRAINING, ID_COLUMN, LABEL_COLUMN

#: Least share of a group, so that one without churners or active customers keeps the value finite.
LEAST_SHARE = 0.0001
#: Decimals that decide a rank, so that the order of a sum does not.
RANK_DECIMALS = 12


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


FEATURES = [f for f in CHURN_TRAINING.fields if f.name not in (ID_COLUMN, LABEL_COLUMN)]


def _groups_sql(field: T.StructField) -> str:
    c = field.name
    group = f"'=' || {c}" if _is_text(field) else (
        f"CASE WHEN {c} IS NOT NULL THEN CAST(10 * (rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1) // count({c}) OVER () AS VARCHAR) END")
    return f"SELECT '{c}' AS feature, {group} AS part, churn FROM clean_training"


FEATURE_INFORMATION_VALUE_SQL = f"""WITH {CLEAN_TRAINING_CTE},
placed AS ({" UNION ALL ".join(map(_groups_sql, FEATURES))}),
totals AS (SELECT count(*) FILTER (WHERE churn = 1) AS churners, count(*) FILTER (WHERE churn = 0) AS active FROM clean_training),
shares AS (
  SELECT feature, part, greatest({LEAST_SHARE}, count(*) FILTER (WHERE churn = 1) / nullif(any_value(churners), 0)) AS p,
         greatest({LEAST_SHARE}, count(*) FILTER (WHERE churn = 0) / nullif(any_value(active), 0)) AS q, any_value(churners * active) > 0 AS both_kinds
  FROM placed, totals GROUP BY feature, part),
valued AS (SELECT feature, count(*) AS groups, CASE WHEN bool_and(both_kinds) THEN sum((p - q) * ln(p / q)) END AS information_value
           FROM shares GROUP BY feature)
SELECT *, CAST(row_number() OVER (ORDER BY round(information_value, {RANK_DECIMALS}) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM valued"""


def feature_information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all features by information value over the cleaned training customers.

    A text feature's groups are its distinct values, a number feature's are tenths of its customers in
    which equal values stay together; missing values are one more group. Rows are counted by feature
    and value first, so only distinct values are ordered.
    """
    clean = cleaned_training(spark, folder).clean
    none = {True: F.lit(None).cast("string"), False: F.lit(None).cast("double")}
    cells = F.array(*[F.struct(
        F.lit(f.name).alias("feature"), F.lit(_is_text(f)).alias("is_text"),
        (F.col(f.name) if _is_text(f) else none[True]).alias("text"),
        (none[False] if _is_text(f) else F.col(f.name).cast("double")).alias("number")) for f in FEATURES])
    values = clean.select(LABEL_COLUMN, F.inline(cells)).groupBy("feature", "is_text", "text", "number").agg(
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("churners"), F.count_if(F.col(LABEL_COLUMN) == 0).alias("active"))

    numbers = values.where("number IS NOT NULL").withColumn("n", F.col("churners") + F.col("active"))
    ranked = running_totals(numbers, ["feature"], "number", ["n"], descending=False)
    tenth = F.floor((F.col("cum_n") - F.col("n")) * 10 / F.col("tot_n")).cast("string")
    parts = ranked.select("feature", tenth.alias("part"), "churners", "active").unionAll(
        values.where("number IS NULL").select("feature", F.concat(F.lit("="), "text"), "churners", "active"))
    groups = parts.groupBy("feature", "part").agg(F.sum("churners").alias("churners"), F.sum("active").alias("active"))

    totals = groups.groupBy("feature").agg(F.sum("churners").alias("all_churners"), F.sum("active").alias("all_active"))
    both_kinds = (F.col("all_churners") > 0) & (F.col("all_active") > 0)
    p, q = (F.greatest(F.try_divide(kind, f"all_{kind}"), F.lit(LEAST_SHARE)) for kind in ("churners", "active"))
    valued = groups.join(totals, "feature").groupBy("feature").agg(
        F.count("*").alias("groups"), F.sum(F.when(both_kinds, (p - q) * F.ln(p / q))).alias("information_value"))
    order = Window.orderBy(F.round("information_value", RANK_DECIMALS).desc_nulls_last(), "feature")
    return valued.withColumn("rank", F.row_number().over(order))
