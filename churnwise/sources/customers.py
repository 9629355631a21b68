"""Cleaning of the customer snapshots.

A customer table arrives with text null markers, NaN doubles, exact repeated
rows and re-extracts (one customer with several different rows). Cleaning
normalises the missing values, keeps one copy of identical rows, and
quarantines every customer whose rows still disagree, or whose label is not
0 or 1, so that each remaining customer has exactly one row.

Rows are counted by customer first, which shuffles the keys alone. Only the few
customers with several rows are compared in full: their least and greatest row
(field by field, nulls equal) are combined map-side before the shuffle, and the
customer is clean when both are the same row. All others pass through without
a shuffle, with just the columns that a job needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.missing import normalise_missing
from churnwise.sources.schemas import ID_COLUMN, LABEL_COLUMN
from churnwise.sources.tables import read_table


@dataclass
class Cleaned:
    """A cleaned table and the keys it quarantined."""

    clean: DataFrame
    quarantined: DataFrame  # key, reason
    normalised: DataFrame   # input after null normalisation, all rows

    def quarantined_rows(self) -> DataFrame:
        """Distinct normalised rows of the quarantined customers, with the reason."""
        key = self.quarantined.columns[0]
        return self.normalised.join(self.quarantined, key, "inner").dropDuplicates()


def clean_customers(df: DataFrame, key: str = ID_COLUMN, label: str | None = None) -> Cleaned:
    """Normalise missing values, collapse identical rows and quarantine conflicting keys."""
    norm = normalise_missing(df)
    cols = norm.columns
    counts = norm.groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("__n"))
    # Rows without a key stay out of the joins: plain equality of whole numbers takes a small broadcast table, null-safe a large one.
    repeated = counts.filter(F.col("__n") > 1).select("__key")
    keyed, unkeyed = norm.filter(F.col(key).isNotNull()), norm.filter(F.col(key).isNull())
    single, several = (keyed.join(repeated, F.col(key) == F.col("__key"), how) for how in ("left_anti", "left_semi"))
    several = several.unionAll(unkeyed)

    row = F.struct(*[F.col(c) for c in cols])
    agg = several.groupBy(key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    same = F.col("lo").eqNullSafe(F.col("hi"))

    def label_ok(prefix: str = "") -> Column:
        return F.lit(True) if label is None else F.coalesce(F.col(f"{prefix}{label}").isin(0, 1), F.lit(False))

    clean = single.filter(label_ok()).unionAll(
        agg.filter(same & label_ok("lo.")).select([F.col(f"lo.{c}").alias(c) for c in cols]))
    reason = F.when(~same, F.lit("conflicting_rows")).otherwise(F.lit("bad_label"))
    quarantined = single.filter(~label_ok()).select(key, F.lit("bad_label").alias("reason")).unionAll(
        agg.filter(~(same & label_ok("lo."))).select(F.col(key), reason.alias("reason")))
    return Cleaned(clean=clean, quarantined=quarantined, normalised=norm)


def cleaned_training(spark: SparkSession, folder: str) -> Cleaned:
    return clean_customers(read_table(spark, folder, "churn_training"), label=LABEL_COLUMN)


def cleaned_scoring(spark: SparkSession, folder: str) -> Cleaned:
    return clean_customers(read_table(spark, folder, "churn_scoring"))


# Reference SQL (DuckDB) for the cleaning, used to test the jobs that read the
# cleaned tables. Each constant is a list of common table expressions; the
# tests join them with a final SELECT.
def normalise_sql(schema, table: str, name: str) -> str:
    from churnwise.functions.missing import MISSING_MARKERS
    from pyspark.sql import types as T

    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {f.name} IN ({markers}) THEN NULL ELSE {f.name} END AS {f.name}")
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN CAST({f.name} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return f"{name} AS (SELECT {', '.join(cols)} FROM {table})"


def _clean_sql(schema, table: str, prefix: str, label: str | None) -> str:
    label_ok = f" AND bool_and(coalesce({label} IN (0, 1), false))" if label else ""
    return (
        normalise_sql(schema, table, f"{prefix}_norm") + ",\n"
        f"{prefix}_distinct AS (SELECT DISTINCT * FROM {prefix}_norm),\n"
        f"{prefix}_ok AS (SELECT customer_id FROM {prefix}_distinct GROUP BY customer_id "
        f"HAVING count(*) = 1{label_ok}),\n"
        f"{prefix} AS (SELECT * FROM {prefix}_distinct WHERE customer_id IN (SELECT customer_id FROM {prefix}_ok))"
    )


def _build_clean_sql():
    from churnwise.sources.schemas import CHURN_SCORING, CHURN_TRAINING

    return (_clean_sql(CHURN_TRAINING, "churn_training", "clean_training", LABEL_COLUMN),
            _clean_sql(CHURN_SCORING, "churn_scoring", "clean_scoring", None))


CLEAN_TRAINING_CTE, CLEAN_SCORING_CTE = _build_clean_sql()

CLEAN_TRAINING_SQL = f"WITH {CLEAN_TRAINING_CTE}\nSELECT * FROM clean_training"
CLEAN_SCORING_SQL = f"WITH {CLEAN_SCORING_CTE}\nSELECT * FROM clean_scoring"
