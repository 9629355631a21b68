"""Preparation jobs over the customer tables: cleaning, profiling, coding, folds, label summaries.

Each job reads a folder of tables and returns a DataFrame. The DuckDB
statements beside them state the same results, column by column, and are
used by the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import encoding, folds, metrics, profiling
from churnwise.session import run_dir
from churnwise.sources.customers import CLEAN_SCORING_CTE, CLEAN_TRAINING_CTE, cleaned_scoring, cleaned_training
from churnwise.sources.schemas import CATEGORY_COLUMNS, CHURN_SCORING, CHURN_TRAINING, ID_COLUMN, LABEL_COLUMN
from churnwise.sources.tables import import_csv_tables, read_table, stored_table

_FEATURES = [f.name for f in CHURN_TRAINING.fields if f.name not in (ID_COLUMN, LABEL_COLUMN)]


def _write_quarantine(spark: SparkSession, cleaned, job: str, out_dir: str | None) -> str:
    path = out_dir or os.path.join(run_dir(spark, job), "quarantine")
    cleaned.quarantined_rows().write.mode("overwrite").parquet(path)
    return path


CLEAN_TRAINING_CUSTOMERS_SQL = f"WITH {CLEAN_TRAINING_CTE}\nSELECT * FROM clean_training"


def clean_training_customers(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Labelled customers with missing markers as NULL, one row per customer; conflicts quarantined.

    The quarantined customers' rows, with the reason, are written as Parquet
    to ``quarantine_dir`` (default: a new folder under the shared folder).
    """
    cleaned = cleaned_training(spark, folder)
    _write_quarantine(spark, cleaned, "clean_training_customers", quarantine_dir)
    return cleaned.clean


CLEAN_SCORING_CUSTOMERS_SQL = f"WITH {CLEAN_SCORING_CTE}\nSELECT * FROM clean_scoring"


def clean_scoring_customers(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Customers to score, cleaned like the labelled ones; unseen categories are kept."""
    cleaned = cleaned_scoring(spark, folder)
    _write_quarantine(spark, cleaned, "clean_scoring_customers", quarantine_dir)
    return cleaned.clean


def import_customer_csv(spark: SparkSession, csv_folder: str, out_dir: str | None = None) -> DataFrame:
    """Import the exports ``churn_training.csv`` and ``churn_scoring.csv``, each a headed file or a folder of them.

    Both are stored in ``out_dir`` (default: a new folder under the shared folder) as typed tables that
    every other job can read; if one export is missing, neither is. Returns their records with the
    dataset that each belongs to, ``train`` or ``score``. Missing markers become NULL, other values stay as they are.
    """
    out_dir = out_dir or run_dir(spark, "import_customer_csv")
    import_csv_tables(spark, csv_folder, out_dir, ["churn_training", "churn_scoring"])
    train, score = (read_table(spark, out_dir, name) for name in ("churn_training", "churn_scoring"))
    return train.select(F.lit("train").alias("dataset"), "*").unionByName(
        score.select(F.lit("score").alias("dataset"), "*"), allowMissingColumns=True)


TABLE_SHAPE_SQL = f"""
SELECT 'churn_training' AS table_name, count(*) AS rows, CAST({len(CHURN_TRAINING.fields)} AS INTEGER) AS columns,
       CAST({len(CHURN_TRAINING.fields) - 2} AS INTEGER) AS features FROM churn_training
UNION ALL
SELECT 'churn_scoring', count(*), CAST({len(CHURN_SCORING.fields)} AS INTEGER),
       CAST({len(CHURN_SCORING.fields) - 1} AS INTEGER) FROM churn_scoring"""


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and features of the training and scoring tables as stored."""
    return profiling.table_shape(stored_table(spark, folder, "churn_training"), "churn_training").unionByName(
        profiling.table_shape(stored_table(spark, folder, "churn_scoring"), "churn_scoring"))


COLUMN_ROLES_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       CASE column_name WHEN 'customer_id' THEN 'id' WHEN 'churn' THEN 'label' ELSE 'feature' END AS role,
       column_name NOT IN ('customer_id', 'churn') AND data_type = 'VARCHAR' AS categorical
FROM information_schema.columns WHERE table_name = 'churn_training'"""


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier, label and features of the training table, with the categorical features marked."""
    return profiling.column_roles(spark, stored_table(spark, folder, "churn_training").schema)


CONSTANT_COLUMNS_SQL = f"WITH {CLEAN_TRAINING_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(DISTINCT {c}) <= 1 AS constant "
    f"FROM clean_training" for c in _FEATURES)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training features with at most one distinct non-null value."""
    return profiling.constant_columns(cleaned_training(spark, folder).clean)


def _null_rows_sql(table: str, schema, cte_name: str) -> str:
    cols = [f.name for f in schema.fields]
    per = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS null_share "
        f"FROM {cte_name}" for c in cols)
    total_nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    total = (f"SELECT '{table}', '*', count(*), CAST({total_nulls} AS BIGINT), "
             f"CASE WHEN count(*) = 0 THEN NULL ELSE ({total_nulls}) / (count(*) * {len(cols)}) END FROM {cte_name}")
    return per + "\nUNION ALL\n" + total


NULL_PROFILE_SQL = (f"WITH {CLEAN_TRAINING_CTE},\n{CLEAN_SCORING_CTE}\n"
                    + _null_rows_sql("churn_training", CHURN_TRAINING, "clean_training") + "\nUNION ALL\n"
                    + _null_rows_sql("churn_scoring", CHURN_SCORING, "clean_scoring"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column and in total for both cleaned tables."""
    return profiling.null_profile(cleaned_training(spark, folder).clean, "churn_training").unionByName(
        profiling.null_profile(cleaned_scoring(spark, folder).clean, "churn_scoring"))


MISSING_SHARE_COMPARISON_SQL = (
    f"WITH {CLEAN_TRAINING_CTE},\n{CLEAN_SCORING_CTE}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, t.s AS train_share, s.s AS score_share, s.s - t.s AS share_gap FROM "
        f"(SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS s "
        f"FROM clean_training) t, "
        f"(SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS s "
        f"FROM clean_scoring) s"
        for c in _FEATURES))


def missing_share_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's missing share in training against scoring customers."""
    train = profiling.null_profile(cleaned_training(spark, folder).clean, "churn_training")
    score = profiling.null_profile(cleaned_scoring(spark, folder).clean, "churn_scoring")
    return profiling.missing_share_comparison(train, score)


def coded_columns(train: DataFrame) -> list[str]:
    """Categorical training features that are not constant: the columns the vocabulary covers."""
    constant = set(profiling.constant_column_names(train))
    return [c for c in profiling.categorical_columns(train) if c not in constant]


_VOCAB_CTE = ",\nvocabulary AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT coalesce({c}, 'nan') AS category FROM clean_training) "
    f"WHERE (SELECT count(DISTINCT {c}) FROM clean_training) > 1" for c in CATEGORY_COLUMNS) + ")"

CATEGORY_VOCABULARY_SQL = f"WITH {CLEAN_TRAINING_CTE}{_VOCAB_CTE}\nSELECT * FROM vocabulary"


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of each categorical feature's training categories in code-point order."""
    train = cleaned_training(spark, folder).clean
    return encoding.category_vocabulary(train, coded_columns(train))


_ENCODED_CTE = _VOCAB_CTE + ",\nencoded AS (\n" + "\nUNION ALL\n".join(
    f"SELECT s.customer_id, '{c}' AS column_name, coalesce(s.{c}, 'nan') AS category, "
    f"CAST(coalesce(v.code, -1) AS INTEGER) AS code FROM clean_scoring s LEFT JOIN vocabulary v "
    f"ON v.column_name = '{c}' AND v.category = coalesce(s.{c}, 'nan') "
    f"WHERE '{c}' IN (SELECT column_name FROM vocabulary)" for c in CATEGORY_COLUMNS) + ")"

ENCODE_SCORING_CATEGORIES_SQL = f"WITH {CLEAN_TRAINING_CTE},\n{CLEAN_SCORING_CTE}{_ENCODED_CTE}\nSELECT * FROM encoded"


def encode_scoring_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring customers' categories with their training codes, -1 where unseen."""
    train = cleaned_training(spark, folder).clean
    cols = coded_columns(train)
    vocab = encoding.category_vocabulary(train, cols)
    return encoding.encode_long(cleaned_scoring(spark, folder).clean, vocab, cols)


UNSEEN_CATEGORY_REPORT_SQL = f"""WITH {CLEAN_TRAINING_CTE},
{CLEAN_SCORING_CTE}{_ENCODED_CTE}
SELECT column_name, category, count(*) AS scoring_customers,
       count(*) / (SELECT count(*) FROM clean_scoring) AS share
FROM encoded WHERE code = -1 GROUP BY column_name, category"""


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring category values training never saw, with how many scoring customers hold each."""
    train = cleaned_training(spark, folder).clean
    cols = coded_columns(train)
    vocab = encoding.category_vocabulary(train, cols)
    scoring = cleaned_scoring(spark, folder).clean
    return encoding.unseen_categories(encoding.encode_long(scoring, vocab, cols), scoring)


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded folds of the labelled customers that keep the churn ratio."""
    return folds.stratified_folds(cleaned_training(spark, folder).clean, k, seed)


CHURN_BASE_RATE_SQL = f"""WITH {CLEAN_TRAINING_CTE}
SELECT count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churners,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE churn = 1) / count(*) END AS churn_rate
FROM clean_training"""


def churn_base_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of churners among labelled customers: the churn rate and a no-skill model's precision."""
    return metrics.base_rate(cleaned_training(spark, folder).clean)


def class_distribution(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage per 0/1 class, named Active and Churned, keyed by class.

    Rows without a class count towards the whole but have no row of their own.
    """
    total = df.select(F.count("*")).scalar()
    counts = df.groupBy(F.col(col).cast("int").alias("class")).agg(F.count("*").alias("customers"))
    name = F.when(F.col("class") == 0, "Active").when(F.col("class") == 1, "Churned")
    return counts.filter(F.col("class").isNotNull()).select("class", name.alias("class_name"), "customers",
                         (F.lit(100.0) * F.col("customers") / total).alias("pct"))


LABEL_DISTRIBUTION_SQL = f"""WITH {CLEAN_TRAINING_CTE}
SELECT churn AS class, CASE churn WHEN 0 THEN 'Active' WHEN 1 THEN 'Churned' END AS class_name,
       count(*) AS customers, 100.0 * count(*) / (SELECT count(*) FROM clean_training) AS pct
FROM clean_training GROUP BY churn"""


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of active and churned labelled customers."""
    return class_distribution(cleaned_training(spark, folder).clean, LABEL_COLUMN)


def driver_bands(df: DataFrame) -> DataFrame:
    """(driver, band, churn) rows for the three stated churn drivers."""
    complaints = F.col("unresolved_complaint_count")
    decline = F.col("balance_decline_percentage")
    logins = F.col("total_digital_logins")
    complaint_band = F.when(complaints >= 3, "3+").otherwise(complaints.cast("string"))
    decline_band = (F.when(decline.isNull(), "missing").when(decline <= 0, "up_or_flat")
                    .when(decline <= 15, "0-15").otherwise(">15"))
    login_band = (F.when(logins < 10, "0-9").when(logins < 20, "10-19").when(logins < 40, "20-39")
                  .otherwise("40+"))
    pairs = F.array(
        F.struct(F.lit("unresolved_complaint_count").alias("driver"), complaint_band.alias("band")),
        F.struct(F.lit("balance_decline_percentage").alias("driver"), decline_band.alias("band")),
        F.struct(F.lit("total_digital_logins").alias("driver"), login_band.alias("band")))
    return df.select(F.explode(pairs).alias("p"), "churn").select("p.driver", "p.band", "churn")


CHURN_RATE_BY_BAND_SQL = f"""WITH {CLEAN_TRAINING_CTE},
bands AS (
  SELECT 'unresolved_complaint_count' AS driver,
         CASE WHEN unresolved_complaint_count >= 3 THEN '3+' ELSE CAST(unresolved_complaint_count AS VARCHAR) END
           AS band, churn FROM clean_training
  UNION ALL
  SELECT 'balance_decline_percentage',
         CASE WHEN balance_decline_percentage IS NULL THEN 'missing' WHEN balance_decline_percentage <= 0
              THEN 'up_or_flat' WHEN balance_decline_percentage <= 15 THEN '0-15' ELSE '>15' END, churn
  FROM clean_training
  UNION ALL
  SELECT 'total_digital_logins',
         CASE WHEN total_digital_logins < 10 THEN '0-9' WHEN total_digital_logins < 20 THEN '10-19'
              WHEN total_digital_logins < 40 THEN '20-39' ELSE '40+' END, churn FROM clean_training)
SELECT driver, band, count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churners,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM bands WHERE band IS NOT NULL GROUP BY driver, band"""


def churn_rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per band of open complaints, balance decline and digital logins."""
    bands = driver_bands(cleaned_training(spark, folder).clean).filter(F.col("band").isNotNull())
    return bands.groupBy("driver", "band").agg(
        F.count("*").alias("customers"), F.count_if(F.col("churn") == 1).alias("churners")) \
        .withColumn("churn_rate", F.col("churners") / F.col("customers"))
