"""Declared schemas of the tables the jobs read.

Reading with a declared schema keeps types stable whatever the files hold and
lets the scan fail early on a type mismatch instead of silently re-inferring.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen text categories of the customer snapshot.
CATEGORY_COLUMNS = (
    "gender", "education", "marital_status", "occupation", "income_band", "city_tier", "region",
    "preferred_language", "customer_segment", "branch_code", "kyc_status", "onboarding_channel",
    "account_type", "card_tier", "loan_type",
)

# Column order and types of the customer snapshot, without the label.
_CUSTOMER_FIELDS = (
    ("customer_id", T.LongType()), ("gender", T.StringType()), ("age", T.LongType()),
    ("education", T.StringType()), ("marital_status", T.StringType()), ("occupation", T.StringType()),
    ("income_band", T.StringType()), ("annual_income", T.DoubleType()), ("dependents_count", T.LongType()),
    ("city_tier", T.StringType()), ("region", T.StringType()), ("preferred_language", T.StringType()),
    ("customer_segment", T.StringType()), ("tenure_months", T.LongType()), ("branch_code", T.StringType()),
    ("kyc_status", T.StringType()), ("onboarding_channel", T.StringType()), ("account_type", T.StringType()),
    ("products_held", T.LongType()), ("avg_monthly_balance", T.DoubleType()),
    ("balance_decline_percentage", T.DoubleType()), ("total_trans_count", T.LongType()),
    ("total_trans_amount", T.DoubleType()), ("cash_withdrawal_count", T.LongType()),
    ("upi_trans_count", T.LongType()), ("card_tier", T.StringType()), ("credit_card_flag", T.IntegerType()),
    ("credit_utilization_pct", T.DoubleType()), ("loan_type", T.StringType()),
    ("active_loans_count", T.LongType()), ("emi_payment_delay_count", T.LongType()),
    ("total_digital_logins", T.LongType()), ("mobile_app_sessions", T.LongType()),
    ("days_since_last_login", T.LongType()), ("app_rating_given", T.DoubleType()),
    ("complaint_count", T.LongType()), ("unresolved_complaint_count", T.LongType()),
    ("escalation_count", T.LongType()), ("avg_resolution_days", T.DoubleType()),
    ("relationship_manager_interaction_count", T.LongType()), ("campaign_response_count", T.LongType()),
    ("offers_redeemed_count", T.LongType()), ("days_since_last_contact", T.LongType()),
)

ID_COLUMN = "customer_id"
LABEL_COLUMN = "churn"

CHURN_SCORING = T.StructType([T.StructField(n, t, True) for n, t in _CUSTOMER_FIELDS])
CHURN_TRAINING = T.StructType(list(CHURN_SCORING.fields) + [T.StructField(LABEL_COLUMN, T.IntegerType(), True)])

SCORE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("fold", T.IntegerType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("churn_probability", T.DoubleType(), True),
    T.StructField("churn_prediction", T.IntegerType(), True),
    T.StructField("error_message", T.StringType(), True),
])

MODEL_RUNS = T.StructType([
    T.StructField("model_version", T.StringType(), True),
    T.StructField("algorithm", T.StringType(), True),
    T.StructField("trained_at", T.TimestampType(), True),
    T.StructField("n_trees", T.IntegerType(), True),
    T.StructField("max_depth", T.IntegerType(), True),
    T.StructField("learning_rate", T.DoubleType(), True),
    T.StructField("random_state", T.IntegerType(), True),
    T.StructField("cv_folds", T.IntegerType(), True),
    T.StructField("feature_importance", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType(), True),
        T.StructField("importance", T.DoubleType(), True),
    ])), True),
])

FEATURE_CATALOG = T.StructType([
    T.StructField("feature", T.StringType(), True),
    T.StructField("display_name", T.StringType(), True),
    T.StructField("subject_area", T.StringType(), True),
    T.StructField("value_kind", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
])

SCHEMAS = {
    "churn_training": CHURN_TRAINING,
    "churn_scoring": CHURN_SCORING,
    "score_events": SCORE_EVENTS,
    "model_runs": MODEL_RUNS,
    "feature_catalog": FEATURE_CATALOG,
}
