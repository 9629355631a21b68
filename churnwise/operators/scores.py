"""Operators over the score log: deduplication, latest scores, validation, monitors.

The log holds redelivered copies (same ``event_id``), late arrivals and one
monitoring customer with a large share of all rows. Picking a latest row is a
``max`` over a struct ordered (scored_at, event_id): it is combined map-side,
ignores copies, and does not depend on arrival order, so neither copies nor
the hot customer need special handling. Sums and means over events first drop
copies with a shuffle keyed by ``event_id``, which spreads the hot customer
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES = ("backtest", "batch", "online")
_LATEST = "__latest"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_rows(df: DataFrame, keys: list[str], payload: list[str],
                order: tuple[str, str] = ("scored_at", "event_id")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (latest scored_at, then highest event_id)."""
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    fields = list(order) + [c for c in payload if c not in order]
    return (df.groupBy(*keys).agg(F.max(ordered).alias(_LATEST))
            .select(*keys, *[F.col(f"{_LATEST}.{c}").alias(c) for c in fields]))


def distinct_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id; copies of an event are identical, so any one stands for all."""
    if columns is not None:
        events = events.select(*columns)
    return events.dropDuplicates(["event_id"])


def usable(events: DataFrame) -> DataFrame:
    """Events whose scoring succeeded."""
    return events.filter(F.col("churn_probability").isNotNull())


def backtest_scores(events: DataFrame, training: DataFrame, label_col: str = "churn") -> DataFrame:
    """Out-of-fold scores joined to labels: one row per (model_version, customer_id).

    The latest usable backtest row of each pair is kept; only customers of the
    cleaned training table appear.
    """
    bt = usable(events.filter(F.col("source") == "backtest")).select(
        "model_version", "customer_id", "scored_at", "event_id", "fold", "churn_probability")
    latest = latest_rows(bt, ["model_version", "customer_id"], ["fold", "churn_probability"])
    labels = training.select("customer_id", F.col(label_col).cast("int").alias("label"))
    return latest.join(labels, "customer_id", "inner").select(
        "model_version", "customer_id", "fold", "label", F.col("churn_probability").alias("score"))


def latest_customer_scores(events: DataFrame) -> DataFrame:
    """Latest usable score of each (customer_id, model_version) and its number of distinct events."""
    rows = usable(events).select("customer_id", "model_version", "scored_at", "event_id", "source",
                                 "churn_probability", "churn_prediction")
    ordered = F.struct("scored_at", "event_id", "source", "churn_probability", "churn_prediction")
    agg = rows.groupBy("customer_id", "model_version").agg(
        F.max(ordered).alias(_LATEST), F.count_distinct("event_id").alias("n_scores"))
    return agg.select("customer_id", "model_version", *[F.col(f"{_LATEST}.{c}").alias(c) for c in (
        "event_id", "source", "scored_at", "churn_probability", "churn_prediction")], "n_scores")


def last_batch_run(events: DataFrame, keep_failed: bool = False) -> DataFrame:
    """The last batch run: one row per customer of the batch rows on the latest batch date.

    Failed rows (NULL probability) are skipped unless ``keep_failed``; the
    latest remaining row of each customer is kept.
    """
    batch = events.filter(F.col("source") == "batch").select(
        "customer_id", "scored_at", "event_id", "churn_prediction", "churn_probability", "model_version")
    # No batch row is later than the last date, so its start alone bounds the run, and the scan can prune by it.
    day = F.lit(86_400_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros(F.max("scored_at")) / day) * day)
    run = batch.filter(F.col("scored_at") >= batch.select(start).scalar())
    if not keep_failed:
        run = usable(run)
    return latest_rows(run, ["customer_id"], ["churn_prediction", "churn_probability", "model_version"])


def batch_predictions(events: DataFrame) -> DataFrame:
    """Predictions of the last batch run: customer_id, churn_prediction, churn_probability."""
    return last_batch_run(events).select("customer_id", "churn_prediction", "churn_probability")


def live_model_version(events: DataFrame) -> Column:
    """Scalar: the model version of the batch row with the latest scored_at, then highest event_id."""
    batch = events.filter(F.col("source") == "batch")
    return batch.select(F.max(F.struct("scored_at", "event_id", "model_version")).alias("m")) \
        .select(F.col("m.model_version")).scalar()


RULES = ("conflicting_copies", "failed", "out_of_range", "unknown_source", "unknown_model", "unknown_customer",
         "bad_fold", "early_arrival")


def _lookups(model_runs: DataFrame, customer_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct registered model versions, ``__mv``, and known customers, ``__cid``, so joins never multiply events."""
    return (model_runs.select(F.col("model_version").alias("__mv")).dropDuplicates(["__mv"]).withColumn("__known_model", F.lit(True)),
            customer_ids.select(F.col("customer_id").alias("__cid")).distinct().withColumn("__known_customer", F.lit(True)))


def _row_rules() -> dict[str, Column]:
    """Whether an event joined with both lookups breaks each row-level rule."""
    prob, pred, fold = F.col("churn_probability"), F.col("churn_prediction"), F.col("fold")
    flags = {
        "failed": prob.isNull(),
        "out_of_range": F.isnan(prob) | (prob < 0) | (prob > 1) | ~F.coalesce(pred.isin(0, 1), F.lit(False)),
        "unknown_source": ~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False)),
        "unknown_model": F.col("__known_model").isNull(),
        "unknown_customer": F.col("__known_customer").isNull(),
        "bad_fold": F.when(F.col("source") == "backtest", ~F.coalesce(fold.between(0, 4), F.lit(False)))
                     .otherwise(fold.isNotNull()),
        "early_arrival": F.col("ingested_at") < F.col("scored_at"),
    }
    return {name: F.coalesce(expr, F.lit(False)) for name, expr in flags.items()}


def flag_rules(events: DataFrame, model_runs: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """The event columns plus one boolean per row-level rule (all rules but conflicting_copies).

    The registry of model versions and the known customer ids are joined as
    lookup tables; both are deduplicated first, so the joins never multiply
    event rows.
    """
    versions, known = _lookups(model_runs, customer_ids)
    joined = (events.join(versions, events.model_version == F.col("__mv"), "left")
              .join(known, events.customer_id == F.col("__cid"), "left"))
    return joined.select(*[F.col(c) for c in events.columns], *[expr.alias(name) for name, expr in _row_rules().items()])


def first_broken_rule(rules=RULES) -> Column:
    """The first rule whose flag column is true, or NULL."""
    reason = F.lit(None).cast("string")
    for r in reversed(rules):
        reason = F.when(F.col(r), F.lit(r)).otherwise(reason)
    return reason


def score_event_quarantine(events: DataFrame, model_runs: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Events breaking a rule of the log, with the first broken rule and the number of stored copies.

    Rules in order: conflicting_copies, failed, out_of_range, unknown_source,
    unknown_model, unknown_customer, bad_fold, early_arrival. A rule holds when
    any copy breaks it. ``customer_ids`` has one column, ``customer_id``.

    Each stored row is shuffled once, to meet its copies. As copies that differ
    break the first rule, one copy stands for all in the others, and only its
    ids and broken rules go on to meet the known customers.
    """
    versions, known = _lookups(model_runs, customer_ids)
    row = F.struct(*[F.col(c) for c in events.columns if c != "event_id"])
    copies = events.repartition("event_id").groupBy("event_id").agg(
        F.count("*").alias("copies"), F.min(row).alias("__row"), F.max(row).alias("__other"))
    one = copies.select("event_id", "copies", (~F.col("__row").eqNullSafe(F.col("__other"))).alias("conflicting_copies"), "__row.*")
    flags, at = _row_rules(), RULES.index("unknown_customer")
    flagged = one.join(versions, F.col("model_version") == F.col("__mv"), "left").withColumns(
        {name: expr for name, expr in flags.items() if name != "unknown_customer"})
    narrow = flagged.select("event_id", "copies", "customer_id", first_broken_rule(RULES[:at]).alias("__before"),
                            first_broken_rule(RULES[at + 1:]).alias("__after"))
    unknown = F.when(flags["unknown_customer"], F.lit("unknown_customer"))
    return (narrow.join(known, F.col("customer_id") == F.col("__cid"), "left")
            .select("event_id", F.coalesce("__before", unknown, "__after").alias("reason"), "copies")
            .filter(F.col("reason").isNotNull()))


def daily_score_monitor(events: DataFrame) -> DataFrame:
    """Per (UTC date of scored_at, model_version, source): volume, failures, customers and means."""
    rows = distinct_events(events, ["event_id", "customer_id", "model_version", "source", "scored_at",
                                    "churn_probability", "churn_prediction"])
    return (rows.groupBy(utc_date(F.col("scored_at")).alias("score_date"), "model_version", "source")
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("churn_probability").isNull()).alias("failed"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.avg("churn_probability").alias("mean_probability"),
                 F.avg(F.col("churn_prediction").cast("double")).alias("churn_share")))


def approx_score_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of churn probability per model version, one pass, bounded memory.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    monitoring customer and every version are combined map-side. With
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    rows = usable(distinct_events(events, ["event_id", "model_version", "churn_probability"]))
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = rows.groupBy("model_version").agg(
        F.percentile_approx("churn_probability", qs, accuracy).alias("__values"))
    return agg.select("model_version", F.posexplode(F.col("__values")).alias("__i", "value")) \
        .select("model_version", F.round((F.col("__i") + 1) * F.lit(0.1), 1).alias("q"), "value")


def approx_daily_scored_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximately distinct customers per UTC date of scored_at (HyperLogLog++).

    Copies of an event are dropped first, keyed on event_id, so each day
    carries a single sketch; counting distinct events in the same aggregate
    would give every event its own sketch buffer.
    """
    rows = events.select("event_id", "customer_id", utc_date(F.col("scored_at")).alias("score_date"))
    return rows.dropDuplicates(["event_id"]).groupBy("score_date").agg(
        F.count("*").alias("events"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"))
