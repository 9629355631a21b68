"""Watching a live churn model: calibration of its scores, drift of its days, moves between tiers, deposits at stake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.tiers import TIERS, risk_tier
from churnwise.operators.correction import correct_probabilities
from churnwise.operators.running import running_totals
from churnwise.operators.scores import last_batch_run, latest_rows, utc_date
from churnwise.plans.evaluation import BACKTEST_CTE, VERSION, load_backtest, shared_backtest
from churnwise.plans.predictions import load_predictions
from churnwise.sources.customers import CLEAN_SCORING_CTE, cleaned_scoring
from churnwise.sources.tables import read_table

#: Population stability index above which a day counts as drifted.
DRIFT_LIMIT = 0.2
#: Least share of a bin, so that an empty one keeps the index finite.
LEAST_SHARE = 0.0001

CALIBRATION_TABLE_SQL = f"""WITH {BACKTEST_CTE},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score) - 1 AS b, count(*) OVER (PARTITION BY model_version) AS n
  FROM backtest_scores WHERE score BETWEEN 0 AND 1)
SELECT model_version, CAST(1 + (10 * b) // n AS INTEGER) AS decile, count(*) AS customers,
       count(*) FILTER (WHERE label = 1) AS churners, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_probability, count(*) FILTER (WHERE label = 1) * 1.0 / count(*) AS churn_rate,
       count(*) FILTER (WHERE label = 1) * 1.0 / count(*) - avg(score) AS gap
FROM ranked GROUP BY 1, 2"""


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Observed churn against mean predicted probability per decile of backtest scores and model version.

    A positive gap means that churn is underestimated there. Equal scores share a decile, so only
    distinct scores are ordered, and a decile can be missing.
    """
    scores = load_backtest(spark, folder).filter(F.col("score").between(0, 1))
    per_score = scores.groupBy("model_version", "score").agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("churners"))
    ranked = running_totals(per_score, VERSION, "score", ["customers"], descending=False)
    lower = F.col("cum_customers") - F.col("customers")
    placed = ranked.withColumn("decile", (F.lit(1) + F.floor(lower * 10 / F.col("tot_customers"))).cast("int"))
    deciles = placed.groupBy("model_version", "decile").agg(
        F.sum("customers").alias("customers"), F.sum("churners").alias("churners"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.sum(F.col("score") * F.col("customers")).alias("total"))
    rate = F.col("churners") / F.col("customers")
    return deciles.withColumn("mean_probability", F.col("total") / F.col("customers")).drop("total") \
        .withColumn("churn_rate", rate).withColumn("gap", F.col("churn_rate") - F.col("mean_probability"))


SCORE_DRIFT_BY_DAY_SQL = f"""WITH valid AS (
  SELECT *, CAST(scored_at AS DATE) AS score_date FROM score_events WHERE churn_probability BETWEEN 0 AND 1),
base AS (
  SELECT model_version, churn_probability AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, customer_id ORDER BY scored_at DESC, event_id DESC) AS rn
    FROM valid WHERE source = 'backtest') WHERE rn = 1),
day AS (
  SELECT model_version, score_date, churn_probability AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, score_date, customer_id ORDER BY scored_at DESC, event_id DESC) AS rn
    FROM valid WHERE source IN ('batch', 'online')) WHERE rn = 1),
cum AS (SELECT model_version, score, count(*) OVER (PARTITION BY model_version ORDER BY score) AS c,
               count(*) OVER (PARTITION BY model_version) AS n FROM base),
cuts AS (SELECT model_version, i, min(score) AS cut FROM cum, range(1, 10) r(i) WHERE 10 * c >= i * n GROUP BY ALL),
bins AS (SELECT model_version, bin FROM (SELECT DISTINCT model_version FROM base), range(0, 10) r(bin)),
base_bin AS (SELECT model_version, (SELECT count(*) FROM cuts k WHERE k.model_version = b.model_version AND k.cut < b.score) AS bin
             FROM base b),
day_bin AS (SELECT model_version, score_date,
                   (SELECT count(*) FROM cuts k WHERE k.model_version = d.model_version AND k.cut < d.score) AS bin FROM day d),
days AS (SELECT model_version, score_date, count(*) AS customers FROM day GROUP BY ALL),
shares AS (
  SELECT d.model_version, d.score_date,
    greatest({LEAST_SHARE}, (SELECT count(*) FILTER (WHERE x.bin = b.bin) * 1.0 / count(*) FROM base_bin x
                             WHERE x.model_version = d.model_version)) AS e,
    greatest({LEAST_SHARE}, (SELECT count(*) FILTER (WHERE y.bin = b.bin) * 1.0 / count(*) FROM day_bin y
                             WHERE y.model_version = d.model_version AND y.score_date = d.score_date)) AS a
  FROM days d JOIN bins b ON b.model_version = d.model_version)
SELECT d.model_version, d.score_date, d.customers, sum((a - e) * ln(a / e)) AS psi, sum((a - e) * ln(a / e)) > {DRIFT_LIMIT} AS drifted
FROM days d LEFT JOIN shares s ON s.model_version = d.model_version AND s.score_date = d.score_date GROUP BY ALL"""


def score_drift_by_day(spark: SparkSession, folder: str, limit: float = DRIFT_LIMIT) -> DataFrame:
    """Population stability index of each day's scores against the model version's backtest.

    The bins are tenths of the backtest. A version without a backtest has a null index. Each
    customer's latest score counts, per version and per day.
    """
    events = read_table(spark, folder, "score_events").filter(F.col("churn_probability").between(0, 1)).select(
        "model_version", "customer_id", "scored_at", "event_id", "source", F.col("churn_probability").alias("score"))
    base = latest_rows(events.filter(F.col("source") == "backtest"), ["model_version", "customer_id"], ["score"])
    per_score = base.groupBy("model_version", "score").agg(F.count("*").alias("n"))
    ranked = running_totals(per_score, VERSION, "score", ["n"], descending=False)
    cuts = ranked.groupBy("model_version").agg(F.array(*[
        F.min(F.when(F.col("cum_n") * 10 >= F.col("tot_n") * i, F.col("score"))) for i in range(1, 10)]).alias("cuts"))

    def in_bins(rows: DataFrame, keys: list[str], weight: Column, name: str) -> DataFrame:
        """Weight of each group's scores in every bin, as an array."""
        bin_of = F.size(F.filter("cuts", lambda cut: cut < F.col("score")))
        binned = rows.join(cuts, "model_version", "left").withColumn("bin", bin_of).withColumn("weight", weight)
        return binned.groupBy(*keys).agg(F.sum("weight").alias(f"{name}_n"), F.array(*[
            F.sum(F.when(F.col("bin") == i, F.col("weight")).otherwise(0)) for i in range(10)]).alias(name))

    expected = in_bins(per_score, VERSION, F.col("n"), "expected")
    live = events.filter(F.col("source").isin("batch", "online")).withColumn("score_date", utc_date(F.col("scored_at")))
    days = latest_rows(live, ["model_version", "score_date", "customer_id"], ["score"])
    both = in_bins(days, ["model_version", "score_date"], F.lit(1), "actual").join(expected, "model_version", "left")

    def term(i: int) -> Column:
        a = F.greatest(F.col("actual")[i] / F.col("actual_n"), F.lit(LEAST_SHARE))
        e = F.greatest(F.col("expected")[i] / F.col("expected_n"), F.lit(LEAST_SHARE))
        return (a - e) * F.ln(a / e)

    psi = F.when(F.col("expected").isNotNull(), sum((term(i) for i in range(1, 10)), term(0)))
    return both.select("model_version", "score_date", F.col("actual_n").alias("customers"), psi.alias("psi")) \
        .withColumn("drifted", F.col("psi") > limit)


DEPOSITS_AT_RISK_SQL = f"""WITH {CLEAN_SCORING_CTE},
last AS (SELECT max(CAST(scored_at AS DATE)) AS d FROM score_events WHERE source = 'batch'),
scored AS (
  SELECT customer_id, churn_probability AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, event_id DESC) AS rn
    FROM score_events, last WHERE source = 'batch' AND CAST(scored_at AS DATE) = d AND churn_probability IS NOT NULL) WHERE rn = 1),
held AS (
  SELECT coalesce(nullif(trim(lower(customer_segment)), ''), 'unknown') AS segment,
         coalesce(nullif(trim(lower(region)), ''), 'unknown') AS region,
         greatest(coalesce(avg_monthly_balance, 0), 0) AS deposit, p FROM clean_scoring JOIN scored USING (customer_id))
SELECT CASE grouping(segment, region) WHEN 0 THEN 'segment_region' WHEN 1 THEN 'segment' WHEN 2 THEN 'region' ELSE 'total' END AS level,
       CASE WHEN grouping(segment) = 1 THEN 'all' ELSE segment END AS segment,
       CASE WHEN grouping(region) = 1 THEN 'all' ELSE region END AS region, count(*) AS customers, sum(deposit) AS deposits,
       sum(deposit * p) AS at_risk, CASE WHEN sum(deposit) = 0 THEN NULL ELSE sum(deposit * p) / sum(deposit) END AS at_risk_share
FROM held GROUP BY CUBE (segment, region) HAVING count(*) > 0"""


def deposits_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits expected to be lost to churn, per customer segment and region, with subtotals.

    A customer's balance, none if overdrawn, is weighted by the churn probability of the last batch run.
    """
    def group(column: str) -> Column:
        text = F.lower(F.trim(column))
        return F.when(F.length(text) > 0, text).otherwise("unknown")

    customers = cleaned_scoring(spark, folder).clean.select(
        "customer_id", group("customer_segment").alias("segment"), group("region").alias("region"),
        F.greatest(F.coalesce("avg_monthly_balance", F.lit(0.0)), F.lit(0.0)).alias("deposit"))
    held = customers.join(load_predictions(spark, folder).select("customer_id", "churn_probability"), "customer_id")
    sums = held.cube("segment", "region").agg(
        F.grouping_id().alias("__level"), F.count("*").alias("customers"), F.sum("deposit").alias("deposits"),
        F.sum(F.col("deposit") * F.col("churn_probability")).alias("at_risk")).filter("customers > 0")
    names = F.array(*[F.lit(x) for x in ("segment_region", "segment", "region", "total")])
    return sums.select(
        names[F.col("__level").cast("int")].alias("level"), F.coalesce("segment", F.lit("all")).alias("segment"),
        F.coalesce("region", F.lit("all")).alias("region"), "customers", "deposits", "at_risk",
        F.when(F.col("deposits") != 0, F.col("at_risk") / F.col("deposits")).alias("at_risk_share"))


#: The tier of a customer in a batch run that did not score it.
UNSCORED = "Unscored"

TIER_TRANSITION_MATRIX_SQL = """WITH scored AS (
  SELECT customer_id, run, CASE WHEN p > 0.5 THEN 'High' WHEN p > 0.1 THEN 'Medium' WHEN p > 0.031 THEN 'Low' ELSE 'Minimal' END AS tier
  FROM (SELECT customer_id, CAST(timezone('UTC', scored_at) AS DATE) AS run, churn_probability AS p,
               row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', scored_at) AS DATE)
                                  ORDER BY scored_at DESC, event_id DESC) AS rn
        FROM score_events WHERE source = 'batch' AND churn_probability BETWEEN 0 AND 1) WHERE rn = 1),
pairs AS (SELECT * FROM (SELECT run AS from_date, lead(run) OVER (ORDER BY run) AS to_date FROM (SELECT DISTINCT run FROM scored))
          WHERE to_date IS NOT NULL),
a AS (SELECT * FROM scored JOIN pairs ON run = from_date),
b AS (SELECT * FROM scored JOIN pairs ON run = to_date),
moves AS (SELECT coalesce(a.from_date, b.from_date) AS from_date, coalesce(a.tier, 'Unscored') AS from_tier,
                 coalesce(b.tier, 'Unscored') AS to_tier
          FROM a FULL JOIN b ON a.customer_id = b.customer_id AND a.from_date = b.from_date),
tiers AS (SELECT unnest(['High', 'Medium', 'Low', 'Minimal', 'Unscored']) AS tier),
cells AS (SELECT from_date, to_date, f.tier AS from_tier, t.tier AS to_tier,
                 (SELECT count(*) FROM moves m WHERE m.from_date = p.from_date AND m.from_tier = f.tier AND m.to_tier = t.tier) AS customers
          FROM pairs p, tiers f, tiers t WHERE f.tier <> 'Unscored' OR t.tier <> 'Unscored')
SELECT *, customers / nullif(sum(customers) OVER (PARTITION BY from_date, from_tier), 0) AS share FROM cells"""


def tier_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between risk tiers from each batch run to the next, with their share of the tier they left.

    A run is all valid batch scores of one UTC date; each customer's latest one counts. Customers that
    only one of two runs scored are ``Unscored`` in the other. Moves that nobody made have a row, too.
    """
    batch = read_table(spark, folder, "score_events").filter((F.col("source") == "batch") & F.col("churn_probability").between(0, 1))
    latest = latest_rows(batch.withColumn("run", utc_date(F.col("scored_at"))), ["run", "customer_id"], ["churn_probability"])
    scored = latest.select("run", "customer_id", risk_tier(F.col("churn_probability")).alias("tier"))
    dates = batch.select(utc_date(F.col("scored_at")).alias("from_date")).distinct()
    pairs = dates.withColumn("to_date", F.lead("from_date").over(Window.orderBy("from_date"))).filter("to_date IS NOT NULL")

    none = F.lit(None).cast("string")
    left = scored.join(pairs, F.col("run") == F.col("from_date")).select("from_date", "customer_id", F.col("tier").alias("old"), none.alias("new"))
    reached = scored.join(pairs, F.col("run") == F.col("to_date")).select("from_date", "customer_id", none.alias("old"), F.col("tier").alias("new"))
    moves = left.unionAll(reached).groupBy("from_date", "customer_id").agg(
        F.coalesce(F.max("old"), F.lit(UNSCORED)).alias("from_tier"), F.coalesce(F.max("new"), F.lit(UNSCORED)).alias("to_tier"))
    counts = moves.groupBy("from_date", "from_tier", "to_tier").agg(F.count("*").alias("n"))

    tiers = (*TIERS, UNSCORED)
    cells = F.array(*[F.struct(F.lit(a).alias("from_tier"), F.lit(b).alias("to_tier"))
                      for a in tiers for b in tiers if (a, b) != (UNSCORED, UNSCORED)])
    filled = pairs.select("from_date", "to_date", F.inline(cells)).join(counts, ["from_date", "from_tier", "to_tier"], "left")
    customers = F.coalesce("n", F.lit(0))
    whole = F.sum("customers").over(Window.partitionBy("from_date", "from_tier"))
    return filled.select("from_date", "to_date", "from_tier", "to_tier", customers.alias("customers")) \
        .withColumn("share", F.try_divide("customers", whole))


def corrected_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The last batch run's churn probabilities, each with the churn rate that backtests of its model version showed there."""
    backtest = shared_backtest(spark, folder)
    run = last_batch_run(read_table(spark, folder, "score_events")).select("customer_id", "model_version", "churn_probability").checkpoint()
    return correct_probabilities(run, backtest)
