import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from churnwise.plans import actions as act
from churnwise.plans import predictions as pr
from churnwise.plans import score_log as sl
from churnwise.sources.schemas import SCHEMAS
from comparing import assert_same, data_dir, duck

CASES = [
    (sl.latest_customer_scores, sl.LATEST_CUSTOMER_SCORES_SQL),
    (sl.score_event_quarantine, sl.SCORE_EVENT_QUARANTINE_SQL),
    (sl.daily_score_monitor, sl.DAILY_SCORE_MONITOR_SQL),
    (pr.prediction_export, pr.PREDICTION_EXPORT_SQL),
    (pr.validate_predictions, pr.VALIDATE_PREDICTIONS_SQL),
    (pr.prediction_distribution, pr.PREDICTION_DISTRIBUTION_SQL),
    (pr.probability_histogram, pr.PROBABILITY_HISTOGRAM_SQL),
    (pr.risk_tiers, pr.RISK_TIERS_SQL),
    (pr.dashboard_summary, pr.DASHBOARD_SUMMARY_SQL),
    (pr.top_drivers, pr.TOP_DRIVERS_SQL),
    (pr.label_drivers, pr.LABEL_DRIVERS_SQL),
    (act.complaint_escalations, act.COMPLAINT_ESCALATIONS_SQL),
    (act.balance_decline_alerts, act.BALANCE_DECLINE_ALERTS_SQL),
    (act.reengagement_targets, act.REENGAGEMENT_TARGETS_SQL),
    (act.outreach_targets, act.OUTREACH_TARGETS_SQL),
    (act.retention_action_list, act.RETENTION_ACTION_LIST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    if job is pr.prediction_export and scale == "odd":
        pytest.skip("invalid predictions are refused; see test_export_refuses_invalid_predictions")
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_export_refuses_invalid_predictions(spark, tmp_path):
    # The odd tables hold batch rows with a probability but no prediction.
    target = tmp_path / "export"
    with pytest.raises(pr.ValidationError):
        pr.prediction_export(spark, data_dir("odd"), str(target))
    assert not target.exists()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prediction_feed_formats_exact_values(spark, scale):
    feed = pr.dashboard_prediction_feed(spark, data_dir(scale)).collect()
    preds = sorted(pr.load_predictions(spark, data_dir(scale)).collect(), key=lambda r: r.customer_id)[:100]
    assert [r.customer_id for r in sorted(feed, key=lambda r: r.row_number)] == [p.customer_id for p in preds]
    for r in feed:
        exact = Decimal(r.churn_probability * 100.0).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.probability_pct == str(exact)
        p = r.churn_probability
        tier = "High" if p > 0.5 else "Medium" if p > 0.1 else "Low" if p > 0.031 else "Minimal"
        assert r.risk_tier == tier
        assert r.status == ("Churn" if r.churn_prediction == 1 else "Active")


def test_formatted_summary_matches_python_formatting(spark):
    folder = data_dir("sf0.01")
    got = pr.formatted_summary(spark, folder).first().asDict()
    summary = pr.dashboard_summary(spark, folder).first()
    assert got["churn_rate_train"] == f"{summary.churn_rate_train * 100:.1f}%"
    assert got["churn_rate_pred"] == f"{summary.churn_rate_pred * 100:.1f}%"
    assert got["cost_default"].startswith("INR ") and "," in got["cost_default"]
    assert got["threshold"].count(".") == 1 and len(got["threshold"].split(".")[1]) == 4
    assert got["top_driver"].endswith("%)")


def test_approximate_sketches_within_bounds(spark):
    folder = data_dir("sf0.01")
    from churnwise.sources.tables import read_table
    events = read_table(spark, folder, "score_events")
    approx = {r.score_date: (r.events, r.customers) for r in sl.approx_daily_scored_customers(spark, folder).collect()}
    exact = {r.score_date: (r.events, r.customers) for r in sl.exact_daily_scored_customers(events).collect()}
    assert approx.keys() == exact.keys()
    within = sum(1 for d in exact if abs(approx[d][1] - exact[d][1]) <= 0.05 * exact[d][1])
    assert all(approx[d][0] == exact[d][0] for d in exact)
    assert within >= 0.95 * len(exact)
    rows = sl.approx_score_quantiles(spark, folder).collect()
    values = {}
    for r in events.filter("churn_probability IS NOT NULL").dropDuplicates(["event_id"]).collect():
        values.setdefault(r.model_version, []).append(r.churn_probability)
    for r in rows:
        vs = sorted(values[r.model_version])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_outreach_differs_only_near_the_cuts(spark):
    folder = data_dir("sf0.01")
    exact = {r.customer_id for r in act.outreach_targets(spark, folder).collect()}
    approx = act.approx_outreach_targets(spark, folder).collect()
    assert abs(len(approx) - len(exact)) <= 0.05 * max(len(exact), 1) + 2


def test_quarantine_is_found_once_and_stored(spark, tmp_path):
    """The events are made up for the test: a good one with a copy, then one for each of four rules."""
    at, late = datetime.datetime(2024, 1, 2), datetime.datetime(2024, 1, 3)
    good = dict(event_id=1, customer_id=5, model_version="m", source="online", scored_at=at, ingested_at=late, churn_probability=0.2, churn_prediction=0)
    events = [good, good, good | {"event_id": 2}, good | {"event_id": 2, "churn_probability": None}, good | {"event_id": 3, "model_version": "x", "customer_id": 6},
              good | {"event_id": 4, "customer_id": 6, "fold": 1}, good | {"event_id": 5, "scored_at": late, "ingested_at": at}]
    spark.createDataFrame(events, SCHEMAS["score_events"]).write.parquet(f"{tmp_path}/score_events.parquet")
    spark.createDataFrame([("m",)], "model_version string").write.parquet(f"{tmp_path}/model_runs.parquet")
    for name in ("churn_training", "churn_scoring"):
        spark.createDataFrame([(5,)], "customer_id long").write.parquet(f"{tmp_path}/{name}.parquet")
    found = sl.score_event_quarantine(spark, str(tmp_path), str(tmp_path / "events"))
    assert {r.event_id: (r.reason, r.copies) for r in found.collect()} == {
        2: ("conflicting_copies", 2), 3: ("unknown_model", 1), 4: ("unknown_customer", 1), 5: ("early_arrival", 1)}
    assert spark.read.parquet(str(tmp_path / "events")).count() == 5
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
