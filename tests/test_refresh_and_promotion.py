"""Jobs that combine others: the dashboard refresh, the effect of resolved complaints, model promotion."""

import pytest
from churnwise.plans import dashboard, predictions
from comparing import data_dir


def test_a_refresh_agrees_with_its_reports_and_replaces_the_last_one(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "refresh")
    dashboard.dashboard_refresh(spark, data_dir("odd"), out)
    rows = dashboard.dashboard_refresh(spark, folder, out).collect()
    found = {(r.report, r["item"], r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    for name, value in predictions.dashboard_summary(spark, folder).first().asDict().items():
        assert found["summary", "all", name] == pytest.approx(value)
    for r in predictions.prediction_distribution(spark, folder).collect():
        assert found["pred_dist", r.class_name, "customers"] == r.customers
    binned = sum(v for (report, _, measure), v in found.items() if (report, measure) == ("prob_hist", "customers"))
    assert binned == found["summary", "all", "pred_rows"]
