import pytest

from churnwise.plans import exploration, monitoring
from comparing import assert_same, data_dir, duck

CASES = [
    (monitoring.calibration_table, monitoring.CALIBRATION_TABLE_SQL),
    (monitoring.score_drift_by_day, monitoring.SCORE_DRIFT_BY_DAY_SQL),
    (monitoring.deposits_at_risk, monitoring.DEPOSITS_AT_RISK_SQL),
    (monitoring.tier_transition_matrix, monitoring.TIER_TRANSITION_MATRIX_SQL),
    (exploration.feature_information_value, exploration.FEATURE_INFORMATION_VALUE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
