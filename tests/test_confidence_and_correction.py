"""Chance in the cheapest threshold, and corrected probabilities, against plain versions over invented scores."""

import numpy as np
import pytest
from churnwise.operators.correction import correct_probabilities

SCHEMA = "model_version string, customer_id long, label int, score double"


def backtest(spark, n=400, version="v1", seed=3):
    draw = np.random.default_rng(seed)
    score = draw.integers(0, 101, n) / 100
    label = (draw.random(n) < score ** 3).astype(int)
    return score, label, spark.createDataFrame([(version, i, int(b), float(s)) for i, (s, b) in enumerate(zip(score, label))], SCHEMA)


def nearest_curve(score, label):
    """The least-squares curve that never falls: neighbouring blocks are merged while the left one is higher."""
    blocks = []
    for s in np.unique(score):
        blocks.append([label[score == s].mean(), (score == s).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, n, i), (b, m, j) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.unique(score), np.concatenate([[value] * distinct for value, _, distinct in blocks])


def test_corrections_follow_the_nearest_curve_that_never_falls(spark):
    score, label, rows = backtest(spark)
    asked = [(i, "v1", i / 333) for i in range(334)] + [(1000, "v1", None), (1001, "v1", 1.5), (1002, "v1", float("nan")), (1003, "other", 0.5), (1004, None, 0.5)]
    got = correct_probabilities(spark.createDataFrame(asked, "customer_id long, model_version string, churn_probability double"), rows)
    found = {r.customer_id: r.corrected_probability for r in got.collect()}
    assert len(found) == len(asked) and all(found[i] is None for i in range(1000, 1005))
    x, y = nearest_curve(score, label)
    assert [found[i] for i in range(334)] == pytest.approx(np.interp([i / 333 for i in range(334)], x, y).tolist())
    assert np.interp(score, x, y).mean() == pytest.approx(label.mean())
