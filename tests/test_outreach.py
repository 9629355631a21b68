"""Outreach plans within each team's limit, against the best of all plans for small made-up worklists."""

import random
from functools import cache

import pytest

from churnwise.operators.outreach import outreach_plan
from churnwise.plans import actions
from comparing import data_dir

WORKLIST = "customer_id long, action string, churn_probability double"


def saving(p):
    return 40000 * p - 500 * (1 - p)


def best_total(listed, limits):
    """The highest total saving, by trying every choice for every customer."""
    customers = sorted(listed)

    @cache
    def best(i, room):
        if i == len(customers):
            return 0.0
        p, names = listed[customers[i]]
        found = best(i + 1, room)
        if p is not None and 0 <= p <= 1:
            for a in names:
                if room[a] > 0:
                    left = tuple(r - (j == a) for j, r in enumerate(room))
                    found = max(found, saving(p) + best(i + 1, left))
        return found

    return best(0, tuple(limits))


@pytest.mark.parametrize("seed", range(4))
def test_total_is_the_highest_possible(spark, seed):
    """Probabilities often tie; some are missing, out of range or too low for a saving."""
    draw = random.Random(seed)
    teams = 2 + seed % 3
    listed = {i: (draw.choice([None, 1.5, float("nan"), 0.0, 0.01, 0.3, 0.3, 0.6, draw.random(), draw.random()]),
                  tuple(sorted(draw.sample(range(teams), draw.randint(1, teams))))) for i in range(24)}
    rows = [(i, f"team{a}", p) for i, (p, names) in listed.items() for a in names]
    one_in = 3 + seed
    limits = [-(-sum(a in names for _, names in listed.values()) // one_in) for a in range(teams)]

    plan = outreach_plan(spark.createDataFrame(rows, WORKLIST), one_in).collect()
    assert len({r.customer_id for r in plan}) == len(plan)
    for a in range(teams):
        assert sum(r.action == f"team{a}" for r in plan) <= limits[a]
    for r in plan:
        p, names = listed[r.customer_id]
        assert r.churn_probability == p and r.action in [f"team{a}" for a in names] and r.expected_saving > 0
    assert sum(r.expected_saving for r in plan) == pytest.approx(best_total(listed, limits))


def test_an_empty_worklist_gives_an_empty_plan(spark):
    assert outreach_plan(spark.createDataFrame([], WORKLIST)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_stored_plan_is_replaced(spark, tmp_path, scale):
    first = actions.retention_outreach_plan(spark, data_dir(scale), str(tmp_path)).collect()
    again = actions.retention_outreach_plan(spark, data_dir(scale), str(tmp_path))
    assert sorted(again.collect()) == sorted(first)
    assert len(list(tmp_path.glob("plan=*"))) == 2 and len({f.split("plan=")[1][:13] for f in again.inputFiles()}) <= 1
