"""Who to contact when each team can reach only a part of its worklist.

A contact saves the same whichever team makes it, so the best plan can be found greedily: go
through the customers from the highest saving down and take each one that some team can still fit in, if
need be by passing others on to another team. Whether it fits depends only on how many customers of each
combination of actions were taken. Those are running counts that Spark computes for all customers at once,
so the driver handles a few numbers per combination and no customers.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.grid import FN_COST, FP_COST
from churnwise.operators.running import running_totals
from churnwise.session import shared_dir


def _within(counts: dict[int, int], teams: int) -> int:
    """Customers whose actions all belong to ``teams``. Both are bit masks."""
    return sum(n for actions, n in counts.items() if actions & ~teams == 0)


def _room(limits: list[int], teams: int) -> int:
    return sum(limit for i, limit in enumerate(limits) if teams >> i & 1)


def _taken(ranked: DataFrame, combinations: dict[int, int], limits: list[int]) -> dict[int, int]:
    """How many customers of each combination the greedy choice takes, highest savings first.

    A set of teams is full once as many customers were taken who can go to no other team. From then on none of
    those fit. Each pass finds the next customer that fills a set, so there are at most as many passes as teams.
    """
    every, full, taken = (1 << len(limits)) - 1, 0, {}
    while True:
        open_ones = [m for m in combinations if m & ~full]
        sets = [s for s in range(1, every + 1) if s & full == full and s != full]
        fills = F.lit(False)
        for s in sets:
            count = sum((F.col(f"cum_n{m}") for m in open_ones if m & ~s == 0), F.lit(_within(taken, s)))
            fills = fills | (count >= _room(limits, s))
        row = ranked.filter(fills).agg(F.max(F.struct(
            "expected_saving", "customer_id", *[f"cum_n{m}" for m in combinations])).alias("at")).first()["at"]
        if not open_ones or row is None:
            return taken | {m: combinations[m] for m in open_ones}
        now = taken | {m: row[f"cum_n{m}"] for m in open_ones}
        for s in sets:
            if _within(now, s) >= _room(limits, s):
                full |= s
        taken |= {m: now[m] for m in open_ones if m & ~full == 0}


def _shared_out(taken: dict[int, int], limits: list[int]) -> dict[int, list[int]]:
    """How many of each combination's customers go to each team, so that all find a place.

    A team takes as many as leave enough room for the customers who can go nowhere else.
    """
    left, room, out = dict(taken), list(limits), {}
    for actions in taken:
        out[actions] = [0] * len(limits)
        for i in range(len(limits)):
            if actions >> i & 1:
                spare = [_room(room, s) - _within(left, s) for s in range(1, 1 << len(limits)) if s >> i & 1 and actions & ~s]
                given = min([left[actions], room[i], *spare])
                out[actions][i] = given
                left[actions] -= given
                room[i] -= given
    return out


def outreach_plan(worklist: DataFrame, one_in: int = 10, fn_cost: int = FN_COST, fp_cost: int = FP_COST) -> DataFrame:
    """Choose customers from a worklist (customer_id, action, churn_probability) for the highest total saving.

    Each team can contact one in ``one_in`` of its action's rows, rounded up, and each customer gets at most one
    of the actions listed for it. A contact saves the cost of a missed churner, less that of an offer wasted on a
    customer who would stay, by the churn probability. Customers without an id, without a probability from 0
    to 1 or without a saving above 0 are never chosen. The total is the highest possible. Every set of actions
    is looked at, so there should be a dozen actions at most.
    """
    shared_dir(worklist.sparkSession)
    p = F.col("churn_probability")
    listed = worklist.checkpoint()
    sizes = {r["action"]: r["count"] for r in listed.groupBy("action").count().collect()}
    names = sorted(sizes)
    limits = [-(-sizes[name] // one_in) for name in names]
    bit = F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, 1 << i)]), F.col("action")) if names else F.lit(0)
    customers = (listed.filter(F.col("customer_id").isNotNull() & p.between(0, 1))
                 .groupBy("customer_id").agg(F.bit_or(bit).alias("actions"), F.max(p).alias("churn_probability"))
                 .withColumn("expected_saving", fn_cost * p - fp_cost * (1 - p)).filter("expected_saving > 0"))
    combinations = {r["actions"]: r["count"] for r in customers.groupBy("actions").count().collect()}
    columns = ["customer_id", "action", "churn_probability", "expected_saving"]
    if not combinations:
        return customers.withColumn("action", F.lit(None).cast("string")).select(*columns)

    counted = customers.withColumns({f"n{m}": (F.col("actions") == m).cast("long") for m in combinations})
    ranked = running_totals(counted, [], ["expected_saving", "customer_id"], [f"n{m}" for m in combinations], descending=True).checkpoint()
    shares = _shared_out(_taken(ranked, combinations, limits), limits)
    # The first customers of a combination go to its first team, the next ones to its second team, and so on.
    action = F.lit(None).cast("string")
    for m, given in shares.items():
        for upto, name in reversed(list(zip(accumulate(given), names))):
            action = F.when((F.col("actions") == m) & (F.col(f"cum_n{m}") <= upto), F.lit(name)).otherwise(action)
    return ranked.withColumn("action", action).filter("action IS NOT NULL").select(*columns)
