"""The decision-threshold grid and threshold rules.

Grid point k stands for the double ``k * 0.001``, which is not always the
double nearest to ``k / 1000`` (k = 9 gives 0.009000000000000001). A score is
positive at a threshold when ``score >= threshold``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_STEPS = 1000
GRID_STEP = 0.001

# Unit costs of the retention decision, in rupees.
FN_COST = 40000  # a churner the model missed
FP_COST = 500    # an offer made to a customer who would have stayed


def grid_threshold(k: Column, step: float = GRID_STEP) -> Column:
    """The threshold of grid point ``k`` as ``k * step`` in double precision."""
    return k.cast("double") * F.lit(float(step))


def highest_grid_point(score: Column, steps: int = GRID_STEPS, step: float = GRID_STEP) -> Column:
    """The largest k in 0..steps with ``score >= k * step``, or -1 when there is none.

    A row is then positive at every grid point k up to this value, so one pass
    over the scores gives the counts at all thresholds. ``floor(score / step)``
    alone can be one off at the boundaries, so it is corrected against the
    grid's own doubles. NaN sorts above every number, as in Spark comparisons.
    """
    first = F.floor(score * F.lit(float(steps))).cast("long")
    lowered = F.when(score < grid_threshold(first, step), first - 1).otherwise(first)
    raised = F.when(score >= grid_threshold(lowered + 1, step), lowered + 1).otherwise(lowered)
    return (F.when(F.isnan(score) | (score >= grid_threshold(F.lit(steps), step)), F.lit(steps))
            .when(score < F.lit(0.0), F.lit(-1))
            .otherwise(raised).cast("int"))


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 of the positive class, 0 when there are no positives at all."""
    denominator = 2 * tp + fp + fn
    return F.when(denominator == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / denominator)


def cost_expr(fn: Column, fp: Column, fn_cost: int = FN_COST, fp_cost: int = FP_COST) -> Column:
    """Retention cost as an exact integer."""
    return (fn.cast("long") * F.lit(int(fn_cost))) + (fp.cast("long") * F.lit(int(fp_cost)))
