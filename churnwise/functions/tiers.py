"""Risk tiers, alert bands and status labels of churn scores.

Tiers use strict cuts while predictions are inclusive at the threshold, so a
probability exactly at the low cut is Minimal (and green) even when the
threshold flags it as Churn. Cuts are tested from the top, so a low cut above
0.1 leaves the Low tier empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_CUT = 0.5
MEDIUM_CUT = 0.1
LOW_CUT = 0.031
TIERS = ("High", "Medium", "Low", "Minimal")


def risk_tier(p: Column, low_cut: float = LOW_CUT) -> Column:
    return (F.when(p > F.lit(HIGH_CUT), "High").when(p > F.lit(MEDIUM_CUT), "Medium")
            .when(p > F.lit(float(low_cut)), "Low").otherwise("Minimal"))


def alert_band(p: Column, low_cut: float = LOW_CUT) -> Column:
    return F.when(p > F.lit(HIGH_CUT), "red").when(p > F.lit(float(low_cut)), "amber").otherwise("green")


def status(prediction: Column) -> Column:
    return F.when(prediction == 1, "Churn").otherwise("Active")
