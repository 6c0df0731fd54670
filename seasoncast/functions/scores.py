"""Interval-forecast scoring expressions.

A forecast row carries nine quantiles: the median ``pred`` and four central
intervals. The weighted interval score (WIS) of one week splits into
dispersion, under-prediction and over-prediction; it equals twice the mean
pinball loss over the nine levels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine quantile columns of an interval forecast, in ascending level order.
QUANTILE_COLUMNS = ["lower_95", "lower_90", "lower_80", "lower_50", "pred",
                    "upper_50", "upper_80", "upper_90", "upper_95"]
# Their levels, in the same order.
QUANTILE_LEVELS = [0.025, 0.05, 0.10, 0.25, 0.5, 0.75, 0.90, 0.95, 0.975]
# Central intervals: (nominal coverage, alpha, lower column, upper column).
INTERVALS = [
    (0.50, 0.50, "lower_50", "upper_50"),
    (0.80, 0.20, "lower_80", "upper_80"),
    (0.90, 0.10, "lower_90", "upper_90"),
    (0.95, 0.05, "lower_95", "upper_95"),
]
WIS_DENOMINATOR = 4.5  # number of intervals plus one half for the median


def pos(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0))


def interval_score(y: Column, lower: Column, upper: Column, alpha: float) -> Column:
    """Interval score of one central interval at level 1 - alpha."""
    return (upper - lower) + (2.0 / alpha) * pos(lower - y) + (2.0 / alpha) * pos(y - upper)


def wis_parts(y: Column) -> dict[str, Column]:
    """Per-week dispersion, under, over and WIS of the row's nine quantiles."""
    m = F.col("pred")
    disp = sum(((a / 2.0) * (F.col(u) - F.col(lo)) for _, a, lo, u in INTERVALS), F.lit(0.0)) / WIS_DENOMINATOR
    under = (0.5 * pos(y - m) + sum((pos(y - F.col(u)) for _, _, _, u in INTERVALS), F.lit(0.0))) / WIS_DENOMINATOR
    over = (0.5 * pos(m - y) + sum((pos(F.col(lo) - y) for _, _, lo, _ in INTERVALS), F.lit(0.0))) / WIS_DENOMINATOR
    return {"disp": disp, "under": under, "over": over, "wis": disp + under + over}


def covered(y: Column, lower: str, upper: str) -> Column:
    """1 when y lies inside [lower, upper], bounds included, else 0."""
    return ((F.col(lower) <= y) & (y <= F.col(upper))).cast("int")


def pinball(y: Column, v: Column, tau: float) -> Column:
    e = y - v
    return F.greatest(F.lit(tau) * e, F.lit(tau - 1.0) * e)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c))
    return cond


def floor_denominator(x: Column, eps: float = 1e-9) -> Column:
    return F.greatest(x, F.lit(eps))
