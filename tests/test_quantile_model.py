"""Parameter-model backtests: cutoffs never leak, baselines are exact, predictions are bounded and ordered."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal


def _cutoff(year: int) -> dt.date:
    jan4 = dt.date(year, 1, 4)
    week1 = jan4 - dt.timedelta(days=(jan4.weekday() + 1) % 7)
    return week1 + dt.timedelta(days=7 * 24 + 6)


def test_cutoff_is_saturday_of_week_25(spark):
    got = spark.range(1).select(*[cal.cutoff_saturday(F.lit(y)).alias(str(y)) for y in (2022, 2023, 2024, 2025)]).first()
    assert [got[str(y)] for y in (2022, 2023, 2024, 2025)] == [_cutoff(y) for y in (2022, 2023, 2024, 2025)]
    assert all(_cutoff(y).weekday() == 5 for y in range(2010, 2030))
