"""Forecast comparisons and ensembles on small tables with known answers. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from seasoncast.functions.scores import QUANTILE_COLUMNS
from seasoncast.operators import ensemble, episodes, evaluation

NINE = ", ".join(f"{c} double" for c in QUANTILE_COLUMNS)
FIRST = dt.date(2022, 10, 9)


def _point(value: float) -> list[float]:
    return [float(value)] * 9


def test_methods_are_compared_over_weeks_that_both_forecast(spark):
    days = [FIRST + dt.timedelta(weeks=i) for i in range(3)]
    observed = spark.createDataFrame([("city", u, d, 10) for u in "ab" for d in days], "level string, unit string, date date, obs long")
    rows = [("model", "city", "a", 1, d, *_point(11)) for d in days] + [("model", "city", "b", 1, d, *_point(10)) for d in days]
    rows += [("baseline", "city", "a", 1, d, *_point(10)) for d in days[:2]] + [("baseline", "city", "b", 1, days[0], *_point(14))]
    forecasts = spark.createDataFrame(rows, f"method string, level string, unit string, test int, date date, {NINE}")
    (got,) = evaluation.compare_methods(forecasts, observed).collect()
    # A point forecast that is off by e scores e.
    assert (got.level, got.test, got.units, got.weeks) == ("city", 1, 2, 3)
    assert got.wis_model == pytest.approx(2 / 3) and got.wis_baseline == pytest.approx(4 / 3)
    assert got.skill == pytest.approx(0.5) and got.units_better == 0.5
    assert got.cov_95_model == pytest.approx(1 / 3) and got.cov_95_baseline == pytest.approx(2 / 3)


def test_ensemble_leaves_out_invalid_forecasts(spark):
    days = [FIRST + dt.timedelta(weeks=i) for i in range(52)]
    early, late = dt.datetime(2022, 7, 1), dt.datetime(2022, 8, 1)
    rows = [(1, "x", "city", "a", 1, d, *_point(2), early) for d in days] + [(2, "y", "city", "a", 1, d, *_point(6), early) for d in days]
    rows += [(3, "z", "city", "a", 1, d, *_point(9), early) for d in days] + [(4, "z", "city", "a", 1, d, *_point(9), late) for d in days[1:]]
    frame = spark.createDataFrame(rows + rows[:5], f"submission_id long, team string, level string, unit string, test int, date date, {NINE}, submitted_at timestamp")
    got = ensemble.team_ensemble(frame).collect()
    assert len(got) == 52 and {(r.pred, r.upper_95, r.teams) for r in got} == {(4.0, 4.0, 2)}


def test_episode_ends_at_a_missing_week(spark):
    first = [dt.date(2020, 10, 4), dt.date(2021, 10, 10)]
    rows = [("a", first[0] + dt.timedelta(weeks=i), 5) for i in range(10)]
    rows += [("a", first[1] + dt.timedelta(weeks=i), n) for i, n in enumerate([5, 6, 8, 8, None, 7, 5]) if n]
    got = [tuple(r) for r in episodes.outbreak_episodes(spark.createDataFrame(rows, "geocode string, date date, casos long")).orderBy("start_date").collect()]
    at = [first[1] + dt.timedelta(weeks=i) for i in range(7)]
    assert got == [("a", at[1], at[3], 3, 22, 7.0, at[2], 1), ("a", at[5], at[5], 1, 7, 2.0, at[5], 1)]
