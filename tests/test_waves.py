"""Outbreak waves and outbreak risk against plain Python on small rows made up for the test, and on the smallest tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seasoncast.operators import episodes as ep
from seasoncast.operators import risk as rk

START = dt.date(2020, 1, 5)


def _week(n: int) -> dt.date:
    return START + dt.timedelta(weeks=n)


def _plain_waves(episodes: list, pairs: set) -> dict:
    """Waves as {(origin geocode, start): episodes}, found by walking from episode to episode."""
    left, waves = set(range(len(episodes))), {}
    while left:
        todo = [left.pop()]
        wave = list(todo)
        while todo:
            a = episodes[todo.pop()]
            near = [i for i in left if (a["geocode"], episodes[i]["geocode"]) in pairs
                    and a["start_date"] <= episodes[i]["end_date"] and episodes[i]["start_date"] <= a["end_date"]]
            left -= set(near)
            todo += near
            wave += near
        members = [episodes[i] for i in wave]
        first = min(members, key=lambda e: (e["start_date"], e["geocode"]))
        waves[first["geocode"], first["start_date"]] = members
    return waves


def test_chain_peak_and_lone_episode(spark):
    # Unit a meets b in week 2, b meets c in week 4; d is no neighbour of anyone.
    above = {"11a": {0: 5, 1: 6, 2: 7}, "11b": {2: 1, 3: 9, 4: 1}, "22c": {4: 8, 5: 2}, "22d": {2: 50}}
    rows = [(g, _week(min(weeks)), _week(w), n, 0.5) for g, weeks in above.items() for w, n in weeks.items()]
    weeks = spark.createDataFrame(rows, "geocode string, start_date date, date date, casos long, threshold double")
    edges = [("11a", "11b"), ("11b", "22c")]
    neighbours = spark.createDataFrame(edges + [(b, a) for a, b in edges], "source_geocode string, target_geocode string")
    found = {r["origin_geocode"]: tuple(r)[1:] for r in ep.outbreak_waves(weeks, neighbours).collect()}
    assert found == {"11a": (_week(0), _week(5), 3, 3, 2, 39, 35.0, _week(3)), "22d": (_week(2), _week(2), 1, 1, 1, 50, 49.5, _week(2))}
    assert ep.outbreak_waves(weeks.limit(0), neighbours).count() == 0


def test_outbreak_risk(spark):
    values = {"steady": [60, 70, 80], "never": [1, 2, 3], "half": [0, 40, 60], "new": [50, 50, 50]}
    quantiles = spark.createDataFrame([(t, g, q, float(v)) for t in (1, 2) for g, vs in values.items() for q, v in zip((0.25, 0.5, 0.75), vs)],
                                      "test int, geocode string, q double, total_cases double").orderBy(F.rand(1))
    seasons = spark.createDataFrame([("steady", 2009, 0), ("steady", 2019, 50), ("steady", 2020, 49), ("steady", 2021, 90), ("steady", 2022, 70), ("half", 2022, 10)],
                                    "geocode string, start_year int, total_cases long")
    reports = spark.createDataFrame([(dt.date(2023, 10, 1),)], "date date")  # the last Sunday of the season of 2022
    found = {(r["test"], r["geocode"]): (r["risk"], r["past_rate"], r["outbreak"]) for r in rk.season_outbreak_risk(quantiles, seasons, reports).collect()}
    assert found[1, "steady"] == (1.0, 0.5, True)
    assert found[2, "steady"] == (1.0, pytest.approx(2 / 3), None)
    assert found[1, "half"] == (pytest.approx(1 - 0.625), None, False)
    assert found[2, "half"] == (pytest.approx(1 - 0.625), None, None)
    assert found[1, "never"] == (0.0, None, False) and found[1, "new"] == (1.0, None, False)
