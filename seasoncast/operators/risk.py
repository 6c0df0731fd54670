"""How likely the coming season brings an outbreak, from forecast quantiles of its total cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.operators.seasons import OUTBREAK_THRESHOLD

FIRST_SEASON = 2010


def chance_of_reaching(levels: Column, threshold: float) -> Column:
    """1 minus the level at which rising quantiles reach ``threshold``, taken linearly between levels.

    ``levels`` is an array of (q, value) in order of q. The chance is 1 if the
    lowest value reaches the threshold, and 0 if none does.
    """
    above = F.filter(levels, lambda p: p["value"] >= threshold)
    below = F.filter(levels, lambda p: p["value"] < threshold)
    low, high = F.element_at(below, -1), F.element_at(above, 1)
    between = low["q"] + (threshold - low["value"]) / (high["value"] - low["value"]) * (high["q"] - low["q"])
    return F.when(F.size(above) == 0, 0.0).when(F.size(below) == 0, 1.0).otherwise(1 - between)


def season_outbreak_risk(quantiles: DataFrame, seasons: DataFrame, reports: DataFrame, threshold: int = OUTBREAK_THRESHOLD) -> DataFrame:
    """The chance of an outbreak per (test, geocode), beside the unit's own past and what then happened.

    ``quantiles`` has test, geocode, q and total_cases; ``seasons`` geocode,
    start_year and total_cases of each season with data; ``reports`` the
    ``date`` of every case report. past_rate covers the seasons that were over at the test's
    cutoff (null if the unit has none). outbreak is null while the season isn't over.
    """
    level = F.struct("q", F.col("total_cases").alias("value"))
    chances = quantiles.groupBy("test", "geocode").agg(F.array_sort(F.collect_list(level)).alias("levels")).select(
        "test", "geocode", cal.test_start_year("test").alias("season"), chance_of_reaching(F.col("levels"), threshold).alias("risk"))
    history = seasons.groupBy("geocode").agg(F.collect_list(F.struct("start_year", (F.col("total_cases") >= threshold).alias("hit"))).alias("past"))
    latest = F.broadcast(reports.agg(F.max("date").alias("latest")))
    known = F.filter("past", lambda s: s["start_year"].between(FIRST_SEASON, F.col("season") - 2))
    reached = F.exists("past", lambda s: (s["start_year"] == F.col("season")) & s["hit"])
    over = F.col("latest") >= cal.season_last_sunday("season")
    return chances.join(history, "geocode", "left").join(latest).select(
        "test", "geocode", "risk",
        F.when(F.size(known) > 0, F.size(F.filter(known, lambda s: s["hit"])) / F.size(known)).alias("past_rate"),
        F.when(reached, True).when(over, False).alias("outbreak"))
