"""Outbreak episodes, and the waves that they form across neighbouring units.

An episode is a run of weeks above what a unit's earlier seasons saw at that
time of the season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.operators.components import least_reachable

EPISODE_LEVEL = 0.975


def weekly_thresholds(weekly: DataFrame, level: float = EPISODE_LEVEL) -> DataFrame:
    """Each week of ``weekly`` (geocode, date, casos) with the percentile of earlier seasons at its place.

    Adds ``threshold`` (null without an earlier value) and ``past`` (the number
    of earlier values). The last week of a season of 52 weeks also stands for
    week 53 of longer seasons. Rows are shuffled once, by unit.
    """
    season = cal.season_start_year("date")
    placed = weekly.select("geocode", "date", "casos", season.alias("season"), cal.season_week_idx("date", season).alias("idx"), cal.season_weeks(season).alias("n"))
    places = F.when((F.col("n") == 52) & (F.col("idx") == 51), F.array(F.lit(51), F.lit(52))).otherwise(F.array("idx"))
    offered = placed.repartition("geocode").select("*", F.explode(places).alias("place"))
    earlier = Window.partitionBy("geocode", "place").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    # Rounding keeps float noise from deciding whether a count exceeds a threshold that is a whole number.
    threshold = F.round(F.percentile(F.col("casos").cast("double"), F.lit(level)).over(earlier), 6)
    judged = offered.select("geocode", "date", "casos", "idx", "place", threshold.alias("threshold"), F.count("casos").over(earlier).alias("past"))
    return judged.filter("place = idx").drop("idx", "place")


def episode_weeks(weekly: DataFrame, level: float = EPISODE_LEVEL) -> DataFrame:
    """The weeks above their thresholds (columns of ``weekly_thresholds``), each with its episode's ``start_date``.

    A missing week ends an episode, a new season does not.
    """
    above = weekly_thresholds(weekly, level).filter(F.col("casos") > F.col("threshold"))
    place = F.row_number().over(Window.partitionBy("geocode").orderBy("date"))
    runs = above.withColumn("run", F.date_sub("date", 7 * place))
    return runs.withColumn("start_date", F.min("date").over(Window.partitionBy("geocode", "run"))).drop("run")


def outbreak_episodes(weekly: DataFrame, level: float = EPISODE_LEVEL) -> DataFrame:
    """The longest runs of consecutive weeks above their thresholds, per unit.

    Output: geocode, start_date, end_date, weeks, cases, excess over the
    thresholds, peak_date (the first week with most cases) and past_seasons (the
    fewest earlier values behind any of the thresholds).
    """
    return episode_weeks(weekly, level).groupBy("geocode", "start_date").agg(
        F.max("date").alias("end_date"), F.count("*").alias("weeks"), F.sum("casos").alias("cases"),
        F.sum(F.col("casos") - F.col("threshold")).alias("excess"), F.max_by("date", F.struct("casos", -F.unix_date("date"))).alias("peak_date"),
        F.min("past").alias("past_seasons"))


def outbreak_waves(weeks: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join episodes of neighbouring units that share a week into waves, however long the chain.

    ``weeks`` comes from ``episode_weeks`` and is read several times, so store it
    first. ``neighbours`` has source_geocode and target_geocode, both ways. One
    row per wave: origin_geocode and start_date of the episode that starts first
    (the smallest geocode on ties), end_date, episodes, units, states, cases,
    excess and peak_date (the first week with most cases in the wave). An
    episode without links is a wave of its own.
    """
    # An episode is known by its start and unit, so the least one that a wave holds is its origin.
    placed = weeks.select(F.struct("start_date", "geocode").alias("episode"), "geocode", "date", "casos", "threshold")
    sent = placed.select(F.col("episode").alias("one"), "geocode", "date").join(neighbours, F.col("geocode") == F.col("source_geocode"))
    met = sent.select("one", F.col("target_geocode").alias("geocode"), "date").join(placed.select(F.col("episode").alias("other"), "geocode", "date"), ["geocode", "date"])
    roots = least_reachable(met.filter("one < other").select("one", "other").distinct())
    joined = placed.join(roots, F.col("episode") == F.col("node"), "left").withColumn("origin", F.coalesce("root", "episode"))
    waves = joined.groupBy("origin").agg(
        F.max("date").alias("end_date"), F.count_distinct("episode").alias("episodes"), F.count_distinct("geocode").alias("units"),
        F.count_distinct(F.substring("geocode", 1, 2)).alias("states"), F.sum("casos").alias("cases"), F.sum(F.col("casos") - F.col("threshold")).alias("excess"))
    peaks = joined.groupBy("origin", "date").agg(F.sum("casos").alias("casos")).groupBy("origin").agg(
        F.max_by("date", F.struct("casos", -F.unix_date("date"))).alias("peak_date"))
    return waves.join(peaks, "origin").select(
        F.col("origin.geocode").alias("origin_geocode"), F.col("origin.start_date").alias("start_date"),
        "end_date", "episodes", "units", "states", "cases", "excess", "peak_date")
