"""Season-level views of the clean weekly case series.

Every operator here keys on (unit, disease, season) and runs as a grouped
aggregate or a window partitioned by that key, so work spreads over units and
seasons and no task ever holds more than one unit-season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import uf_code
from seasoncast.operators.evaluation import first_max

OUTBREAK_THRESHOLD = 50


def with_season(clean: DataFrame) -> DataFrame:
    """Add start_year: the season (EW41 of Y .. EW40 of Y+1) holding each date."""
    return clean.withColumn("start_year", cal.season_start_year("date"))


def eligible_seasons(clean: DataFrame, threshold: int = OUTBREAK_THRESHOLD) -> DataFrame:
    """Season totals per (geocode, disease, start_year) and the >= threshold gate."""
    return with_season(clean).groupBy("geocode", "disease", "start_year").agg(
        F.sum("casos").alias("total_cases"), F.count(F.lit(1)).alias("weeks"),
    ).withColumn("eligible", F.col("total_cases") >= threshold)


def cumulative_cases(clean: DataFrame) -> DataFrame:
    """Running totals and first differences within each unit, disease and season."""
    w = Window.partitionBy("geocode", "disease", "start_year").orderBy("date")
    return with_season(clean).select(
        "geocode", "disease", "date", "start_year",
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        "casos",
        F.sum("casos").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_cases"),
        F.coalesce(F.col("casos") - F.lag("casos").over(w), F.lit(0)).cast("bigint").alias("weekly_change"),
    )


def observed_season_peaks(clean: DataFrame, active_share: float = 0.05) -> DataFrame:
    """Peak, onset, end and duration of each unit's season.

    The group maximum comes from an unordered window on (geocode, start_year);
    the following aggregate reuses that partitioning, so the rows are
    shuffled once.
    """
    part = Window.partitionBy("geocode", "start_year")
    df = with_season(clean).withColumn("_peak", F.max("casos").over(part))
    active = (F.col("_peak") <= 0) | (F.col("casos") >= F.lit(active_share) * F.col("_peak"))
    out = df.groupBy("geocode", "start_year").agg(
        first_max(F.col("casos")).alias("peak_date"),
        F.max("casos").alias("peak_cases"),
        F.min(F.when(active, F.col("date"))).alias("onset"),
        F.max(F.when(active, F.col("date"))).alias("end_date"),
    )
    return out.withColumn("duration_weeks", F.floor(F.datediff("end_date", "onset") / 7).cast("int"))


def top_units_by_season(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k units with most cases per season, ties by geocode.

    The rank filter lets Spark apply a per-partition top-k before the shuffle,
    so each map task sends at most k rows per season.
    """
    w = Window.partitionBy("start_year").orderBy(F.col("total_cases").desc(), F.col("geocode").asc())
    return totals.withColumn("position", F.row_number().over(w).cast("int")).filter(
        F.col("position") <= k).select("start_year", "position", "geocode", "total_cases")


def state_coverage(seasons: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per state and season: municipalities, reporting units, units with an eligible season."""
    per_state = seasons.withColumn("uf_code", uf_code("geocode")).groupBy("uf_code", "start_year").agg(
        F.countDistinct("geocode").alias("reporting"),
        F.countDistinct(F.when(F.col("eligible"), F.col("geocode"))).alias("eligible"),
    )
    units = municipalities.select(uf_code("geocode").alias("uf_code")).groupBy("uf_code").agg(
        F.count(F.lit(1)).alias("units"))
    return per_state.join(units, "uf_code", "left").select(
        "uf_code", "start_year", F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        "reporting", "eligible")


def fitted_duration(fits: DataFrame, clean: DataFrame, share: float = 0.05) -> DataFrame:
    """Onset, end, duration and peak of each fitted season, from the weekly cases of its curve.

    ``fits`` has one curve (L, alpha, b, tj) per geocode, disease and
    season_end_year; ``clean`` holds the weeks it was fitted to. Weeks with at
    least ``share`` of the curve's largest weekly value are active.
    """
    key = ["geocode", "disease", "season_end_year"]
    weeks = clean.select("geocode", "disease", (cal.season_start_year("date") + 1).cast("int").alias("season_end_year"), "date")
    seasons = weeks.groupBy(*key).agg(F.sort_array(F.collect_list("date")).alias("dates"))

    def total(t: Column) -> Column:
        return F.col("L") * (1 - F.pow(1 + F.col("alpha") * F.exp(F.col("b") * (t - F.col("tj"))), -1 / F.col("alpha")))

    curve = F.transform("dates", lambda d, t: F.when(t == 0, 0.0).otherwise(total(t) - total(t - 1)))
    top = F.array_max("curve")
    active = F.filter("dates", lambda d, t: (F.col("top") <= 0) | (F.get("curve", t) >= share * F.col("top")))
    found = fits.join(seasons, key).withColumn("curve", curve).withColumn("top", top).withColumn("active", active)
    onset, end = F.element_at("active", 1), F.element_at("active", -1)
    peak = F.date_add(cal.sunday_of(F.element_at("dates", 1)), (7 * F.bround("tj")).cast("int"))
    return found.select(
        *key, "L", "alpha", "b", "tj", cal.yyyyww(onset).cast("int").alias("onset_epiweek"), cal.yyyyww(end).cast("int").alias("end_epiweek"),
        F.floor(F.datediff(end, onset) / 7).cast("int").alias("duration_weeks"), cal.yyyyww(peak).cast("int").alias("peak_epiweek"))
