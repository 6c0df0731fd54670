"""Observed series per level, forecast choice, and the forecast scorecard.

The evaluation joins each team's chosen interval forecast to the observed
weekly series of the same unit and scores it week by week. Everything is
built-in column arithmetic: one join, one window (to pick the latest
submission) and one grouped aggregate per forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import uf_code
from seasoncast.functions.scores import (INTERVALS, QUANTILE_COLUMNS, all_finite, covered,
                                         floor_denominator, wis_parts)
from seasoncast.operators.cleaning import dengue_weekly

FORECAST_KEY = ["team", "level", "unit", "test"]


def first_max(value, date: str = "date"):
    """Date of the first (earliest) maximum of ``value``."""
    return F.max_by(F.col(date), F.struct(value, -F.unix_date(F.col(date))))


def observed_by_level(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Weekly observed dengue cases per city (geocode) and per state (uf).

    Output: level, unit, date (Sunday), obs, units. The state rows are summed
    from the already-aggregated city rows, so the raw table is shuffled once.
    ``states`` has one row per state (a fixed, small lookup) and is broadcast.
    """
    weekly = (
        dengue_weekly(cases)
        .withColumn("date", cal.sunday_of("date"))
        .groupBy("geocode", "date")
        .agg(F.sum("casos").alias("obs"))
    )
    city = weekly.select(F.lit("city").alias("level"), F.col("geocode").alias("unit"), "date", "obs",
                         F.lit(1).cast("bigint").alias("units"))
    lookup = F.broadcast(states.select("uf_code", "uf"))
    state = (
        weekly.withColumn("uf_code", uf_code("geocode"))
        .join(lookup, "uf_code", "inner")
        .groupBy("uf", "date")
        .agg(F.sum("obs").alias("obs"), F.count(F.lit(1)).alias("units"))
        .select(F.lit("state").alias("level"), F.col("uf").alias("unit"), "date", "obs", "units")
    )
    return city.unionByName(state)


def latest_forecasts(forecast_rows: DataFrame) -> DataFrame:
    """Rows of each team's latest submission per (level, unit, test).

    Latest by submitted_at, then the larger submission_id. One window
    partitioned by the forecast key (no ordering needed) marks the chosen
    submission, so the rows are shuffled once.
    """
    w = Window.partitionBy(*FORECAST_KEY)
    best = F.max(F.struct("submitted_at", "submission_id")).over(w)
    return (
        forecast_rows.withColumn("_best", best)
        .filter(F.col("submission_id") == F.col("_best.submission_id"))
        .drop("_best")
    )


def latest_rows(forecast_rows: DataFrame) -> DataFrame:
    """Rows of each team's latest submission; those that agree in date and all quantiles count once."""
    cols = ["submission_id", *FORECAST_KEY, "date", *QUANTILE_COLUMNS]
    return latest_forecasts(forecast_rows).select(*cols).distinct()


def scoreable_forecasts(forecast_rows: DataFrame) -> DataFrame:
    """Chosen forecast rows, exact repeats once, rows with a non-finite quantile dropped."""
    return latest_rows(forecast_rows).filter(all_finite(QUANTILE_COLUMNS))


def units_in_scope(cities: DataFrame, states: DataFrame, denied_states: list[int]) -> DataFrame:
    """(level, unit) of the cities on an allow list (unit) and of all states (uf_code, uf) not denied."""
    city = cities.select(F.lit("city").alias("level"), "unit").distinct()
    state = states.filter(~F.col("uf_code").isin(denied_states)).select(F.lit("state").alias("level"), F.col("uf").alias("unit"))
    return city.unionByName(state)


def evaluation_panel(forecast_rows: DataFrame, observed: DataFrame, scope: DataFrame) -> DataFrame:
    """Every forecast week of the units in ``scope`` (level, unit) with its place in the season and its observed cases.

    Weeks outside the season have no ``week_idx``, and weeks without a report
    no ``obs``. Quantiles stay as submitted.
    """
    start = cal.test_start_year(F.col("test"))
    date = F.col("date")
    in_season = (F.dayofweek(date) == 1) & date.between(cal.season_first_sunday(start), cal.season_last_sunday(start))
    rows = latest_rows(forecast_rows).join(scope, ["level", "unit"], "left_semi")
    return rows.join(observed.select("level", "unit", "date", "obs"), ["level", "unit", "date"], "left").select(
        *FORECAST_KEY, cal.season_label(start).alias("season"), "date",
        F.when(in_season, cal.season_week_idx("date", start)).alias("week_idx"), cal.epi_week("date").alias("epi_week"),
        "obs", *QUANTILE_COLUMNS)


def compare_methods(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Scores of the method "model" against "baseline", per level and test, over the weeks that both forecast.

    ``forecasts`` has method, level, unit, test, date and the nine quantiles,
    one row per method and week. Means are over unit-weeks; ``units_better`` is
    the share of units whose own mean score is lower for the model.
    """
    obs = observed.select("level", "unit", "date", F.col("obs").cast("double").alias("y"))
    week = ["level", "unit", "test", "date"]
    scored = forecasts.join(obs, ["level", "unit", "date"]).select(
        "method", *week, wis_parts(F.col("y"))["wis"].alias("wis"), covered(F.col("y"), "lower_95", "upper_95").alias("cov_95"))
    methods, measures = ("model", "baseline"), ("wis", "cov_95")
    pairs = scored.groupBy(*week).agg(*[F.max(F.when(F.col("method") == m, F.col(c))).alias(f"{c}_{m}") for c in measures for m in methods])
    columns = [f"{c}_{m}" for c in measures for m in methods]
    units = pairs.filter("wis_model is not null and wis_baseline is not null").groupBy("level", "unit", "test").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns])
    total = units.groupBy("level", "test").agg(
        F.count("*").alias("units"), F.sum("n").alias("weeks"), *[(F.sum(c) / F.sum("n")).alias(c) for c in columns],
        F.avg((F.col("wis_model") < F.col("wis_baseline")).cast("double")).alias("units_better"))
    skill = F.when(F.col("wis_baseline") != 0, 1 - F.col("wis_model") / F.col("wis_baseline"))
    return total.select("level", "test", "units", "weeks", "wis_model", "wis_baseline", skill.alias("skill"), "cov_95_model", "cov_95_baseline", "units_better")


def scored_weeks(forecast_rows: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecast weeks that have an observation, with the per-week score parts.

    Output: forecast key, date, y, the nine quantiles, disp, under, over, wis,
    err (m - y) and the four coverage flags.
    """
    fc = scoreable_forecasts(forecast_rows)
    obs = observed.select("level", "unit", "date", F.col("obs").cast("double").alias("y"))
    joined = fc.join(obs, ["level", "unit", "date"], "inner")
    y = F.col("y")
    parts = wis_parts(y)
    return joined.select(
        *FORECAST_KEY, "submission_id", "date", "y", *QUANTILE_COLUMNS,
        *[v.alias(k) for k, v in parts.items()],
        (F.col("pred") - y).alias("err"),
        *[covered(y, lo, u).alias(f"cov_{int(round(nom * 100))}") for nom, _, lo, u in INTERVALS],
    )


def scorecard(weeks: DataFrame) -> DataFrame:
    """One row per forecast: interval score parts, errors, coverage, peak and totals.

    Peaks are the first (earliest) maximum of the observations and of the
    median; ``peak_err`` is the predicted peak minus the observed peak, in
    weeks. Ratios floor their denominators at 1e-9.
    """
    y, m = F.col("y"), F.col("pred")
    agg = weeks.groupBy(*FORECAST_KEY).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.avg("wis").alias("wis"), F.avg("disp").alias("disp"),
        F.avg("under").alias("under"), F.avg("over").alias("over"),
        F.avg(y).alias("mean_obs"),
        F.avg(F.abs("err")).alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("err").alias("bias"),
        *[F.avg(f"cov_{int(round(n * 100))}").alias(f"cov_{int(round(n * 100))}") for n, *_ in INTERVALS],
        first_max(y).alias("peak_date_obs"),
        first_max(m).alias("peak_date_pred"),
        F.sum(y).alias("total_obs"),
        F.sum(m).alias("total_pred"),
    )
    return agg.select(
        *FORECAST_KEY, "n_weeks", "wis", "disp", "under", "over",
        (F.col("wis") / floor_denominator(F.col("mean_obs"))).alias("wis_scaled"),
        "mae", "rmse", "bias", "cov_50", "cov_80", "cov_90", "cov_95",
        F.floor(F.datediff("peak_date_pred", "peak_date_obs") / 7).cast("int").alias("peak_err"),
        "total_obs", "total_pred",
        (F.col("total_pred") / floor_denominator(F.col("total_obs"))).alias("total_ratio"),
        "mean_obs", "peak_date_obs", "peak_date_pred",
    )


SCORECARD_COLUMNS = [
    *FORECAST_KEY, "n_weeks", "wis", "disp", "under", "over", "wis_scaled", "mae", "rmse", "bias",
    "cov_50", "cov_80", "cov_90", "cov_95", "peak_err", "total_obs", "total_pred", "total_ratio",
]


def round_doubles(df: DataFrame, places: int = 4) -> DataFrame:
    """Round every double column half-up to ``places`` decimals (for written reports)."""
    return df.select(*[
        F.round(F.col(f.name), places).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in df.schema.fields
    ])
