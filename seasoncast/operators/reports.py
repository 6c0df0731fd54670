"""Reports built on the forecast scorecard and on the scored weeks.

Each report is a grouped aggregate, a pivot written as conditional
aggregates, or a ranking window. Rankings always carry a total order (ties by
key) so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.functions.scores import (INTERVALS, QUANTILE_COLUMNS, QUANTILE_LEVELS,
                                         floor_denominator, pinball)
from seasoncast.operators.evaluation import FORECAST_KEY
from seasoncast.operators.ranking import with_rank

BACKTESTS = (1, 2, 3, 4)


def season_column(test: int) -> str:
    return f"s{2021 + test}"


def rank_units(card: DataFrame, k: int = 5) -> DataFrame:
    """The k best and k worst units per (team, level) by mean scaled WIS over tests."""
    means = card.groupBy("team", "level", "unit").agg(F.avg("wis_scaled").alias("wis_scaled"))
    part = Window.partitionBy("team", "level")
    sides = []
    for side, order in (("best", F.col("wis_scaled").asc()), ("worst", F.col("wis_scaled").desc())):
        ranked = means.withColumn("position", F.row_number().over(part.orderBy(order, F.col("unit").asc())))
        sides.append(ranked.filter(F.col("position") <= k).select(
            "team", "level", F.lit(side).alias("side"), F.col("position").cast("int"), "unit", "wis_scaled"))
    return sides[0].unionByName(sides[1])


def extreme_cases(card: DataFrame) -> DataFrame:
    """The notable scorecard rows, one per criterion, ties to the smallest key."""
    key = [F.col(c) for c in FORECAST_KEY]
    criteria = [
        ("min_wis_scaled", F.col("wis_scaled"), "min"),
        ("max_wis_scaled", F.col("wis_scaled"), "max"),
        ("min_cov_95", F.col("cov_95"), "min"),
        ("max_abs_peak_err", F.abs(F.col("peak_err")).cast("double"), "max"),
        ("max_under", F.col("under"), "max"),
        ("max_over", F.col("over"), "max"),
        ("max_total_obs", F.col("total_obs"), "max"),
    ]
    aggs = []
    for name, value, how in criteria:
        ordering = value if how == "min" else -value
        pick = F.when(value.isNotNull(), F.struct(ordering.alias("o"), *key, value.alias("value")))
        aggs.append(F.min(pick).alias(name))
    one = card.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("criterion"), F.col(f"{name}.team").alias("team"),
                     F.col(f"{name}.level").alias("level"), F.col(f"{name}.unit").alias("unit"),
                     F.col(f"{name}.test").alias("test"), F.col(f"{name}.value").alias("value"))
            for name, _, _ in criteria]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*").filter(F.col("team").isNotNull())


def score_pivot(card: DataFrame) -> DataFrame:
    """Mean WIS and scaled WIS per team and level, one column per backtest season."""
    aggs = []
    for measure in ("wis", "wis_scaled"):
        for t in BACKTESTS:
            aggs.append(F.avg(F.when(F.col("test") == t, F.col(measure))).alias(f"{measure}_{t}"))
    wide = card.groupBy("team", "level").agg(*aggs)
    rows = [F.struct(F.lit(measure).alias("measure"),
                     *[F.col(f"{measure}_{t}").alias(season_column(t)) for t in BACKTESTS])
            for measure in ("wis", "wis_scaled")]
    return wide.select("team", "level", F.explode(F.array(*rows)).alias("r")).select("team", "level", "r.*")


def unit_season_matrix(card: DataFrame) -> DataFrame:
    """Scaled WIS as unit x season, ordered by the unit's mean over its seasons."""
    wide = card.groupBy("team", "level", "unit").agg(
        *[F.max(F.when(F.col("test") == t, F.col("wis_scaled"))).alias(season_column(t)) for t in BACKTESTS],
        F.avg("wis_scaled").alias("mean_scaled"),
    )
    return with_rank(wide, ["team", "level"], [F.col("mean_scaled").asc_nulls_last(), F.col("unit").asc()], "row_order")


def calibration_table(weeks: DataFrame) -> DataFrame:
    """Nominal against empirical coverage per team, pooled over all scored weeks."""
    aggs = [F.avg(f"cov_{int(round(n * 100))}").alias(f"c{i}") for i, (n, *_) in enumerate(INTERVALS)]
    per_team = weeks.groupBy("team").agg(*aggs, F.count(F.lit(1)).alias("weeks"))
    rows = [F.struct(F.lit(n).alias("nominal"), F.col(f"c{i}").alias("empirical"))
            for i, (n, *_) in enumerate(INTERVALS)]
    return per_team.select("team", "weeks", F.explode(F.array(*rows)).alias("r")).select(
        "team", "r.nominal", "r.empirical", "weeks")


def pinball_loss(weeks: DataFrame) -> DataFrame:
    """Mean pinball loss per team and quantile level over the scored weeks."""
    y = F.col("y")
    aggs = [F.avg(pinball(y, F.col(c), tau)).alias(f"l{i}")
            for i, (c, tau) in enumerate(zip(QUANTILE_COLUMNS, QUANTILE_LEVELS))]
    per_team = weeks.groupBy("team").agg(*aggs)
    rows = [F.struct(F.lit(tau).alias("tau"), F.col(f"l{i}").alias("loss"))
            for i, tau in enumerate(QUANTILE_LEVELS)]
    return per_team.select("team", F.explode(F.array(*rows)).alias("r")).select("team", "r.tau", "r.loss")


def score_summary(card: DataFrame) -> DataFrame:
    """Means of the WIS parts per (team, level, test), per (team, level) and per team."""
    cols = ["wis", "disp", "under", "over", "wis_scaled", "cov_95"]
    agg = card.rollup("team", "level", "test").agg(
        *[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("forecasts"),
        F.grouping_id().alias("_gid"))
    # grouping_id 7 is the grand total, which the summary does not report.
    return agg.filter(F.col("_gid") != 7).drop("_gid").select(
        "team", "level", F.col("test").cast("int"), *cols, "forecasts")


def error_by_horizon(weeks: DataFrame) -> DataFrame:
    """Mean scaled absolute error of the median per (team, level, week of season)."""
    per_forecast = Window.partitionBy(*FORECAST_KEY)
    scale = floor_denominator(F.avg("y").over(per_forecast))
    first = cal.season_first_sunday(cal.test_start_year(F.col("test")))
    scaled = weeks.select(
        "team", "level",
        F.floor(F.datediff(F.col("date"), first) / 7).cast("int").alias("week_idx"),
        (F.abs(F.col("err")) / scale).alias("e"),
    )
    return scaled.groupBy("team", "level", "week_idx").agg(
        F.avg("e").alias("scaled_abs_err"), F.count(F.lit(1)).alias("weeks"))


def peak_error_histogram(card: DataFrame, lo: int = -20, hi: int = 20, width: int = 2) -> DataFrame:
    """Forecasts per team in peak-error bins [b, b + width); ``hi`` joins the last bin.

    All bins are reported, zero counts included: counts are built as one array
    per team and exploded, so no cross join is needed.
    """
    n_bins = (hi - lo) // width
    v = F.col("peak_err")
    idx = F.when(v == hi, F.lit(n_bins - 1)).otherwise(F.floor((v - lo) / width)).cast("int")
    in_range = v.isNotNull() & (v >= lo) & (v <= hi)
    counts = card.groupBy("team").agg(
        F.array(*[F.count(F.when(in_range & (idx == b), 1)) for b in range(n_bins)]).alias("counts"))
    return counts.select("team", F.posexplode("counts").alias("b", "forecasts")).select(
        "team", (F.col("b") * width + lo).cast("int").alias("bin_start"), F.col("forecasts").cast("bigint"))


def unit_report(card: DataFrame, outbreak_threshold: float = 50.0) -> DataFrame:
    """Per (team, level, unit): means over seasons, outbreak count and season count."""
    return card.groupBy("team", "level", "unit").agg(
        F.avg("wis").alias("wis"), F.avg("wis_scaled").alias("wis_scaled"), F.avg("cov_95").alias("cov_95"),
        F.avg(F.abs("peak_err").cast("double")).alias("abs_peak_err"),
        F.count(F.when(F.col("total_obs") >= outbreak_threshold, 1)).alias("outbreaks"),
        F.count(F.lit(1)).alias("seasons"),
    )


def skill_report(weeks: DataFrame, card: DataFrame) -> DataFrame:
    """Point-forecast skill per unit: medians over tests of WAPE, NSE, Pearson, calibration.

    Variances and covariance use Spark's stable population aggregates; each
    measure is null where its denominator is 0.
    """
    y, m = F.col("y"), F.col("pred")
    per_test = weeks.groupBy(*FORECAST_KEY).agg(
        F.sum(F.abs(m - y)).alias("abs_err"), F.sum(y).alias("sum_y"),
        F.sum((m - y) * (m - y)).alias("sq_err"), F.var_pop(y).alias("var_y"), F.var_pop(m).alias("var_m"),
        F.covar_pop(m, y).alias("cov_my"), F.count(F.lit(1)).alias("n"),
        *[F.avg(f"cov_{int(round(nom * 100))}").alias(f"c{i}") for i, (nom, *_) in enumerate(INTERVALS)],
    )
    calib = sum((F.abs(F.col(f"c{i}") - nom) for i, (nom, *_) in enumerate(INTERVALS)), F.lit(0.0)) / len(INTERVALS)
    measures = per_test.join(card.select(*FORECAST_KEY, "peak_err"), FORECAST_KEY, "inner").select(
        "team", "level", "unit",
        F.when(F.col("sum_y") != 0, F.col("abs_err") / F.col("sum_y")).alias("wape"),
        F.when(F.col("var_y") * F.col("n") != 0,
               1 - F.col("sq_err") / (F.col("var_y") * F.col("n"))).alias("nse"),
        F.when((F.col("var_y") > 0) & (F.col("var_m") > 0),
               F.col("cov_my") / F.sqrt(F.col("var_y") * F.col("var_m"))).alias("pearson"),
        calib.alias("calib_err"),
        F.abs(F.col("peak_err")).cast("double").alias("abs_peak_err"),
    )
    per_unit = measures.groupBy("team", "level", "unit").agg(
        *[F.median(c).alias(c) for c in ("wape", "nse", "pearson", "calib_err", "abs_peak_err")],
        F.count(F.lit(1)).alias("seasons"),
    )
    return with_rank(per_unit, ["team", "level"], [F.col("wape").asc_nulls_last(), F.col("unit").asc()], "rank")


def team_leaderboard(card: DataFrame) -> DataFrame:
    """Teams ranked per level by mean scaled WIS over the (unit, test) pairs all of them scored."""
    teams_per_level = card.groupBy("level").agg(F.countDistinct("team").alias("n_teams"))
    pair_teams = card.groupBy("level", "unit", "test").agg(F.countDistinct("team").alias("n"))
    common = pair_teams.join(teams_per_level, "level").filter(F.col("n") == F.col("n_teams")).select(
        "level", "unit", "test")
    board = card.join(common, ["level", "unit", "test"], "left_semi").groupBy("level", "team").agg(
        F.avg("wis_scaled").alias("wis_scaled"), F.avg("cov_95").alias("cov_95"),
        F.count(F.lit(1)).alias("forecasts"))
    all_teams = card.select("level", "team").distinct()
    full = all_teams.join(board, ["level", "team"], "left").withColumn(
        "forecasts", F.coalesce(F.col("forecasts"), F.lit(0).cast("bigint")))
    order = Window.partitionBy("level").orderBy(F.col("wis_scaled").asc_nulls_last(), F.col("team"))
    return full.withColumn("rank", F.row_number().over(order).cast("int"))


def season_report(card: DataFrame, team: str, outbreak_threshold: float = 50.0) -> DataFrame:
    """Per city and season for one team: outbreak flag, scores, coverage, peak timing, ratio."""
    rows = card.filter((F.col("team") == team) & (F.col("level") == "city"))
    return rows.select(
        "unit",
        cal.season_label(cal.test_start_year(F.col("test"))).alias("season"),
        (F.col("total_obs") >= outbreak_threshold).alias("outbreak"),
        "wis", "wis_scaled", "cov_95", "peak_err", "total_ratio",
        cal.epi_week("peak_date_obs").alias("peak_epiweek_obs"),
        cal.epi_week("peak_date_pred").alias("peak_epiweek_pred"),
    )
