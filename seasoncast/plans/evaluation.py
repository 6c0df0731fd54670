"""Forecast evaluation jobs: observations, scorecard and its reports.

Each job reads the raw tables under ``root`` and returns a lazy DataFrame.
The observed series is built from raw case reports (not from a model panel),
so every unit and week with a report is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators import evaluation as ev
from seasoncast.operators import reports as rp
from seasoncast.operators.ensemble import team_ensemble
from seasoncast.sources.tables import read_table

CASE_COLUMNS = ["geocode", "disease", "date", "casos", "casos_est", "reported_at"]
DELIVERING_TEAM = "lagoa"
# States left out of evaluation panels, by code.
DENIED_STATES = [32]


def _observed(spark: SparkSession, root: str) -> DataFrame:
    cases = read_table(spark, root, "cases", CASE_COLUMNS)
    states = read_table(spark, root, "states", ["uf_code", "uf"])
    return ev.observed_by_level(cases, states)


def _weeks(spark: SparkSession, root: str) -> DataFrame:
    return ev.scored_weeks(read_table(spark, root, "forecast_rows"), _observed(spark, root))


def _card(spark: SparkSession, root: str) -> DataFrame:
    return ev.scorecard(_weeks(spark, root))


def observed_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Weekly observed dengue cases per city and per state."""
    return _observed(spark, root)


def forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Score each team's latest forecast per unit and backtest against observations.

    Doubles are rounded to four places, as the scorecard is written.
    """
    return ev.round_doubles(_card(spark, root).select(*ev.SCORECARD_COLUMNS), 4)


def write_scorecard(spark: SparkSession, root: str, out: str) -> None:
    forecast_scorecard(spark, root).write.mode("overwrite").parquet(out)


def error_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Mean scaled absolute error of the median by level and week of season."""
    return rp.error_by_horizon(_weeks(spark, root))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Nominal against empirical coverage, pooled over all scored weeks."""
    return rp.calibration_table(_weeks(spark, root))


def pinball_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean quantile loss of submitted forecasts per team and level."""
    return rp.pinball_loss(_weeks(spark, root))


def peak_error_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts per team in two-week peak-timing-error bins."""
    return rp.peak_error_histogram(_card(spark, root))


def _stored(df: DataFrame) -> DataFrame:
    """Materialise a small table that a report reads several times, in the shared checkpoint folder.

    Each branch of such a report prunes different columns, so Spark would
    otherwise rebuild the scorecard, and rescan the case table, per branch.
    """
    return df.checkpoint(eager=True)


def rank_units(spark: SparkSession, root: str) -> DataFrame:
    """Five best and five worst units per team and level."""
    return rp.rank_units(_stored(_card(spark, root)))


def extreme_cases(spark: SparkSession, root: str) -> DataFrame:
    """The notable forecast-season rows, one per criterion."""
    return rp.extreme_cases(_card(spark, root))


def score_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean WIS and scaled WIS per team and level, one column per season."""
    return rp.score_pivot(_card(spark, root))


def unit_season_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Scaled WIS as a unit-by-season matrix with a row order."""
    return rp.unit_season_matrix(_card(spark, root))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """WIS parts per level and season, per level, and overall, per team."""
    return rp.score_summary(_card(spark, root))


def unit_report(spark: SparkSession, root: str) -> DataFrame:
    """Forecasting quality per team and unit across backtest seasons."""
    return rp.unit_report(_card(spark, root))


def skill_report(spark: SparkSession, root: str) -> DataFrame:
    """Units ranked by point-forecast skill."""
    weeks = _stored(_weeks(spark, root))
    return rp.skill_report(weeks, ev.scorecard(weeks))


def team_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked per level over the forecasts they share."""
    return rp.team_leaderboard(_stored(_card(spark, root)))


def season_report(spark: SparkSession, root: str, team: str = DELIVERING_TEAM) -> DataFrame:
    """Per city and season for the delivering team: outbreak, scores, peak timing."""
    return rp.season_report(_card(spark, root), team)


def team_ensemble_forecast(spark: SparkSession, root: str) -> DataFrame:
    """All teams' latest valid forecasts of a unit and season, averaged week by week."""
    return team_ensemble(read_table(spark, root, "forecast_rows"))


def evaluation_panel(spark: SparkSession, root: str, denied_states: list[int] = DENIED_STATES) -> DataFrame:
    """Forecast weeks with their observed cases, for cities with a delivery attempt and all states not denied."""
    log = read_table(spark, root, "upload_log", ["challenge", "unit"])
    cities = log.filter(F.trim("challenge") == "dengue_city").select(F.trim("unit").alias("unit"))
    scope = ev.units_in_scope(cities, read_table(spark, root, "states", ["uf_code", "uf"]), denied_states)
    return ev.evaluation_panel(read_table(spark, root, "forecast_rows"), _observed(spark, root), scope)


# Reference SQL (DuckDB, raw tables registered as views) stating what the jobs above return.

OBSERVED_BY_LEVEL_SQL = """
WITH clean AS (
  SELECT geocode, date - CAST(dayofweek(date) AS INTEGER) AS sunday, coalesce(casos, 0) AS casos FROM (
    SELECT geocode, date, casos,
           row_number() OVER (PARTITION BY geocode, date ORDER BY reported_at DESC, casos DESC NULLS LAST) AS rn
    FROM cases WHERE lower(trim(disease)) = 'dengue' AND geocode IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1)
SELECT 'city' AS level, geocode AS unit, sunday AS date, CAST(sum(casos) AS BIGINT) AS obs,
       count(DISTINCT geocode) AS units
FROM clean GROUP BY geocode, sunday
UNION ALL
SELECT 'state', s.uf, c.sunday, CAST(sum(c.casos) AS BIGINT), count(DISTINCT c.geocode)
FROM clean c JOIN states s ON s.uf_code = TRY_CAST(substr(c.geocode, 1, 2) AS INTEGER)
GROUP BY s.uf, c.sunday
"""

_INTERVALS = [("lower_50", "upper_50", 0.5), ("lower_80", "upper_80", 0.2),
              ("lower_90", "upper_90", 0.1), ("lower_95", "upper_95", 0.05)]
_QUANTILES = ["lower_95", "lower_90", "lower_80", "lower_50", "pred", "upper_50", "upper_80", "upper_90", "upper_95"]

# Scored weeks: each team's latest submission per forecast, finite rows only, joined to observations.
_SCORED_WEEKS_CTE = f"""
fr AS (SELECT DISTINCT * FROM forecast_rows),
chosen AS (
  SELECT team, level, unit, test, submission_id FROM (
    SELECT team, level, unit, test, submission_id,
           row_number() OVER (PARTITION BY team, level, unit, test
                              ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM fr) WHERE rn = 1),
f AS (
  SELECT DISTINCT fr.submission_id, fr.team, fr.level, fr.unit, fr.test, fr.date, {", ".join("fr." + q for q in _QUANTILES)}
  FROM fr JOIN chosen USING (team, level, unit, test, submission_id)
  WHERE {" AND ".join(f"{q} IS NOT NULL AND isfinite({q})" for q in _QUANTILES)}),
obs AS ({OBSERVED_BY_LEVEL_SQL}),
w AS (
  SELECT f.*, CAST(o.obs AS DOUBLE) AS y,
         ({" + ".join(f"{a / 2} * ({u} - {lo})" for lo, u, a in _INTERVALS)}) / 4.5 AS disp,
         (0.5 * greatest(CAST(o.obs AS DOUBLE) - pred, 0)
          {"".join(f" + greatest(CAST(o.obs AS DOUBLE) - {u}, 0)" for lo, u, a in _INTERVALS)}) / 4.5 AS under,
         (0.5 * greatest(pred - CAST(o.obs AS DOUBLE), 0)
          {"".join(f" + greatest({lo} - CAST(o.obs AS DOUBLE), 0)" for lo, u, a in _INTERVALS)}) / 4.5 AS over
  FROM f JOIN obs o ON o.level = f.level AND o.unit = f.unit AND o.date = f.date)"""

# The scorecard per forecast, unrounded.
_CARD_CTE = f"""
g AS (
  SELECT team, level, unit, test, count(*) AS n_weeks, avg(disp + under + over) AS wis, avg(disp) AS disp,
         avg(under) AS under, avg(over) AS over, avg(y) AS ybar, avg(abs(pred - y)) AS mae,
         sqrt(avg((pred - y) * (pred - y))) AS rmse, avg(pred - y) AS bias,
         {", ".join(f"avg(CASE WHEN {lo} <= y AND y <= {u} THEN 1.0 ELSE 0.0 END) AS cov_{round(100 * (1 - a))}"
                    for lo, u, a in _INTERVALS)},
         sum(y) AS total_obs, sum(pred) AS total_pred, max(y) AS max_y, max(pred) AS max_p
  FROM w GROUP BY team, level, unit, test),
p AS (
  SELECT w.team, w.level, w.unit, w.test, min(w.date) FILTER (WHERE w.y = g.max_y) AS dy,
         min(w.date) FILTER (WHERE w.pred = g.max_p) AS dp
  FROM w JOIN g USING (team, level, unit, test) GROUP BY w.team, w.level, w.unit, w.test),
card AS (
  SELECT team, level, unit, CAST(test AS INTEGER) AS test, n_weeks, wis, disp, under, over,
         wis / greatest(ybar, 1e-9) AS wis_scaled, mae, rmse, bias, cov_50, cov_80, cov_90, cov_95,
         CAST((dp - dy) // 7 AS INTEGER) AS peak_err, total_obs, total_pred,
         total_pred / greatest(total_obs, 1e-9) AS total_ratio
  FROM g JOIN p USING (team, level, unit, test))"""

_ROUNDED = ["wis", "disp", "under", "over", "wis_scaled", "mae", "rmse", "bias", "cov_50", "cov_80", "cov_90",
            "cov_95"]

FORECAST_SCORECARD_SQL = ("WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + "\nSELECT team, level, unit, test, n_weeks, "
                          + ", ".join(f"round({c}, 4) AS {c}" for c in _ROUNDED)
                          + ", peak_err, round(total_obs, 4) AS total_obs, round(total_pred, 4) AS total_pred, "
                            "round(total_ratio, 4) AS total_ratio FROM card")

# Sunday starting EW41 of the start year of test t (2021 + t).
_SEASON_START = ("(make_date(2021 + CAST(test AS INTEGER), 1, 4) - CAST(dayofweek(make_date(2021 + CAST(test AS INTEGER), 1, 4))"
                 " AS INTEGER) + 280)")

ERROR_BY_HORIZON_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + f"""
SELECT w.team, w.level, CAST((w.date - {_SEASON_START.replace("test", "w.test")}) // 7 AS INTEGER) AS week_idx,
       avg(abs(w.pred - w.y) / greatest(g.ybar, 1e-9)) AS scaled_abs_err, count(*) AS weeks
FROM w JOIN g USING (team, level, unit, test) GROUP BY 1, 2, 3
"""

CALIBRATION_TABLE_SQL = "WITH " + _SCORED_WEEKS_CTE + "\n" + " UNION ALL ".join(
    f"SELECT team, {1 - a} AS nominal, avg(CASE WHEN {lo} <= y AND y <= {u} THEN 1.0 ELSE 0.0 END) AS empirical, "
    f"count(*) AS weeks FROM w GROUP BY team" for lo, u, a in _INTERVALS)

_TAUS = [0.025, 0.05, 0.10, 0.25, 0.5, 0.75, 0.90, 0.95, 0.975]

PINBALL_LOSS_SQL = "WITH " + _SCORED_WEEKS_CTE + "\n" + " UNION ALL ".join(
    f"SELECT team, {tau} AS tau, avg(greatest({tau} * (y - {c}), ({tau} - 1) * (y - {c}))) AS loss FROM w GROUP BY team"
    for tau, c in zip(_TAUS, _QUANTILES))

PEAK_ERROR_HISTOGRAM_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + """,
teams AS (SELECT DISTINCT team FROM card),
bins AS (SELECT CAST(unnest(range(-20, 20, 2)) AS INTEGER) AS bin_start),
binned AS (SELECT team, CAST(CASE WHEN peak_err = 20 THEN 18 ELSE floor((peak_err + 20) / 2) * 2 - 20 END AS INTEGER) AS b
           FROM card WHERE peak_err BETWEEN -20 AND 20)
SELECT t.team, b.bin_start, count(x.b) AS forecasts
FROM teams t CROSS JOIN bins b LEFT JOIN binned x ON x.team = t.team AND x.b = b.bin_start
GROUP BY t.team, b.bin_start
"""

RANK_UNITS_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + """,
m AS (SELECT team, level, unit, avg(wis_scaled) AS wis_scaled FROM card GROUP BY team, level, unit),
r AS (SELECT *, row_number() OVER (PARTITION BY team, level ORDER BY wis_scaled ASC, unit ASC) AS b,
             row_number() OVER (PARTITION BY team, level ORDER BY wis_scaled DESC, unit ASC) AS wr FROM m)
SELECT team, level, 'best' AS side, CAST(b AS INTEGER) AS position, unit, wis_scaled FROM r WHERE b <= 5
UNION ALL
SELECT team, level, 'worst', CAST(wr AS INTEGER), unit, wis_scaled FROM r WHERE wr <= 5
"""

SCORE_PIVOT_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + "\n" + " UNION ALL ".join(
    f"SELECT team, level, '{m}' AS measure, "
    + ", ".join(f"avg({m}) FILTER (WHERE test = {t}) AS s{2021 + t}" for t in (1, 2, 3, 4))
    + " FROM card GROUP BY team, level" for m in ("wis", "wis_scaled"))

SCORE_SUMMARY_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + """
SELECT team, level, test, avg(wis) AS wis, avg(disp) AS disp, avg(under) AS under, avg(over) AS over,
       avg(wis_scaled) AS wis_scaled, avg(cov_95) AS cov_95, count(*) AS forecasts
FROM card GROUP BY GROUPING SETS ((team, level, test), (team, level), (team))
"""

TEAM_LEADERBOARD_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + """,
per_level AS (SELECT level, count(DISTINCT team) AS teams FROM card GROUP BY level),
common AS (SELECT c.level, c.unit, c.test FROM card c GROUP BY c.level, c.unit, c.test
           HAVING count(DISTINCT c.team) = (SELECT teams FROM per_level pl WHERE pl.level = c.level)),
agg AS (SELECT c.level, c.team, avg(c.wis_scaled) AS wis_scaled, avg(c.cov_95) AS cov_95, count(*) AS forecasts
        FROM card c JOIN common USING (level, unit, test) GROUP BY c.level, c.team)
SELECT level, team, wis_scaled, cov_95, forecasts,
       CAST(row_number() OVER (PARTITION BY level ORDER BY wis_scaled, team) AS INTEGER) AS rank FROM agg
"""

UNIT_REPORT_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + """
SELECT team, level, unit, avg(wis) AS wis, avg(wis_scaled) AS wis_scaled, avg(cov_95) AS cov_95,
       avg(abs(peak_err)) AS abs_peak_err, count(*) FILTER (WHERE total_obs >= 50) AS outbreaks, count(*) AS seasons
FROM card GROUP BY team, level, unit
"""

_EPIWEEK = "CAST((dayofyear({d} + 3) - 1) // 7 + 1 AS INTEGER)"

SEASON_REPORT_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + f"""
SELECT c.unit, CAST(2021 + c.test AS VARCHAR) || '-' || CAST(2022 + c.test AS VARCHAR) AS season,
       c.total_obs >= 50 AS outbreak, round(c.wis, 4) AS wis, round(c.wis_scaled, 4) AS wis_scaled,
       round(c.cov_95, 4) AS cov_95, c.peak_err, round(c.total_ratio, 4) AS total_ratio,
       {_EPIWEEK.format(d="p.dy")} AS peak_epiweek_obs, {_EPIWEEK.format(d="p.dp")} AS peak_epiweek_pred
FROM card c JOIN p ON p.team = c.team AND p.level = c.level AND p.unit = c.unit AND p.test = c.test
WHERE c.team = 'lagoa' AND c.level = 'city'
"""

SKILL_REPORT_SQL = "WITH " + _SCORED_WEEKS_CTE + "," + _CARD_CTE + f""",
per AS (
  SELECT w.team, w.level, w.unit, w.test,
         CASE WHEN sum(y) <> 0 THEN sum(abs(pred - y)) / sum(y) END AS wape,
         CASE WHEN var_pop(y) * count(*) <> 0 THEN 1 - sum((pred - y) * (pred - y)) / (var_pop(y) * count(*)) END AS nse,
         CASE WHEN var_pop(y) > 0 AND var_pop(pred) > 0 THEN corr(pred, y) END AS pearson,
         ({" + ".join(f"abs(avg(CASE WHEN {lo} <= y AND y <= {u} THEN 1.0 ELSE 0.0 END) - {1 - a})"
                      for lo, u, a in _INTERVALS)}) / 4 AS calib_err
  FROM w GROUP BY w.team, w.level, w.unit, w.test),
j AS (SELECT per.*, abs(card.peak_err) AS ape FROM per JOIN card USING (team, level, unit, test)),
m AS (SELECT team, level, unit, median(wape) AS wape, median(nse) AS nse, median(pearson) AS pearson,
             median(calib_err) AS calib_err, median(ape) AS abs_peak_err, count(*) AS seasons
      FROM j GROUP BY team, level, unit)
SELECT *, CAST(row_number() OVER (PARTITION BY team, level ORDER BY wape ASC NULLS LAST, unit) AS INTEGER) AS rank
FROM m
"""

_CARD_ROUNDED = "(" + FORECAST_SCORECARD_SQL + ")"
_EXTREMES = [("min_wis_scaled", "wis_scaled", "ASC"), ("max_wis_scaled", "wis_scaled", "DESC"),
             ("min_cov_95", "cov_95", "ASC"), ("max_abs_peak_err", "abs(peak_err)", "DESC"),
             ("max_under", "under", "DESC"), ("max_over", "over", "DESC"), ("max_total_obs", "total_obs", "DESC")]

EXTREME_CASES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{name}' AS criterion, team, level, unit, test, CAST({expr} AS DOUBLE) AS value "
    f"FROM {_CARD_ROUNDED} WHERE {expr} IS NOT NULL ORDER BY {expr} {order}, team, level, unit, test LIMIT 1)"
    for name, expr, order in _EXTREMES)

UNIT_SEASON_MATRIX_SQL = f"""
WITH c AS {_CARD_ROUNDED},
m AS (SELECT team, level, unit, {", ".join(f"max(wis_scaled) FILTER (WHERE test = {t}) AS s{2021 + t}" for t in (1, 2, 3, 4))},
             avg(wis_scaled) AS mean_scaled FROM c GROUP BY team, level, unit)
SELECT *, CAST(row_number() OVER (PARTITION BY team, level ORDER BY mean_scaled, unit) AS INTEGER) AS row_order FROM m
"""

# Each team's latest submission: its distinct rows.
_LATEST_ROWS_CTE = f"""
fr AS (SELECT DISTINCT * FROM forecast_rows),
chosen AS (
  SELECT team, level, unit, test, arg_max(submission_id, (submitted_at, submission_id)) AS submission_id
  FROM fr GROUP BY ALL),
f AS (
  SELECT DISTINCT team, level, unit, test, date, {", ".join(_QUANTILES)}
  FROM fr JOIN chosen USING (team, level, unit, test, submission_id))"""

_SEASON_END = _SEASON_START.replace("2021", "2022") + " - 7"
_GOOD_ROW = " AND ".join([f"{q} IS NOT NULL AND isfinite({q}) AND {q} >= 0" for q in _QUANTILES]
                         + [f"{b} >= {a} - 1e-9" for a, b in zip(_QUANTILES, _QUANTILES[1:])])

TEAM_ENSEMBLE_FORECAST_SQL = "WITH " + _LATEST_ROWS_CTE + f""",
valid AS (
  SELECT team, level, unit, test FROM f GROUP BY ALL
  HAVING bool_and(coalesce({_GOOD_ROW}, FALSE)) AND count(*) = count(DISTINCT date)
     AND bool_and(dayofweek(date) = 0 AND date BETWEEN {_SEASON_START} AND {_SEASON_END})
     AND count(*) = ({_SEASON_END} - {_SEASON_START}) // 7 + 1)
SELECT level, unit, CAST(test AS INTEGER) AS test, date, {", ".join(f"avg({q}) AS {q}" for q in _QUANTILES)}, count(*) AS teams
FROM f JOIN valid USING (team, level, unit, test) GROUP BY level, unit, test, date
"""

EVALUATION_PANEL_SQL = "WITH " + _LATEST_ROWS_CTE + f""",
obs AS ({OBSERVED_BY_LEVEL_SQL})
SELECT f.team, f.level, f.unit, CAST(f.test AS INTEGER) AS test,
       CAST(2021 + f.test AS VARCHAR) || '-' || CAST(2022 + f.test AS VARCHAR) AS season, f.date,
       CAST(CASE WHEN dayofweek(f.date) = 0 AND f.date BETWEEN {_SEASON_START} AND {_SEASON_END}
            THEN (f.date - {_SEASON_START}) // 7 END AS INTEGER) AS week_idx,
       {_EPIWEEK.format(d="(f.date - CAST(dayofweek(f.date) AS INTEGER))")} AS epi_week, o.obs, {", ".join("f." + q for q in _QUANTILES)}
FROM f LEFT JOIN obs o ON o.level = f.level AND o.unit = f.unit AND o.date = f.date
WHERE f.level = 'city' AND f.unit IN (SELECT unit FROM upload_log WHERE challenge = 'dengue_city')
   OR f.level = 'state' AND f.unit IN (SELECT uf FROM states WHERE uf_code <> 32)
"""
