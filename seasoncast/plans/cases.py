"""Jobs over the clean weekly case series: calendar, seasons, incidence, windows.

All jobs read raw ``cases`` (and lookups) under ``root`` and derive the clean
series themselves, so each one works on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.operators import episodes as ep
from seasoncast.operators import seasons as se
from seasoncast.operators import series as sr
from seasoncast.operators.cleaning import clean_cases, dengue_weekly
from seasoncast.operators.evaluation import observed_by_level
from seasoncast.operators.touching import touching_pairs
from seasoncast.session import ensure_checkpoint_dir
from seasoncast.sources.tables import read_table

CASE_COLUMNS = ["geocode", "disease", "date", "casos", "casos_est", "reported_at"]


def _cases(spark: SparkSession, root: str, columns=CASE_COLUMNS) -> DataFrame:
    return read_table(spark, root, "cases", list(columns))


def _dengue(spark: SparkSession, root: str, null_as_zero: bool = True) -> DataFrame:
    return dengue_weekly(_cases(spark, root), null_as_zero)


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every season's Sundays with index, epi week and label, for seasons the data touches."""
    dates = _cases(spark, root, ["date"]).filter(F.col("date").isNotNull())
    years = dates.select(cal.season_start_year("date").alias("start_year")).distinct()
    return cal.season_calendar(years)


def epiweek_of_date(spark: SparkSession, root: str) -> DataFrame:
    """Epi year, week, Sunday and Saturday of every case date; rows whose epiweek disagrees."""
    rows = _cases(spark, root, ["date", "epiweek"]).filter(F.col("date").isNotNull())
    code = cal.yyyyww("date")
    per_date = rows.groupBy("date").agg(
        F.count(F.when(F.col("epiweek").isNotNull() & (F.col("epiweek") != code), 1)).alias("mismatched_rows"))
    sunday = cal.sunday_of("date")
    return per_date.select(
        "date", sunday.alias("sunday"), F.date_add(sunday, 6).alias("saturday"),
        cal.epi_year("date").alias("epi_year"), cal.epi_week("date").alias("epi_week"),
        code.alias("yyyyww"), "mismatched_rows")


def eligible_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per unit and disease and the 50-case gate."""
    return se.eligible_seasons(clean_cases(_cases(spark, root), estimates=False))


def cumulative_cases(spark: SparkSession, root: str) -> DataFrame:
    """Running case totals within each unit, disease and season."""
    return se.cumulative_cases(clean_cases(_cases(spark, root), estimates=False))


def observed_season_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Observed peak, onset, end and duration of each unit's dengue season."""
    return se.observed_season_peaks(_dengue(spark, root))


def _city_weeks(spark: SparkSession, root: str) -> DataFrame:
    cities = observed_by_level(_cases(spark, root), read_table(spark, root, "states", ["uf_code", "uf"])).filter("level = 'city'")
    return cities.select(F.col("unit").alias("geocode"), "date", F.col("obs").alias("casos"))


def outbreak_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of weeks in which a unit had more dengue cases than its earlier seasons had at that time."""
    return ep.outbreak_episodes(_city_weeks(spark, root))


def outbreak_waves(spark: SparkSession, root: str) -> DataFrame:
    """Outbreak episodes joined across neighbouring units: where each wave began and how far it spread."""
    ensure_checkpoint_dir(spark)
    neighbours = touching_pairs(read_table(spark, root, "municipalities", ["geocode", "rings"])).checkpoint()
    return ep.outbreak_waves(ep.episode_weeks(_city_weeks(spark, root)).checkpoint(), neighbours)


def top_units_by_season(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten units with most dengue cases in each season."""
    totals = se.eligible_seasons(clean_cases(_cases(spark, root), "dengue", estimates=False))
    return se.top_units_by_season(totals, k)


def state_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per state and season: municipalities, reporting units, units with an eligible season."""
    seasons = se.eligible_seasons(clean_cases(_cases(spark, root), "dengue", estimates=False))
    return se.state_coverage(seasons, read_table(spark, root, "municipalities", ["geocode"]))


def time_index(spark: SparkSession, root: str) -> DataFrame:
    """Whole weeks since the table's earliest date, with year and month."""
    keys = _cases(spark, root, ["geocode", "date"])
    d0 = keys.agg(F.min("date")).first()[0]
    return sr.time_index(keys, d0)


def seasonal_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Season cycle index of each case week and its sine and cosine."""
    return sr.seasonal_encoding(_cases(spark, root, ["geocode", "date", "epiweek"]))


def incidence_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly dengue cases per 100,000 people for every unit and week."""
    return sr.incidence(_dengue(spark, root), read_table(spark, root, "population"))


def state_weekly_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Weekly dengue incidence per state with the number of reporting units."""
    rates = incidence_rate(spark, root)
    return sr.state_weekly_incidence(rates, read_table(spark, root, "states", ["uf_code", "uf"]))


def trailing_windows(spark: SparkSession, root: str) -> DataFrame:
    """Full 53-week windows of weekly dengue cases per unit."""
    return sr.trailing_windows(_dengue(spark, root))


def history_at_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's dengue history at each backtest cutoff, for units reaching it."""
    return sr.history_at_cutoff(_dengue(spark, root))


def lookback_samples(spark: SparkSession, root: str) -> DataFrame:
    """Training samples of 20 to 52 past weeks and one target week per unit."""
    dense = sr.densify_weekly(_dengue(spark, root, null_as_zero=False))
    return sr.lookback_samples(dense)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows and one validation sample per series, without later weeks in training."""
    samples = lookback_samples(spark, root).select("geocode", "target_date")
    latest = samples.agg(F.max("target_date")).first()[0]
    return sr.temporal_split(samples, latest)


# Reference SQL (DuckDB, raw tables registered as views) stating what the jobs above return.

# Clean case rows: per (geocode, disease, date) the report with the latest reported_at, then larger casos.
CLEAN_CASES_SQL = """
clean AS (
  SELECT geocode, disease, date, coalesce(casos, 0) AS casos FROM (
    SELECT geocode, lower(trim(disease)) AS disease, date, casos,
           row_number() OVER (PARTITION BY geocode, lower(trim(disease)), date
                              ORDER BY reported_at DESC, casos DESC NULLS LAST) AS rn
    FROM cases WHERE geocode IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
weeks AS (
  SELECT *, year(date - CAST(dayofweek(date) AS INTEGER) + 3) AS ey,
         (dayofyear(date - CAST(dayofweek(date) AS INTEGER) + 3) - 1) // 7 + 1 AS ew FROM clean),
seasons AS (
  SELECT geocode, disease, date, casos, CAST(CASE WHEN ew >= 41 THEN ey ELSE ey - 1 END AS INTEGER) AS start_year
  FROM weeks)
"""

INCIDENCE_RATE_SQL = "WITH " + CLEAN_CASES_SQL + """,
known AS (
  SELECT geocode, year, max(population) AS population FROM population
  WHERE population IS NOT NULL AND population <> 0 GROUP BY geocode, year),
dengue AS (SELECT geocode, date, casos, year(date) AS year FROM clean WHERE disease = 'dengue')
SELECT d.geocode, d.date, d.casos,
       (SELECT k.population FROM known k WHERE k.geocode = d.geocode AND k.year <= d.year
        ORDER BY k.year DESC LIMIT 1) AS population,
       coalesce(d.casos * 100000.0 / (SELECT k.population FROM known k WHERE k.geocode = d.geocode
        AND k.year <= d.year ORDER BY k.year DESC LIMIT 1), 0.0) AS incidence
FROM dengue d
"""

ELIGIBLE_SEASONS_SQL = "WITH " + CLEAN_CASES_SQL + """
SELECT geocode, disease, start_year, CAST(sum(casos) AS BIGINT) AS total_cases, count(*) AS weeks,
       sum(casos) >= 50 AS eligible
FROM seasons GROUP BY geocode, disease, start_year
"""

CUMULATIVE_CASES_SQL = "WITH " + CLEAN_CASES_SQL + """
SELECT geocode, disease, date, start_year,
       CAST(row_number() OVER w - 1 AS INTEGER) AS pos, casos,
       CAST(sum(casos) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cases,
       CAST(casos - coalesce(lag(casos) OVER w, casos) AS BIGINT) AS weekly_change
FROM seasons WINDOW w AS (PARTITION BY geocode, disease, start_year ORDER BY date)
"""

TOP_UNITS_BY_SEASON_SQL = "WITH " + CLEAN_CASES_SQL + """,
totals AS (SELECT geocode, start_year, CAST(sum(casos) AS BIGINT) AS total_cases FROM seasons
           WHERE disease = 'dengue' GROUP BY geocode, start_year)
SELECT start_year, CAST(position AS INTEGER) AS position, geocode, total_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY start_year ORDER BY total_cases DESC, geocode) AS position
  FROM totals) WHERE position <= 10
"""

# Sunday starting epi week 1 of year y: the Sunday on or before 4 January.
_WEEK1 = "(make_date({y}, 1, 4) - CAST(dayofweek(make_date({y}, 1, 4)) AS INTEGER))"

SEASON_CALENDAR_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM cases WHERE date IS NOT NULL),
w AS (SELECT year(date - CAST(dayofweek(date) AS INTEGER) + 3) AS ey,
             (dayofyear(date - CAST(dayofweek(date) AS INTEGER) + 3) - 1) // 7 + 1 AS ew FROM d),
years AS (SELECT DISTINCT CAST(CASE WHEN ew >= 41 THEN ey ELSE ey - 1 END AS INTEGER) AS y FROM w),
sundays AS (
  SELECT y AS start_year, CAST(unnest(generate_series({_WEEK1.format(y='y')} + 280,
         {_WEEK1.format(y='y + 1')} + 273, INTERVAL 7 DAY)) AS DATE) AS date FROM years)
SELECT start_year, CAST(row_number() OVER (PARTITION BY start_year ORDER BY date) - 1 AS INTEGER) AS week_idx,
       date, CAST(year(date + 3) AS INTEGER) AS epi_year,
       CAST((dayofyear(date + 3) - 1) // 7 + 1 AS INTEGER) AS epi_week,
       CAST(start_year AS VARCHAR) || '-' || CAST(start_year + 1 AS VARCHAR) AS season
FROM sundays
"""

EPIWEEK_OF_DATE_SQL = """
WITH r AS (SELECT date, epiweek, date - CAST(dayofweek(date) AS INTEGER) AS sunday FROM cases WHERE date IS NOT NULL),
e AS (SELECT *, CAST(year(sunday + 3) AS INTEGER) AS epi_year,
             CAST((dayofyear(sunday + 3) - 1) // 7 + 1 AS INTEGER) AS epi_week FROM r)
SELECT date, sunday, sunday + 6 AS saturday, epi_year, epi_week, CAST(100 * epi_year + epi_week AS INTEGER) AS yyyyww,
       count(*) FILTER (WHERE epiweek IS NOT NULL AND epiweek <> 100 * epi_year + epi_week) AS mismatched_rows
FROM e GROUP BY date, sunday, epi_year, epi_week
"""

TIME_INDEX_SQL = """
WITH k AS (SELECT DISTINCT geocode, date FROM cases WHERE date IS NOT NULL),
d0 AS (SELECT min(date) AS d0 FROM cases)
SELECT geocode, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST((date - d0) // 7 AS INTEGER) AS time_idx
FROM k, d0
"""

SEASONAL_ENCODING_SQL = """
WITH r AS (
  SELECT geocode, date,
         coalesce(epiweek % 100, (dayofyear(date - CAST(dayofweek(date) AS INTEGER) + 3) - 1) // 7 + 1) AS w
  FROM cases WHERE date IS NOT NULL),
k AS (SELECT geocode, date, CAST(min(w) AS INTEGER) AS week_of_year FROM r GROUP BY geocode, date),
c AS (SELECT *, CAST(CASE WHEN week_of_year >= 41 THEN week_of_year - 40 ELSE week_of_year + 12 END AS INTEGER)
      AS week_cycle FROM k)
SELECT geocode, date, week_of_year, week_cycle, sin(2 * pi() * week_cycle / 52) AS sin_cycle,
       cos(2 * pi() * week_cycle / 52) AS cos_cycle FROM c
"""

# Saturday ending EW25 of each backtest's start year (2021 + test).
_CUTOFFS_SQL = ("SELECT t AS test, " + _WEEK1.format(y="2021 + t") + " + 174 AS cutoff "
                "FROM (SELECT unnest([1, 2, 3, 4]) AS t)")

HISTORY_AT_CUTOFF_SQL = "WITH " + CLEAN_CASES_SQL + f""",
dengue AS (SELECT geocode, date, casos FROM clean WHERE disease = 'dengue'),
cut AS ({_CUTOFFS_SQL}),
last AS (SELECT c.test, d.geocode, max(d.date) AS last FROM dengue d JOIN cut c ON d.date <= c.cutoff
         GROUP BY c.test, d.geocode)
SELECT CAST(c.test AS INTEGER) AS test, d.geocode, d.date, d.casos
FROM dengue d JOIN cut c ON d.date <= c.cutoff JOIN last l ON l.test = c.test AND l.geocode = d.geocode
WHERE l.last >= c.cutoff - 6
"""

STATE_WEEKLY_INCIDENCE_SQL = f"""
WITH rates AS ({INCIDENCE_RATE_SQL}),
per AS (SELECT CAST(substr(geocode, 1, 2) AS INTEGER) AS uf_code, date, CAST(sum(casos) AS BIGINT) AS casos,
               CAST(coalesce(sum(population), 0) AS BIGINT) AS population, count(*) AS reporting_units
        FROM rates GROUP BY 1, 2)
SELECT p.uf_code, s.uf, p.date, p.casos, p.population,
       CASE WHEN p.population <> 0 THEN p.casos * 100000.0 / p.population END AS incidence, p.reporting_units
FROM per p LEFT JOIN states s ON s.uf_code = p.uf_code
"""

OBSERVED_SEASON_PEAKS_SQL = "WITH " + CLEAN_CASES_SQL + """,
d AS (SELECT geocode, start_year, date, casos FROM seasons WHERE disease = 'dengue'),
pk AS (SELECT geocode, start_year, max(casos) AS peak_cases FROM d GROUP BY geocode, start_year),
j AS (SELECT d.*, pk.peak_cases, (pk.peak_cases = 0 OR d.casos >= 0.05 * pk.peak_cases) AS active
      FROM d JOIN pk USING (geocode, start_year))
SELECT geocode, start_year, min(date) FILTER (WHERE casos = peak_cases) AS peak_date,
       CAST(max(peak_cases) AS BIGINT) AS peak_cases, min(date) FILTER (WHERE active) AS onset,
       max(date) FILTER (WHERE active) AS end_date,
       CAST((max(date) FILTER (WHERE active) - min(date) FILTER (WHERE active)) // 7 AS INTEGER) AS duration_weeks
FROM j GROUP BY geocode, start_year
"""

STATE_COVERAGE_SQL = "WITH " + CLEAN_CASES_SQL + """,
t AS (SELECT geocode, start_year, sum(casos) AS total FROM seasons WHERE disease = 'dengue'
      GROUP BY geocode, start_year),
u AS (SELECT TRY_CAST(substr(geocode, 1, 2) AS INTEGER) AS uf_code, count(*) AS units FROM municipalities GROUP BY 1)
SELECT TRY_CAST(substr(t.geocode, 1, 2) AS INTEGER) AS uf_code, t.start_year, coalesce(max(u.units), 0) AS units,
       count(DISTINCT t.geocode) AS reporting, count(DISTINCT t.geocode) FILTER (WHERE t.total >= 50) AS eligible
FROM t LEFT JOIN u ON u.uf_code = TRY_CAST(substr(t.geocode, 1, 2) AS INTEGER)
GROUP BY 1, 2
"""

TRAILING_WINDOWS_SQL = "WITH " + CLEAN_CASES_SQL + """
SELECT geocode, date, w AS window FROM (
  SELECT geocode, date,
         array_agg(casos) OVER (PARTITION BY geocode ORDER BY date ROWS BETWEEN 52 PRECEDING AND CURRENT ROW) AS w,
         row_number() OVER (PARTITION BY geocode ORDER BY date) AS rn
  FROM clean WHERE disease = 'dengue')
WHERE rn >= 53
"""

# Dense weekly dengue series (gaps and nulls take the last earlier value) and samples of up to 52 past weeks.
LOOKBACK_SAMPLES_SQL = """
WITH clean AS (
  SELECT geocode, date - CAST(dayofweek(date) AS INTEGER) AS date, casos FROM (
    SELECT geocode, date, casos,
           row_number() OVER (PARTITION BY geocode, date ORDER BY reported_at DESC, casos DESC NULLS LAST) AS rn
    FROM cases WHERE lower(trim(disease)) = 'dengue' AND geocode IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1),
span AS (SELECT geocode, min(date) AS lo, max(date) AS hi FROM clean GROUP BY geocode),
grid AS (SELECT geocode, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM span),
dense AS (
  SELECT g.geocode, g.date,
         last_value(c.casos IGNORE NULLS) OVER (PARTITION BY g.geocode ORDER BY g.date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS casos
  FROM grid g LEFT JOIN clean c USING (geocode, date)),
s AS (
  SELECT geocode, date AS target_date, casos AS target,
         array_agg(casos) OVER (PARTITION BY geocode ORDER BY date ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS history,
         row_number() OVER (PARTITION BY geocode ORDER BY date) - 1 AS earlier
  FROM dense)
SELECT geocode, target_date, target, history, CAST(len(history) AS INTEGER) AS length FROM s WHERE earlier >= 20
"""

TEMPORAL_SPLIT_SQL = "WITH samples AS (" + LOOKBACK_SAMPLES_SQL + """),
m AS (SELECT geocode, max(target_date) AS last FROM samples GROUP BY geocode),
g AS (SELECT max(target_date) AS latest FROM samples)
SELECT s.geocode, s.target_date, CASE WHEN s.target_date = m.last THEN 'valid' ELSE 'train' END AS split
FROM samples s JOIN m USING (geocode), g
WHERE s.target_date = m.last OR s.target_date < g.latest
"""

OUTBREAK_EPISODES_SQL = "WITH " + CLEAN_CASES_SQL + f""",
c AS (
  SELECT geocode, date - CAST(dayofweek(date) AS INTEGER) AS date, start_year AS sy, CAST(sum(casos) AS BIGINT) AS casos
  FROM seasons WHERE disease = 'dengue' GROUP BY ALL),
w AS (
  SELECT *, CAST(date - {_WEEK1.format(y='sy')} - 280 AS INTEGER) // 7 AS idx,
         CAST({_WEEK1.format(y='sy + 1')} - {_WEEK1.format(y='sy')} AS INTEGER) // 7 AS n FROM c),
t AS (
  SELECT a.geocode, a.date, a.casos, round(quantile_cont(CAST(b.casos AS DOUBLE), 0.975), 6) AS threshold, count(*) AS past
  FROM w a JOIN w b ON b.geocode = a.geocode AND b.sy < a.sy AND (b.idx = a.idx OR a.idx = 52 AND b.idx = 51 AND b.n = 52)
  GROUP BY ALL),
r AS (
  SELECT *, date - CAST(7 * row_number() OVER (PARTITION BY geocode ORDER BY date) AS INTEGER) AS run FROM t WHERE casos > threshold)
SELECT geocode, min(date) AS start_date, max(date) AS end_date, count(*) AS weeks, CAST(sum(casos) AS BIGINT) AS cases,
       sum(casos - threshold) AS excess, arg_max(date, (casos, -(date - DATE '2000-01-01'))) AS peak_date, min(past) AS past_seasons
FROM r GROUP BY geocode, run
"""
