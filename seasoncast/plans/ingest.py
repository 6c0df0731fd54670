"""Ingest jobs: raw tables to clean keyed tables, with their writers.

Each ``*(spark, root)`` function returns the clean table as a lazy
DataFrame; the ``write_*`` functions run the job and store the result.
Writers overwrite only the output path they are given, never an input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators import ingest as ig
from seasoncast.sources.tables import read_table


def ingest_weekly_cases(spark: SparkSession, root: str) -> DataFrame:
    """Clean weekly case table: one validated row per unit, disease and week."""
    clean, _ = ig.split_weekly_cases(read_table(spark, root, "cases"))
    return clean


def quarantined_cases(spark: SparkSession, root: str) -> DataFrame:
    """Raw case rows rejected by validation, each with its reason."""
    _, bad = ig.split_weekly_cases(read_table(spark, root, "cases"))
    return bad


def write_weekly_cases(spark: SparkSession, root: str, out: str, quarantine_out: str) -> None:
    """Write the clean case table (partitioned by disease) and the quarantined rows.

    Rows are hashed on (disease, geocode), not on the state, so a state with
    a large share of all units still spreads over many writer tasks.
    """
    clean, bad = ig.split_weekly_cases(read_table(spark, root, "cases"))
    (clean.repartition("disease", "geocode").sortWithinPartitions("geocode", "date")
     .write.mode("overwrite").partitionBy("disease").parquet(out))
    bad.write.mode("overwrite").parquet(quarantine_out)


def ingest_climate(spark: SparkSession, root: str) -> DataFrame:
    """One clean row of observed climate per unit and week."""
    return ig.clean_climate(read_table(spark, root, "climate"))


def write_climate(spark: SparkSession, root: str, out: str) -> None:
    """Write the clean climate table, clustered by unit and week within each file."""
    ingest_climate(spark, root).sortWithinPartitions("geocode", "date").write.mode("overwrite").parquet(out)


def ingest_climate_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """One averaged climate forecast per unit and target month."""
    return ig.monthly_forecasts(read_table(spark, root, "climate_forecast"))


def ingest_ocean_indices(spark: SparkSession, root: str) -> DataFrame:
    """Ocean oscillation indices reduced to one row per calendar month."""
    return ig.monthly_ocean(read_table(spark, root, "ocean"))


def ingest_population(spark: SparkSession, root: str) -> DataFrame:
    """One population figure per unit and year, gap years filled forward."""
    return ig.yearly_population(read_table(spark, root, "population"))


def ingest_forecast_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Each team's latest submitted forecast per unit and test, one row per date."""
    return ig.latest_submissions(read_table(spark, root, "forecast_rows"))


def write_forecast_submissions(spark: SparkSession, root: str, out: str) -> None:
    """Write the latest submissions in one folder per level and test, one file per unit.

    Rows are hash-partitioned by (level, test, unit) before the write, so each
    unit's rows sit in a single task and land in a single file.
    """
    df = ingest_forecast_submissions(spark, root)
    (df.repartition("level", "test", "unit").sortWithinPartitions("team", "date")
     .write.mode("overwrite").partitionBy("level", "test", "unit").parquet(out))


def read_forecast_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_forecast_submissions`` back, keys from the paths."""
    return spark.read.parquet(path).withColumn("test", F.col("test").cast("int")).withColumn(
        "unit", F.col("unit").cast("string"))


# Reference SQL (DuckDB, raw tables registered as views) stating what the jobs above return.

INGEST_POPULATION_SQL = """
WITH known AS (
  SELECT geocode, year, max(population) AS known FROM population
  WHERE population IS NOT NULL AND population <> 0 GROUP BY geocode, year),
span AS (SELECT geocode, min(year) AS lo, max(year) AS hi FROM population
         WHERE geocode IS NOT NULL AND year IS NOT NULL GROUP BY geocode),
years AS (SELECT geocode, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS year FROM span),
filled AS (
  SELECT y.geocode, y.year,
         (SELECT k.known FROM known k WHERE k.geocode = y.geocode AND k.year <= y.year
          ORDER BY k.year DESC LIMIT 1) AS population,
         (SELECT k.known FROM known k WHERE k.geocode = y.geocode AND k.year = y.year) AS own
  FROM years y)
SELECT geocode, year, population, own IS NULL AND population IS NOT NULL AS filled FROM filled
"""

INGEST_OCEAN_INDICES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(enso) AS enso, avg(iod) AS iod, avg(pdo) AS pdo
FROM ocean WHERE date IS NOT NULL GROUP BY 1, 2
"""

INGEST_CLIMATE_SQL = """
SELECT geocode, date, avg(temp_med) AS temp_med, avg(precip_med) AS precip_med, avg(rel_humid_med) AS rel_humid_med
FROM (SELECT DISTINCT * FROM climate WHERE geocode IS NOT NULL AND date IS NOT NULL)
GROUP BY geocode, date
"""

_QUANTILES = ["lower_95", "lower_90", "lower_80", "lower_50", "pred", "upper_50", "upper_80", "upper_90", "upper_95"]

INGEST_FORECAST_SUBMISSIONS_SQL = f"""
WITH chosen AS (
  SELECT team, level, unit, test, submission_id FROM (
    SELECT team, level, unit, test, submission_id,
           row_number() OVER (PARTITION BY team, level, unit, test ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM forecast_rows) WHERE rn = 1),
r AS (SELECT DISTINCT fr.* FROM forecast_rows fr JOIN chosen USING (team, level, unit, test, submission_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team, level, unit, test, date
                               ORDER BY pred DESC NULLS LAST,
                               {", ".join(q + " DESC NULLS LAST" for q in _QUANTILES if q != "pred")}) AS rn
  FROM r)
SELECT team, level, unit, CAST(test AS INTEGER) AS test, date, submission_id, {", ".join(_QUANTILES)}
FROM ranked WHERE rn = 1
"""

# Issue month written as YYYY-MM, YYYY-MM-DD or YYYY/MM/DD.
_ISSUE = r"'^\s*(\d{4})[-/](\d{1,2})([-/]\d{1,2})?\s*$'"

INGEST_CLIMATE_FORECASTS_SQL = f"""
WITH p AS (
  SELECT geocode, forecast_months_ahead AS lead, temp_med, umid_med, precip_tot,
         TRY_CAST(regexp_extract(reference_month, {_ISSUE}, 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(reference_month, {_ISSUE}, 2) AS INTEGER) AS m
  FROM climate_forecast WHERE regexp_matches(reference_month, {_ISSUE}) AND forecast_months_ahead IS NOT NULL),
t AS (SELECT *, CAST(make_date(y, m, 1) + to_months(lead) AS DATE) AS target FROM p WHERE m BETWEEN 1 AND 12)
SELECT geocode, CAST(year(target) AS INTEGER) AS year, CAST(month(target) AS INTEGER) AS month,
       avg(temp_med) AS forecast_temp_med, avg(umid_med) AS forecast_umid_med, avg(precip_tot) AS forecast_precip_tot
FROM t GROUP BY 1, 2, 3
"""

INGEST_WEEKLY_CASES_SQL = """
WITH r AS (SELECT DISTINCT * FROM cases),
good AS (
  SELECT geocode, lower(trim(disease)) AS disease, date, casos, casos_est, reported_at FROM r
  WHERE lower(trim(disease)) IN ('dengue', 'chikungunya') AND regexp_full_match(geocode, '[0-9]{7}')
    AND date IS NOT NULL AND dayofweek(date) = 0 AND (casos IS NULL OR casos >= 0)),
w AS (
  SELECT *, row_number() OVER (PARTITION BY geocode, disease, date
                               ORDER BY reported_at DESC, casos DESC NULLS LAST, casos_est DESC NULLS LAST) AS rn
  FROM good)
SELECT geocode, disease, date, CAST(year(date + 3) AS INTEGER) AS epi_year,
       CAST((dayofyear(date + 3) - 1) // 7 + 1 AS INTEGER) AS epi_week, casos, casos_est,
       CAST(substr(geocode, 1, 2) AS INTEGER) AS uf_code, reported_at
FROM w WHERE rn = 1
"""
