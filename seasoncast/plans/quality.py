"""Data-quality jobs over the raw case and climate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasoncast.operators import quality as qa
from seasoncast.operators.cleaning import dengue_weekly
from seasoncast.operators.series import incidence
from seasoncast.sources.tables import read_table


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw case and climate tables (non-zero only)."""
    return qa.null_profile({"cases": read_table(spark, root, "cases"),
                            "climate": read_table(spark, root, "climate")})


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per disease: rows, date range, units, median weekly count and null counts."""
    return qa.panel_profile(read_table(spark, root, "cases", ["geocode", "disease", "date", "casos"]))


def case_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per state: repeats, revisions, label variants, nulls and missing weeks in raw cases."""
    return qa.case_data_quality(read_table(spark, root, "cases"))


def late_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per state and week: rows published on time versus late."""
    return qa.late_report_audit(read_table(spark, root, "cases", ["geocode", "date", "reported_at"]))


def approx_reporting_units(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting units per state, disease and week."""
    return qa.approx_reporting_units(read_table(spark, root, "cases", ["geocode", "disease", "date"]))


def approx_incidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and upper percentiles of weekly unit incidence per state and season."""
    cases = read_table(spark, root, "cases", ["geocode", "disease", "date", "casos", "casos_est", "reported_at"])
    rates = incidence(dengue_weekly(cases), read_table(spark, root, "population"))
    return qa.approx_incidence_quantiles(rates)


def climate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Weekly temperature and rainfall anomalies against each unit's epi-week mean."""
    return qa.climate_anomalies(read_table(spark, root, "climate", ["geocode", "date", "temp_med", "precip_med"]))


# Reference SQL (DuckDB, raw tables registered as views) stating what null_profile returns.
_PROFILED = {
    "cases": ["geocode", "date", "epiweek", "casos", "casos_est", "uf", "uf_code", "disease", "reported_at"],
    "climate": ["geocode", "date", "epiweek", "temp_med", "precip_med", "rel_humid_med"],
}
_DOUBLES = {"casos_est", "temp_med", "precip_med", "rel_humid_med"}

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''}) AS nulls, "
    f"count(*) AS rows FROM {t}"
    for t, cols in _PROFILED.items() for c in cols) + ") WHERE nulls > 0"

PANEL_PROFILE_SQL = """
SELECT lower(trim(disease)) AS disease, count(*) AS rows, min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT geocode) AS units, median(casos) AS median_casos,
       count(*) FILTER (WHERE casos IS NULL) AS null_casos
FROM cases GROUP BY 1
"""

LATE_REPORT_AUDIT_SQL = """
WITH r AS (
  SELECT TRY_CAST(substr(geocode, 1, 2) AS INTEGER) AS uf_code, date,
         CAST(floor((epoch(reported_at) - epoch(CAST(date AS TIMESTAMP))) / 86400) AS INTEGER) AS delay
  FROM cases WHERE date IS NOT NULL AND reported_at IS NOT NULL)
SELECT uf_code, date, count(*) AS rows, count(*) FILTER (WHERE delay > 14) AS late_rows, max(delay) AS max_delay_days
FROM r GROUP BY uf_code, date
"""

CASE_DATA_QUALITY_SQL = """
WITH c AS (SELECT *, TRY_CAST(substr(geocode, 1, 2) AS INTEGER) AS ufc, lower(trim(disease)) AS nd FROM cases),
base AS (SELECT ufc, count(*) AS rows, count(*) FILTER (WHERE disease <> nd) AS label_variants,
                count(*) FILTER (WHERE casos IS NULL) AS null_casos FROM c GROUP BY ufc),
d AS (SELECT DISTINCT * FROM c),
rep AS (SELECT ufc, count(*) AS distinct_rows FROM d GROUP BY ufc),
rev AS (SELECT ufc, count(*) AS revised_keys FROM (
          SELECT ufc, geocode, nd, date FROM d GROUP BY ufc, geocode, nd, date HAVING count(*) > 1) GROUP BY ufc),
span AS (SELECT ufc, geocode, nd, min(date) AS lo, max(date) AS hi FROM c WHERE date IS NOT NULL GROUP BY ufc, geocode, nd),
sundays AS (SELECT ufc, geocode, nd, CAST(unnest(generate_series(lo + CAST((7 - dayofweek(lo)) % 7 AS INTEGER), hi,
                   INTERVAL 7 DAY)) AS DATE) AS date FROM span),
miss AS (SELECT s.ufc, count(*) AS missing_weeks FROM sundays s
         WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.geocode IS NOT DISTINCT FROM s.geocode
                           AND c.nd IS NOT DISTINCT FROM s.nd AND c.date = s.date)
         GROUP BY s.ufc)
SELECT b.ufc AS uf_code, b.rows, b.rows - rep.distinct_rows AS exact_repeats, coalesce(rev.revised_keys, 0) AS revised_keys,
       b.label_variants, b.null_casos, coalesce(miss.missing_weeks, 0) AS missing_weeks
FROM base b JOIN rep ON rep.ufc IS NOT DISTINCT FROM b.ufc
LEFT JOIN rev ON rev.ufc IS NOT DISTINCT FROM b.ufc LEFT JOIN miss ON miss.ufc IS NOT DISTINCT FROM b.ufc
"""

CLIMATE_ANOMALIES_SQL = """
WITH c AS (SELECT geocode, date, avg(temp_med) AS t, avg(precip_med) AS p FROM climate
           WHERE geocode IS NOT NULL AND date IS NOT NULL GROUP BY geocode, date),
e AS (SELECT *, CAST((dayofyear(date - CAST(dayofweek(date) AS INTEGER) + 3) - 1) // 7 + 1 AS INTEGER) AS ew FROM c),
clim AS (SELECT geocode, ew, avg(t) AS ct, avg(p) AS cp FROM e GROUP BY geocode, ew)
SELECT e.geocode, e.date, e.ew AS epi_week, e.t - clim.ct AS temp_anom, e.p - clim.cp AS precip_anom
FROM e JOIN clim USING (geocode, ew)
"""
