"""Ingestion of raw input tables into clean, keyed tables.

Each ingest reduces its raw table to one row per natural key with a single
grouped aggregate (map-side partial aggregation, one shuffle on the key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import is_seven_digits, normalise_label, uf_code
from seasoncast.functions.scores import QUANTILE_COLUMNS
from seasoncast.operators.cleaning import DISEASES, latest_reports
from seasoncast.operators.evaluation import latest_forecasts

CLIMATE_MEASURES = ["temp_med", "precip_med", "rel_humid_med"]
FORECAST_MEASURES = ["temp_med", "umid_med", "precip_tot"]
OCEAN_INDICES = ["enso", "iod", "pdo"]


def case_problem(df: DataFrame) -> F.Column:
    """Reason a case row is rejected, or null when it is valid."""
    return (
        F.when(~is_seven_digits("geocode"), F.lit("geocode is not seven digits"))
        .when(F.col("date").isNull(), F.lit("date is missing"))
        .when(F.dayofweek("date") != 1, F.lit("date is not a Sunday"))
        .when(F.col("casos") < 0, F.lit("casos is negative"))
        .when(~F.col("disease").isin(*DISEASES), F.lit("unknown disease"))
    )


def split_weekly_cases(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw case rows: (clean weekly table, quarantined rows with a reason).

    Clean output: one row per (geocode, disease, date) with epi year and week
    of the date, casos as given, casos_est, uf_code and the winning
    reported_at. Rows with an unknown disease label are quarantined too.
    """
    labelled = cases.withColumn("disease", normalise_label("disease")).withColumn("problem", case_problem(cases))
    quarantine = labelled.filter(F.col("problem").isNotNull())
    good = labelled.filter(F.col("problem").isNull()).drop("problem")
    clean = latest_reports(good).select(
        "geocode", "disease", "date",
        cal.epi_year("date").alias("epi_year"), cal.epi_week("date").alias("epi_week"),
        "casos", "casos_est", uf_code("geocode").alias("uf_code"), "reported_at",
    )
    return clean, quarantine


def clean_climate(climate: DataFrame) -> DataFrame:
    """One row per (geocode, date): mean of each measure's non-null values.

    Exact repeats of a whole row count once.
    """
    rows = climate.filter(F.col("geocode").isNotNull() & F.col("date").isNotNull()).distinct()
    return rows.groupBy("geocode", "date").agg(*[F.avg(c).alias(c) for c in CLIMATE_MEASURES])


def issue_month(ref: F.Column) -> F.Column:
    """First day of the issue month written as YYYY-MM, YYYY-MM-DD or YYYY/MM/DD; null if unparsable."""
    pattern = r"^\s*(\d{4})[-/](\d{1,2})([-/]\d{1,2})?\s*$"
    year = F.regexp_extract(ref, pattern, 1)
    month = F.regexp_extract(ref, pattern, 2)
    ok = ref.rlike(pattern) & (month.try_cast("int").between(1, 12))
    return F.when(ok, F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1)))


def monthly_forecasts(forecasts: DataFrame) -> DataFrame:
    """Averaged climate forecast per (geocode, target year, month), over all issues and leads."""
    issued = issue_month(F.col("reference_month"))
    rows = forecasts.select(
        "geocode", F.add_months(issued, F.col("forecast_months_ahead")).alias("target"), *FORECAST_MEASURES,
    ).filter(F.col("target").isNotNull())
    return rows.groupBy("geocode", F.year("target").alias("year"), F.month("target").alias("month")).agg(
        *[F.avg(c).alias(f"forecast_{c}") for c in FORECAST_MEASURES])


def monthly_ocean(ocean: DataFrame) -> DataFrame:
    """One row per calendar month: means of the non-null index values."""
    return ocean.filter(F.col("date").isNotNull()).groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.avg(c).alias(c) for c in OCEAN_INDICES])


def yearly_population(population: DataFrame) -> DataFrame:
    """One row per geocode and year from its first to last year, gaps filled forward.

    filled is true when the value came from an earlier year.
    """
    known = population.filter(F.col("population").isNotNull() & (F.col("population") != 0)).groupBy(
        "geocode", "year").agg(F.max("population").alias("known"))
    span = population.filter(F.col("geocode").isNotNull() & F.col("year").isNotNull()).groupBy("geocode").agg(
        F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.select("geocode", F.explode(F.sequence("lo", "hi")).alias("year"))
    w = Window.partitionBy("geocode").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    full = years.join(known, ["geocode", "year"], "left")
    value = F.last("known", ignorenulls=True).over(w)
    return full.select("geocode", "year", value.alias("population"),
                       (F.col("known").isNull() & value.isNotNull()).alias("filled"))


def latest_submissions(forecast_rows: DataFrame) -> DataFrame:
    """Each team's latest submission per (level, unit, test), one row per date.

    Exact repeats count once; if a date still has several rows, the one with
    the largest pred (then the other quantiles) is kept. Non-finite values
    are kept as given.
    """
    chosen = latest_forecasts(forecast_rows)
    order = ["pred", *[c for c in QUANTILE_COLUMNS if c != "pred"]]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("w")
    per_date = chosen.groupBy("team", "level", "unit", "test", "date", "submission_id").agg(best)
    return per_date.select("team", "level", "unit", "test", "date", "submission_id",
                           *[F.col(f"w.{c}").alias(c) for c in QUANTILE_COLUMNS])
