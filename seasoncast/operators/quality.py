"""Data-quality profiles and audits of the raw tables.

Profiles are single grouped aggregates. The exact median is computed from a
value histogram (count per distinct value, then a running count), so no task
ever holds all values of a large group; approximate statistics use Spark's
bounded-memory sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import normalise_label, uf_code

LATE_AFTER_DAYS = 14


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null (and NaN, for floating columns) counts per table and column, non-zero only."""
    parts = []
    for name, df in tables.items():
        counts = []
        for field in df.schema.fields:
            c = F.col(field.name)
            missing = c.isNull()
            if isinstance(field.dataType, (DoubleType, FloatType)):
                missing = missing | F.isnan(c)
            counts.append(F.struct(F.lit(field.name).alias("column_name"),
                                   F.count(F.when(missing, 1)).alias("nulls")))
        one = df.agg(F.array(*counts).alias("c"), F.count(F.lit(1)).alias("rows"))
        parts.append(one.select(F.lit(name).alias("table_name"), F.explode("c").alias("c"), "rows").select(
            "table_name", "c.column_name", "c.nulls", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("nulls") > 0)


def exact_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    Built from a histogram of (group, value) counts, which is as large as the
    number of distinct values, not the number of rows.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(value)
    ranked = hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*group)))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    start = F.col("_cum") - F.col("_n")
    at_lo = (start <= lo) & (lo < F.col("_cum"))
    at_hi = (start <= hi) & (hi < F.col("_cum"))
    return ranked.groupBy(*group).agg(
        ((F.max(F.when(at_lo, F.col(value))) + F.max(F.when(at_hi, F.col(value)))) / 2.0)
        .cast("double").alias("median"))


def panel_profile(cases: DataFrame) -> DataFrame:
    """Rows, date range, units, median and null count of casos per normalised disease."""
    df = cases.withColumn("disease", normalise_label("disease"))
    base = df.groupBy("disease").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.countDistinct("geocode").alias("units"),
        F.count(F.when(F.col("casos").isNull(), 1)).alias("null_casos"),
    )
    med = exact_median(df, ["disease"], "casos").withColumnRenamed("median", "median_casos")
    return base.join(med, base["disease"].eqNullSafe(med["disease"]), "left").select(
        base["disease"], "rows", "min_date", "max_date", "units", "median_casos", "null_casos")


def case_data_quality(cases: DataFrame) -> DataFrame:
    """Per state: rows, exact repeats, revised keys, label variants, null counts, missing weeks.

    The raw rows are shuffled once, by unit. Distinct rows with their multiplicity,
    the weeks they report and the units' spans are then counted in place, each from
    the one before, and only the units' sums are shuffled again.
    """
    cols = cases.columns
    distinct_rows = cases.repartition("geocode").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_disease", normalise_label("disease"))
    weeks = distinct_rows.groupBy("geocode", "_disease", "date").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("exact_repeats"),
        F.sum(F.when(F.col("disease") != F.col("_disease"), F.col("_n")).otherwise(0)).alias("label_variants"),
        F.sum(F.when(F.col("casos").isNull(), F.col("_n")).otherwise(0)).alias("null_casos"),
        (F.count(F.lit(1)) > 1).cast("int").alias("revised_keys"))
    counts = ("rows", "exact_repeats", "revised_keys", "label_variants", "null_casos")
    span = F.floor(F.datediff(F.max("date"), F.min("date")) / 7) + 1 - F.count("date")
    units = weeks.groupBy("geocode", "_disease").agg(*[F.sum(c).alias(c) for c in counts], span.alias("missing_weeks"))
    out = units.groupBy(uf_code("geocode").alias("uf_code")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.sum("missing_weeks"), F.lit(0)).cast("bigint").alias("missing_weeks"))
    return out.select("uf_code", *counts, "missing_weeks")


def late_report_audit(cases: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per state and week: rows, rows published more than ``late_after`` days late, max delay."""
    delay = F.floor((F.unix_micros("reported_at") - F.unix_date("date").cast("bigint") * 86400000000)
                    / F.lit(86400000000)).cast("int")
    rows = cases.filter(F.col("date").isNotNull() & F.col("reported_at").isNotNull()).select(
        uf_code("geocode").alias("uf_code"), "date", delay.alias("delay_days"))
    return rows.groupBy("uf_code", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("delay_days") > late_after, 1)).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"))


def approx_reporting_units(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting units per (state, disease, week) with HyperLogLog++."""
    return cases.select(uf_code("geocode").alias("uf_code"), normalise_label("disease").alias("disease"),
                        "date", "geocode").groupBy("uf_code", "disease", "date").agg(
        F.approx_count_distinct("geocode", rsd).alias("units"))


def approx_incidence_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of weekly unit incidence per state and season (bounded sketch)."""
    df = rates.select(uf_code("geocode").alias("uf_code"), cal.season_start_year("date").alias("start_year"),
                      "incidence")
    q = F.percentile_approx("incidence", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("uf_code", "start_year").agg(q.alias("q")).select(
        "uf_code", "start_year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def climate_anomalies(climate: DataFrame) -> DataFrame:
    """Weekly temperature and rainfall anomalies against the unit's mean for the same epi week."""
    per_date = climate.filter(F.col("geocode").isNotNull() & F.col("date").isNotNull()).groupBy(
        "geocode", "date").agg(F.avg("temp_med").alias("temp"), F.avg("precip_med").alias("precip"))
    per_date = per_date.withColumn("epi_week", cal.epi_week("date"))
    clim = Window.partitionBy("geocode", "epi_week")
    return per_date.select(
        "geocode", "date", "epi_week",
        (F.col("temp") - F.avg("temp").over(clim)).alias("temp_anom"),
        (F.col("precip") - F.avg("precip").over(clim)).alias("precip_anom"))
