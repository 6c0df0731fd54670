"""Per-unit weekly series: incidence, calendar features and sliding windows.

Windows are always partitioned by the unit, so a unit's series is the largest
thing one task sorts; sliding frames are bounded row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import uf_code

BACKTESTS = (1, 2, 3, 4)


def known_population(population: DataFrame) -> DataFrame:
    """Largest known (non-null, non-zero) population per (geocode, year)."""
    return population.filter(F.col("population").isNotNull() & (F.col("population") != 0)).groupBy(
        "geocode", "year").agg(F.max("population").alias("population"))


def population_as_of(keys: DataFrame, population: DataFrame) -> DataFrame:
    """Population for each (geocode, year) of ``keys``: that year's, else the nearest earlier one.

    ``keys`` is small (units x years). The known values and the wanted keys
    are unioned and a last-non-null window per geocode carries values forward.
    """
    known = known_population(population).select("geocode", "year", "population", F.lit(0).alias("_want"))
    wanted = keys.select("geocode", "year").distinct().select(
        "geocode", "year", F.lit(None).cast("bigint").alias("population"), F.lit(1).alias("_want"))
    w = Window.partitionBy("geocode").orderBy("year", "_want").rowsBetween(Window.unboundedPreceding, 0)
    filled = known.unionByName(wanted).withColumn("filled", F.last("population", ignorenulls=True).over(w))
    return filled.filter(F.col("_want") == 1).select("geocode", "year", F.col("filled").alias("population"))


def incidence(dengue: DataFrame, population: DataFrame) -> DataFrame:
    """Weekly cases per 100,000 people; 0 when the population is unknown.

    Each case week takes the known population of its year, else of the
    nearest earlier year. Known yearly values and case weeks are unioned and
    one window per unit, ordered by year with the yearly value first, carries
    the last value forward; the case table is read once and shuffled once,
    by unit, and a unit's rows (weeks plus years) are calendar-bounded.
    """
    weeks = dengue.select("geocode", "date", "casos", F.year("date").alias("year"),
                          F.lit(None).cast("bigint").alias("population"), F.lit(1).alias("_kind"))
    known = known_population(population).select(
        "geocode", F.lit(None).cast("date").alias("date"), F.lit(None).cast("bigint").alias("casos"), "year",
        "population", F.lit(0).alias("_kind"))
    w = Window.partitionBy("geocode").orderBy("year", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = weeks.unionByName(known).withColumn("population", F.last("population", ignorenulls=True).over(w))
    rate = F.when(F.col("population").isNotNull() & (F.col("population") != 0),
                  F.col("casos") * F.lit(100000.0) / F.col("population")).otherwise(F.lit(0.0))
    return filled.filter(F.col("_kind") == 1).select("geocode", "date", "casos", "population", rate.alias("incidence"))


def state_weekly_incidence(rates: DataFrame, states: DataFrame) -> DataFrame:
    """Weekly cases, known population and incidence per state, with reporting units."""
    per_state = rates.withColumn("uf_code", uf_code("geocode")).groupBy("uf_code", "date").agg(
        F.sum("casos").alias("casos"),
        F.coalesce(F.sum("population"), F.lit(0).cast("bigint")).alias("population"),
        F.count(F.lit(1)).alias("reporting_units"),
    )
    rate = F.when(F.col("population") != 0, F.col("casos") * F.lit(100000.0) / F.col("population"))
    return per_state.join(F.broadcast(states.select("uf_code", "uf")), "uf_code", "left").select(
        "uf_code", "uf", "date", "casos", "population", rate.alias("incidence"), "reporting_units")


def time_index(keys: DataFrame, d0) -> DataFrame:
    """Year, month and whole weeks since ``d0`` for distinct (geocode, date)."""
    return keys.select("geocode", "date").filter(F.col("date").isNotNull()).distinct().select(
        "geocode", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.floor(F.datediff(F.col("date"), F.lit(d0)) / 7).cast("int").alias("time_idx"))


def seasonal_encoding(cases: DataFrame) -> DataFrame:
    """Season cycle index (EW41 = 1) and its sine and cosine for distinct (geocode, date)."""
    week = F.coalesce((F.col("epiweek") % 100).cast("int"), cal.epi_week("date"))
    per_key = cases.filter(F.col("date").isNotNull()).groupBy("geocode", "date").agg(
        F.min(week).alias("week_of_year"))
    cycle = cal.week_cycle("week_of_year")
    angle = F.lit(2.0 * 3.141592653589793) * cycle / F.lit(52.0)
    return per_key.select("geocode", "date", "week_of_year", cycle.alias("week_cycle"),
                          F.sin(angle).alias("sin_cycle"), F.cos(angle).alias("cos_cycle"))


def trailing_windows(series: DataFrame, size: int = 53, value: str = "casos") -> DataFrame:
    """Full windows of ``size`` rows per geocode, labelled by their last row (oldest first)."""
    w = Window.partitionBy("geocode").orderBy("date")
    frame = w.rowsBetween(-(size - 1), 0)
    return series.select(
        "geocode", "date", F.collect_list(value).over(frame).alias("window"),
        F.row_number().over(w).alias("_rn"),
    ).filter(F.col("_rn") >= size).drop("_rn")


def history_at_cutoff(series: DataFrame, tests=BACKTESTS) -> DataFrame:
    """Each unit's history up to each backtest cutoff, for units that reach the cutoff week.

    Rows are expanded to the tests whose cutoff they precede (at most four),
    then an unordered window per (test, geocode) finds the latest date.
    """
    cutoffs = F.array(*[F.struct(F.lit(t).alias("test"), cal.cutoff_saturday(2021 + t).alias("cutoff"))
                        for t in tests])
    expanded = series.select("geocode", "date", "casos", F.explode(
        F.filter(cutoffs, lambda c: F.col("date") <= c["cutoff"])).alias("c")).select(
        F.col("c.test").alias("test"), "geocode", "date", "casos", F.col("c.cutoff").alias("cutoff"))
    last = F.max("date").over(Window.partitionBy("test", "geocode"))
    return expanded.withColumn("_last", last).filter(
        F.col("_last") >= F.date_sub(F.col("cutoff"), 6)).select("test", "geocode", "date", "casos")


def densify_weekly(series: DataFrame, value: str = "casos") -> DataFrame:
    """Make each geocode's weeks contiguous from its first to its last Sunday, filling forward.

    A missing week or null value takes the last earlier value; a leading gap
    stays null.
    """
    weekly = series.select("geocode", cal.sunday_of("date").alias("date"), value)
    bounds = weekly.groupBy("geocode").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = bounds.select("geocode", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("date"))
    w = Window.partitionBy("geocode").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(weekly, ["geocode", "date"], "left").withColumn(
        value, F.last(value, ignorenulls=True).over(w))


def lookback_samples(dense: DataFrame, min_history: int = 20, max_history: int = 52,
                     value: str = "casos") -> DataFrame:
    """Samples of up to ``max_history`` past weeks and one target week, oldest first.

    Values are wrapped in a struct before ``collect_list`` so that a leading
    null keeps its place in the history.
    """
    w = Window.partitionBy("geocode").orderBy("date")
    hist = F.collect_list(F.struct(F.col(value).alias("v"))).over(w.rowsBetween(-max_history, -1))
    out = dense.select(
        "geocode", F.col("date").alias("target_date"), F.col(value).alias("target"),
        F.transform(hist, lambda s: s["v"]).alias("history"),
        (F.row_number().over(w) - 1).alias("_earlier"),
    ).filter(F.col("_earlier") >= min_history).drop("_earlier")
    return out.withColumn("length", F.size("history").cast("int"))


def temporal_split(samples: DataFrame, latest_overall) -> DataFrame:
    """Each geocode's latest sample is validation; earlier samples before the table's end train."""
    last = F.max("target_date").over(Window.partitionBy("geocode"))
    split = (F.when(F.col("target_date") == F.col("_last"), F.lit("valid"))
             .when(F.col("target_date") < F.lit(latest_overall), F.lit("train")))
    return samples.select("geocode", "target_date", last.alias("_last")).select(
        "geocode", "target_date", split.alias("split")).filter(F.col("split").isNotNull())
