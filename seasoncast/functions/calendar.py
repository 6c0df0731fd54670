"""Epidemiological-week calendar as Spark column expressions.

Epi weeks run Sunday to Saturday. A week belongs to the year of its Wednesday
and is numbered from the week holding 4 January. A season named by its start
year Y runs from the Sunday of EW41 of Y to the Sunday of EW40 of Y+1, so it
has 52 or 53 Sundays.

Everything here is a built-in expression (no UDF), so it stays inside
whole-stage code generation. Spark's own ``weekofyear`` and
``date_trunc('week')`` start weeks on Monday and must not be used for this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEASON_FIRST_WEEK = 41   # a season starts at epi week 41 ...
SEASON_LAST_WEEK = 40    # ... and ends at epi week 40 of the next year
CUTOFF_WEEK = 25         # backtests use data up to the Saturday of epi week 25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_of(d) -> Column:
    """The date itself if it is a Sunday, else the Sunday before."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def epi_year(d) -> Column:
    return F.year(F.date_add(sunday_of(d), 3))


def epi_week(d) -> Column:
    wed = F.date_add(sunday_of(d), 3)
    return (F.floor((F.dayofyear(wed) - 1) / 7) + 1).cast("int")


def yyyyww(d) -> Column:
    return (epi_year(d) * 100 + epi_week(d)).cast("int")


def epiweek_start(year, week) -> Column:
    """Sunday starting epi week ``week`` of epi year ``year``."""
    year = F.lit(year) if isinstance(year, int) else _col(year)
    week = F.lit(week) if isinstance(week, int) else _col(week)
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(sunday_of(jan4), ((week - 1) * 7).cast("int"))


def epiweek_end(year, week) -> Column:
    """Saturday ending epi week ``week`` of epi year ``year``."""
    return F.date_add(epiweek_start(year, week), 6)


def season_start_year(d) -> Column:
    """Start year of the season holding date ``d`` (EW41 of Y .. EW40 of Y+1)."""
    return F.when(epi_week(d) >= SEASON_FIRST_WEEK, epi_year(d)).otherwise(epi_year(d) - 1).cast("int")


def season_first_sunday(start_year) -> Column:
    return epiweek_start(start_year, SEASON_FIRST_WEEK)


def season_last_sunday(start_year) -> Column:
    y = F.lit(start_year) if isinstance(start_year, int) else _col(start_year)
    return epiweek_start(y + 1, SEASON_LAST_WEEK)


def season_weeks(start_year) -> Column:
    """Number of Sundays (52 or 53) in the season starting in ``start_year``."""
    return (F.datediff(season_last_sunday(start_year), season_first_sunday(start_year)) / 7 + 1).cast("int")


def season_week_idx(d, start_year) -> Column:
    """0-based week position of date ``d`` in the season of ``start_year``."""
    return F.floor(F.datediff(sunday_of(d), season_first_sunday(start_year)) / 7).cast("int")


def season_label(start_year) -> Column:
    y = _col(start_year)
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def cutoff_saturday(start_year) -> Column:
    """Saturday ending EW25 of the start year: the last day a backtest may see."""
    return epiweek_end(start_year, CUTOFF_WEEK)


def test_start_year(test) -> Column:
    """Backtests 1-4 forecast the seasons starting 2022-2025."""
    return (_col(test) + 2021).cast("int")


def week_cycle(week_of_year) -> Column:
    """Season position of an epi week: EW41 -> 1, EW52 -> 12, EW53 and EW1 -> 13."""
    w = _col(week_of_year)
    return F.when(w >= SEASON_FIRST_WEEK, w - 40).otherwise(w + 12).cast("int")


def season_calendar(years: DataFrame, year_col: str = "start_year") -> DataFrame:
    """Expand a table of season start years into one row per season Sunday.

    Output: start_year, week_idx (0-based), date, epi_year, epi_week, season.
    The input is a small table of distinct years, so this is cheap to
    broadcast into later joins.
    """
    y = F.col(year_col)
    return (
        years.select(y.cast("int").alias("start_year")).distinct()
        .select(
            "start_year",
            F.posexplode(F.sequence(season_first_sunday("start_year"), season_last_sunday("start_year"),
                                    F.expr("INTERVAL 7 DAYS"))).alias("week_idx", "date"),
        )
        .select(
            "start_year",
            F.col("week_idx").cast("int").alias("week_idx"),
            "date",
            epi_year("date").alias("epi_year"),
            epi_week("date").alias("epi_week"),
            season_label(F.col("start_year")).alias("season"),
        )
    )


def years_frame(spark: SparkSession, years: list[int], name: str = "start_year") -> DataFrame:
    return spark.createDataFrame([(int(y),) for y in years], f"{name} int")
