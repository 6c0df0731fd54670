"""Known answers of the epi-week calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal


def _season(spark, year):
    rows = cal.season_calendar(cal.years_frame(spark, [year])).orderBy("week_idx").collect()
    return [r["date"] for r in rows]


def test_season_bounds(spark):
    expected = {
        2022: (52, dt.date(2022, 10, 9), dt.date(2023, 10, 1)),
        2023: (52, dt.date(2023, 10, 8), dt.date(2024, 9, 29)),
        2024: (52, dt.date(2024, 10, 6), dt.date(2025, 9, 28)),
        2025: (53, dt.date(2025, 10, 5), dt.date(2026, 10, 4)),
        1997: (53, dt.date(1997, 10, 5), dt.date(1998, 10, 4)),
    }
    for year, (weeks, first, last) in expected.items():
        dates = _season(spark, year)
        assert (len(dates), dates[0], dates[-1]) == (weeks, first, last)


def test_epiweek_and_cycle(spark):
    row = spark.createDataFrame([(dt.date(2025, 10, 5),)], "d date").select(
        cal.epi_year("d").alias("y"), cal.epi_week("d").alias("w"),
        F.weekofyear("d").alias("iso"), cal.epiweek_end(2022, 25).alias("cut")).first()
    assert (row["y"], row["w"], row["iso"]) == (2025, 41, 40)
    assert row["cut"] == dt.date(2022, 6, 25)
    weeks = spark.createDataFrame([(w,) for w in (41, 52, 53, 1, 40)], "w int")
    assert [r[0] for r in weeks.select(cal.week_cycle("w")).collect()] == [1, 12, 13, 13, 52]


def test_epiweek_round_trip(spark):
    days = spark.range(0, 365 * 40).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("d"))
    back = days.select("d", cal.epiweek_start(cal.epi_year("d"), cal.epi_week("d")).alias("s"),
                       cal.sunday_of("d").alias("sun"))
    assert back.filter(F.col("s") != F.col("sun")).count() == 0
