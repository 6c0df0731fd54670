"""The latest report wins, with or without further columns."""

from __future__ import annotations

from datetime import date, datetime

from seasoncast.operators.cleaning import latest_reports


def test_latest_report_with_ties_and_nulls(spark):
    day, early, late = date(2020, 1, 5), datetime(2020, 1, 9, 1, 2, 3, 4), datetime(2020, 1, 9, 1, 2, 3, 5)
    rows = [("1", early, 9), ("1", late, 3), ("2", late, 4), ("2", late, 7), ("2", late, None), ("3", early, 5), ("3", late, None), ("4", late, 0), ("4", late, 0), ("5", early, -2)]
    cases = spark.createDataFrame([(g, "dengue", day, at, n, 1.0) for g, at, n in rows], "geocode string, disease string, date date, reported_at timestamp, casos long, casos_est double")
    found = latest_reports(cases, extra=())
    assert {(r["geocode"], r["casos"]) for r in found.collect()} == {("1", 3), ("2", 7), ("3", None), ("4", 0), ("5", -2)}
    assert found.exceptAll(latest_reports(cases).drop("casos_est").select(*found.columns)).count() == 0
