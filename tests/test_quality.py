"""Case data quality: counts of defects, and one pass over the reports."""

from __future__ import annotations

import datetime as dt

from seasoncast.operators.quality import case_data_quality


def test_defects_are_counted_in_one_pass_over_the_reports(spark):
    first, fourth = dt.date(2024, 1, 7), dt.date(2024, 1, 28)
    reports = spark.createDataFrame([
        ("1100001", "dengue", first, 1), ("1100001", "dengue", first, 1), ("1100001", " Dengue", first, 2),
        ("1100001", "dengue", fourth, None), ("1100002", "dengue", first, 3), ("3500001", "dengue", first, 4),
    ], "geocode string, disease string, date date, casos bigint")
    found = case_data_quality(reports)
    assert sorted(map(tuple, found.collect())) == [(11, 5, 1, 1, 1, 1, 2), (35, 1, 0, 0, 0, 0, 0)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
