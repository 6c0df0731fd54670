"""The merge of case reports: winners, revisions and the number of shuffles."""

from __future__ import annotations

import datetime as dt

from seasoncast.sources.tables import schema_of
from seasoncast.streaming import cases as sc


def _reports(spark):
    """Made-up reports: one week repeated exactly and revised, and one whose rows differ only in where a value is missing."""
    base = {"geocode": "3100001", "date": dt.date(2020, 1, 5), "epiweek": 202002, "casos": 4, "casos_est": 4.0, "uf": "MG", "uf_code": 31,
            "disease": "dengue", "reported_at": dt.datetime(2020, 1, 9)}
    other = base | {"geocode": "3100002"}
    rows = [base, base, base | {"disease": " Dengue", "casos": 7, "reported_at": dt.datetime(2020, 3, 1)},
            other | {"epiweek": 31, "uf_code": None}, other | {"epiweek": None, "uf_code": 31}, base | {"geocode": None}]
    schema = schema_of("cases")
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def test_repeats_count_once_and_revisions_win(spark):
    clean = sc.clean_from_log(sc.fingerprint_rows(_reports(spark))).orderBy("geocode").collect()
    assert [(r["geocode"], r["disease"], r["casos"], r["revisions"]) for r in clean] == [("3100001", "dengue", 7, 1), ("3100002", "dengue", 4, 1)]


def test_reports_are_shuffled_once(spark, capsys):
    sc.clean_from_log(sc.fingerprint_rows(_reports(spark))).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_state_totals_follow_revisions(spark, tmp_path):
    merge = sc.CaseTableMerger(str(tmp_path / "tables"))
    reports = _reports(spark)
    merge(reports.filter("reported_at < '2020-02-01'"), 0)
    first = sc.read_state_totals(spark, merge.root).collect()
    merge(reports.filter("reported_at >= '2020-02-01'"), 1)
    merge(reports, 2)
    last = sc.read_state_totals(spark, merge.root).collect()
    assert [(r["uf_code"], r["casos"]) for r in first + last] == [(31, 8), (31, 11)]
