"""Approximate aggregates against exact answers, and the target normalisation round trip."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from seasoncast.plans import cases as pc
from seasoncast.plans import fitting as pf
from seasoncast.plans import quality as pq


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_reporting_units_within_six_percent(spark, medium):
    duckdb = pytest.importorskip("duckdb")
    got = pq.approx_reporting_units(spark, medium).toPandas()
    want = duckdb.sql(f"""
        SELECT CAST(substr(geocode, 1, 2) AS INTEGER) AS uf_code, lower(trim(disease)) AS disease, date,
               count(DISTINCT geocode) AS exact
        FROM read_parquet('{medium}/cases.parquet') GROUP BY 1, 2, 3""").df()
    got["date"] = pd.to_datetime(got["date"])
    want["date"] = pd.to_datetime(want["date"])
    both = got.merge(want, on=["uf_code", "disease", "date"], how="outer")
    assert len(both) == len(got) == len(want)
    assert (abs(both["units"] - both["exact"]) <= 0.06 * both["exact"]).all()


def test_approx_incidence_quantiles_rank_within_one_percent(spark, medium):
    got = pq.approx_incidence_quantiles(spark, medium).toPandas()
    rates = pc.incidence_rate(spark, medium).toPandas()
    rates["date"] = pd.to_datetime(rates["date"])
    wed = rates["date"] - pd.to_timedelta((rates["date"].dt.dayofweek + 1) % 7, unit="D") + pd.Timedelta(days=3)
    week = (wed.dt.dayofyear - 1) // 7 + 1
    rates["start_year"] = np.where(week >= 41, wed.dt.year, wed.dt.year - 1)
    rates["uf_code"] = rates["geocode"].str[:2].astype(int)
    groups = {k: np.sort(g["incidence"].to_numpy()) for k, g in rates.groupby(["uf_code", "start_year"])}
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        values = groups[(row["uf_code"], row["start_year"])]
        n = len(values)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(values, row[col], side="left")
            hi = np.searchsorted(values, row[col], side="right")
            target = p * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n + 1, (row.to_dict(), col)


def test_normalised_targets_restore_their_values(spark, data_dir):
    out = pf.normalize_targets(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert len(out) > 0
    assert np.allclose(out["restored"], out["value"], rtol=1e-6, atol=1e-9)
    for _, g in out.groupby(["geocode", "target"]):
        if len(g) > 1 and g["z"].std() > 0:
            assert abs(g["z"].mean()) < 1e-6
