"""Delivery outbox: only pending forecasts, invalid ones held back, payloads complete and ordered."""

from __future__ import annotations

import json
import os

import pytest

from seasoncast.plans import delivery as pd_

QUANTILES = ["lower_95", "lower_90", "lower_80", "lower_50", "pred", "upper_50", "upper_80", "upper_90", "upper_95"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def outbox(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, pd_.delivery_outbox(spark, root).toPandas(), pd_.pending_deliveries(spark, root).toPandas()


def test_outbox_holds_exactly_the_pending_forecasts(outbox):
    _, box, pending = outbox
    assert len(box) > 0
    key = ["challenge", "test", "unit"]
    assert not box.duplicated(key).any()
    assert set(map(tuple, box[key].to_numpy())) == set(map(tuple, pending[key].to_numpy()))


def test_status_follows_the_validation_rules(outbox):
    _, box, _ = outbox
    for _, row in box.iterrows():
        errors = list(row["errors"]) if row["errors"] is not None else []
        assert row["status"] == ("invalid" if errors else "ready")
        assert errors == sorted(errors) and set(errors) <= set(range(1, 8))


def test_payload_rows_are_sorted_and_complete(outbox):
    _, box, _ = outbox
    for _, row in box.iterrows():
        payload = json.loads(row["payload"])
        dates = [r["date"] for r in payload]
        assert dates == sorted(dates)
        assert len(set(dates)) == row["n_rows"]
        assert all(set(QUANTILES) <= set(r) for r in payload)
        if row["challenge"] == "dengue_city":
            assert row["adm_2"] == row["unit"] and row["adm_1"] is not None
        else:
            assert row["adm_2"] is None and row["adm_1"] == row["unit"]
