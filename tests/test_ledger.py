"""The stored ledger: batches add up to one fold, replays and broken merges change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seasoncast.operators import ledger as lg
from seasoncast.operators.delivery import fold_ledger
from seasoncast.plans.delivery import upsert_upload_ledger
from seasoncast.sources.tables import read_table


def _rows(entries) -> list:
    return sorted(map(repr, entries.select("challenge", "test", "unit", "status", "msg", "logged_at", "attempts").collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batches_add_up_to_one_fold(spark, data_dir, tmp_path, tables):
    log = read_table(spark, os.path.join(data_dir, tables), "upload_log")
    path = str(tmp_path)
    assert lg.read_ledger(spark, path).count() == 0
    for k in (2, 0, 1):  # in any order
        merged = lg.merge_attempts(log.filter(F.pmod(F.xxhash64("logged_at"), F.lit(3)) == k), path)
    want = _rows(fold_ledger(log))
    assert len(want) > 0 and _rows(merged) == want
    assert _rows(upsert_upload_ledger(spark, os.path.join(data_dir, tables))) == want
    again = lg.merge_attempts(log.filter(F.pmod(F.xxhash64("logged_at"), F.lit(3)) == 0).orderBy("unit"), path)
    assert _rows(again) == want


def test_only_touched_buckets_are_rewritten_and_a_broken_merge_is_invisible(spark, small, tmp_path, monkeypatch):
    log, path = read_table(spark, small, "upload_log"), str(tmp_path)
    before = _rows(lg.merge_attempts(log, path, "first", buckets=8))
    files = set(lg.read_ledger(spark, path).inputFiles())
    late = log.limit(1).withColumn("logged_at", F.current_timestamp()).withColumn("status", F.lit("ok")).checkpoint()

    def stop(*_):
        raise RuntimeError("stopped before the new version was published")

    with monkeypatch.context() as patch:
        patch.setattr(lg, "_publish", stop)
        with pytest.raises(RuntimeError):
            lg.merge_attempts(late, path, "second")
    assert _rows(lg.read_ledger(spark, path)) == before

    after = lg.merge_attempts(late, path, "second")
    assert _rows(after) == _rows(fold_ledger(log.unionByName(late)))
    assert len(files - set(after.inputFiles())) == 1 and len(files) > 4
    assert _rows(lg.merge_attempts(log.limit(0), path, "nothing new")) == _rows(after)
