"""Delivery jobs: forecast validation, the upload ledger, pending work and the outbox.

A restarted delivery run reads the ledger first and skips every forecast that
was already accepted, so rerunning the jobs never repeats a delivery.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators import delivery as dl
from seasoncast.operators import ledger as lg
from seasoncast.session import scratch_path
from seasoncast.sources.tables import read_table

DELIVERING_TEAM = "lagoa"


def validate_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Check every submitted forecast against the seven format rules."""
    return dl.validation_errors(read_table(spark, root, "forecast_rows"))


def upsert_upload_ledger(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Merge the upload log into the ledger: last status per challenge, test and unit.

    ``ledger`` is the folder of a stored ledger, which each run's log adds to; the
    same log counts once. Without it the ledger is a new one in the shared
    checkpoint folder.
    """
    return lg.merge_attempts(read_table(spark, root, "upload_log"), ledger or scratch_path(spark, f"ledger-{uuid4().hex}"))


def upload_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries per challenge and final status."""
    return dl.status_counts(dl.fold_ledger(read_table(spark, root, "upload_log")))


def pending_deliveries(spark: SparkSession, root: str, team: str = DELIVERING_TEAM) -> DataFrame:
    """Forecasts of the delivering team not yet accepted according to the ledger."""
    candidates = dl.delivery_candidates(read_table(spark, root, "forecast_rows"), team)
    return dl.pending(candidates, read_table(spark, root, "upload_log")).select(
        "challenge", "test", "unit", "last_status")


def delivery_outbox(spark: SparkSession, root: str, team: str = DELIVERING_TEAM) -> DataFrame:
    """One delivery record per pending forecast, ready or held back as invalid."""
    rows = read_table(spark, root, "forecast_rows")
    candidates = dl.delivery_candidates(rows, team)
    waiting = dl.pending(candidates, read_table(spark, root, "upload_log"))
    return dl.outbox(waiting, rows, read_table(spark, root, "states", ["uf_code", "uf"]), team)


def record_outbox(spark: SparkSession, root: str, log_out: str, run_id: str) -> DataFrame:
    """Add the outcome of an outbox run to an attempt log folder and return its stored attempts.

    Each run has its own partition, ``run_id``. A run that is already stored is
    not written again.
    """
    stored = f"{log_out}/run_id={run_id}"
    dl.outbox_ledger_entries(delivery_outbox(spark, root)).write.mode("ignore").parquet(stored)
    return spark.read.parquet(stored)


def missing_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Expected unit and backtest pairs for which a team submitted no forecast."""
    return dl.missing_forecasts(read_table(spark, root, "forecast_rows", ["team", "level", "unit", "test"]))


# Reference SQL (DuckDB, raw tables registered as views) stating what the jobs above return.

# Ledger: per trimmed (challenge, test, unit) the latest attempt; equal times go to the later status in
# the order erro < dry_run < invalido < ok.
UPSERT_UPLOAD_LEDGER_SQL = """
WITH r AS (
  SELECT trim(challenge) AS challenge, trim(test) AS test, trim(unit) AS unit, status, msg, logged_at,
         CASE status WHEN 'erro' THEN 0 WHEN 'dry_run' THEN 1 WHEN 'invalido' THEN 2 WHEN 'ok' THEN 3 ELSE -1 END AS srank
  FROM upload_log WHERE challenge IS NOT NULL AND test IS NOT NULL AND unit IS NOT NULL)
SELECT challenge, test, unit, status, msg, logged_at, attempts FROM (
  SELECT *, row_number() OVER (PARTITION BY challenge, test, unit ORDER BY logged_at DESC, srank DESC) AS rn,
         count(*) OVER (PARTITION BY challenge, test, unit) AS attempts FROM r)
WHERE rn = 1
"""

UPLOAD_STATUS_COUNTS_SQL = f"""
SELECT challenge, status, count(*) AS entries FROM ({UPSERT_UPLOAD_LEDGER_SQL}) GROUP BY challenge, status
"""

MISSING_FORECASTS_SQL = """
WITH units AS (SELECT DISTINCT level, unit FROM forecast_rows),
teams AS (SELECT DISTINCT team FROM forecast_rows),
tests AS (SELECT unnest([1, 2, 3, 4]) AS test),
have AS (SELECT DISTINCT team, level, unit, test FROM forecast_rows)
SELECT t.team, u.level, u.unit, CAST(s.test AS INTEGER) AS test FROM teams t, units u, tests s
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.team = t.team AND h.level = u.level AND h.unit = u.unit
                  AND h.test = s.test)
"""

PENDING_DELIVERIES_SQL = f"""
WITH cand AS (SELECT DISTINCT 'dengue_' || level AS challenge, CAST(test AS VARCHAR) AS test, unit
              FROM forecast_rows WHERE team = 'lagoa'),
accepted AS (SELECT DISTINCT trim(challenge) AS challenge, trim(test) AS test, trim(unit) AS unit
             FROM upload_log WHERE trim(status) = 'ok'),
ledger AS ({UPSERT_UPLOAD_LEDGER_SQL})
SELECT c.challenge, c.test, c.unit, l.status AS last_status
FROM cand c LEFT JOIN ledger l ON l.challenge = c.challenge AND l.test = c.test AND l.unit = c.unit
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.challenge = c.challenge AND a.test = c.test AND a.unit = c.unit)
"""

_QUANTILES = ["lower_95", "lower_90", "lower_80", "lower_50", "pred", "upper_50", "upper_80", "upper_90", "upper_95"]
_WEEK1 = "(make_date({y}, 1, 4) - CAST(dayofweek(make_date({y}, 1, 4)) AS INTEGER))"

# A forecast is keyed by (submission_id, team, level, unit, test), so a reused id never mixes forecasts.
VALIDATE_FORECASTS_SQL = f"""
WITH fr AS (SELECT *, CAST(test AS INTEGER) AS t FROM forecast_rows),
s AS (SELECT DISTINCT submission_id, team, level, unit, t FROM fr),
season AS (
  SELECT s.submission_id, s.team, s.level, s.unit, s.t,
         CAST(unnest(generate_series({_WEEK1.format(y="2021 + s.t")} + 280,
         {_WEEK1.format(y="2022 + s.t")} + 273, INTERVAL 7 DAY)) AS DATE) AS date FROM s),
have AS (SELECT DISTINCT submission_id, team, level, unit, t, date FROM fr),
r1 AS (SELECT DISTINCT submission_id, team, level, unit, t FROM (
         (SELECT * FROM season EXCEPT SELECT * FROM have) UNION ALL (SELECT * FROM have EXCEPT SELECT * FROM season))),
gaps AS (SELECT submission_id, team, level, unit, t,
                date - lag(date) OVER (PARTITION BY submission_id, team, level, unit, t ORDER BY date) AS gap FROM have),
g AS (SELECT submission_id, team, level, unit, t, bool_or(gap <> 7) AS bad FROM gaps GROUP BY ALL),
r AS (
  SELECT submission_id, team, level, unit, t,
         bool_or(dayofweek(date) <> 0) AS r2,
         count(*) > count(DISTINCT date) AS r4,
         bool_or({" OR ".join(f"{q} IS NULL OR isnan({q})" for q in _QUANTILES)}) AS r5,
         bool_or({" OR ".join(f"{q} < 0" for q in _QUANTILES)}) AS r6,
         bool_or({" OR ".join(f"isinf({q})" for q in _QUANTILES)}
                 OR {" OR ".join(f"{b} < {a} - 1e-9" for a, b in zip(_QUANTILES, _QUANTILES[1:]))}) AS r7
  FROM fr GROUP BY submission_id, team, level, unit, t),
flags AS (
  SELECT r.*, r1.submission_id IS NOT NULL AS r1, coalesce(g.bad, FALSE) AS r3
  FROM r LEFT JOIN r1 USING (submission_id, team, level, unit, t) LEFT JOIN g USING (submission_id, team, level, unit, t))
SELECT submission_id, team, level, unit, t AS test,
       NOT (r1 OR r2 OR r3 OR r4 OR coalesce(r5, FALSE) OR coalesce(r6, FALSE) OR coalesce(r7, FALSE)) AS ok,
       CAST(list_filter([CASE WHEN r1 THEN 1 END, CASE WHEN r2 THEN 2 END, CASE WHEN r3 THEN 3 END,
                         CASE WHEN r4 THEN 4 END, CASE WHEN coalesce(r5, FALSE) THEN 5 END,
                         CASE WHEN coalesce(r6, FALSE) THEN 6 END, CASE WHEN coalesce(r7, FALSE) THEN 7 END],
                        lambda x: x IS NOT NULL) AS INTEGER[]) AS errors
FROM flags
"""
