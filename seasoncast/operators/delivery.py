"""Forecast validation, the delivery ledger, and the delivery outbox.

A forecast is delivered at most once: the ledger folds the append-only log of
delivery attempts into the final status per (challenge, test, unit), pending
forecasts are those without an accepted attempt, and the outbox prepares one
record per pending forecast. Nothing is sent anywhere; the outbox is a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import uf_code
from seasoncast.functions.scores import QUANTILE_COLUMNS
from seasoncast.operators.evaluation import latest_forecasts

# Ledger statuses in tie-break order: a later one wins when two attempts share a timestamp.
STATUS_ORDER = ["erro", "dry_run", "invalido", "ok"]
LEDGER_KEY = ["challenge", "test", "unit"]
MONOTONE_TOLERANCE = 1e-9
SUBMISSION_KEY = ["submission_id", "team", "level", "unit", "test"]


def _status_rank(status: F.Column) -> F.Column:
    rank = F.lit(-1)
    for i, s in enumerate(STATUS_ORDER):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def validation_errors(rows: DataFrame, key: list[str] = SUBMISSION_KEY) -> DataFrame:
    """Apply the seven format rules to every forecast; one row per forecast with its errors.

    (1) the dates are exactly the season's Sundays; (2) all dates are Sundays;
    (3) consecutive distinct dates are 7 days apart; (4) no date twice;
    (5) no null or NaN quantile; (6) none negative; (7) none infinite and the
    nine quantiles never fall by more than 1e-9 along the row. One grouped
    aggregate per forecast; the season start year is 2021 + test.
    """
    start = cal.test_start_year(F.col("test"))
    first, last = cal.season_first_sunday(start), cal.season_last_sunday(start)
    weeks = cal.season_weeks(start)
    d = F.col("date")
    is_sunday = F.dayofweek(d) == 1
    in_season = is_sunday & (d >= first) & (d <= last)
    qs = [F.col(c) for c in QUANTILE_COLUMNS]
    has_nan = F.lit(False)
    has_neg = F.lit(False)
    has_inf = F.lit(False)
    for q in qs:
        has_nan = has_nan | q.isNull() | F.isnan(q)
        has_neg = has_neg | (q < 0)
        has_inf = has_inf | (F.abs(q) == F.lit(float("inf")))
    crossed = F.lit(False)
    for a, b in zip(qs, qs[1:]):
        crossed = crossed | (~F.isnan(a) & ~F.isnan(b) & (b < a - F.lit(MONOTONE_TOLERANCE)))
    per = rows.select(*key, d.alias("date"), is_sunday.alias("sun"), in_season.alias("ins"),
                      weeks.alias("w"), F.coalesce(has_nan, F.lit(True)).alias("nan"),
                      F.coalesce(has_neg, F.lit(False)).alias("neg"),
                      F.coalesce(has_inf | crossed, F.lit(False)).alias("bad_order"))
    agg = per.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("date").alias("n_dates"),
        F.countDistinct(F.when(F.col("ins"), F.col("date"))).alias("n_season"),
        F.count(F.when(~F.col("ins") | F.col("date").isNull(), 1)).alias("n_outside"),
        F.count(F.when(~F.col("sun") | F.col("date").isNull(), 1)).alias("n_not_sunday"),
        F.min("date").alias("d_min"), F.max("date").alias("d_max"),
        F.min(F.unix_date("date") % 7).alias("m_min"), F.max(F.unix_date("date") % 7).alias("m_max"),
        F.first("w").alias("w"),
        F.max(F.col("nan").cast("int")).alias("any_nan"),
        F.max(F.col("neg").cast("int")).alias("any_neg"),
        F.max(F.col("bad_order").cast("int")).alias("any_bad_order"),
    )
    rule1 = (F.col("n_season") == F.col("w")) & (F.col("n_outside") == 0)
    rule2 = F.col("n_not_sunday") == 0
    rule3 = (F.col("m_min") == F.col("m_max")) & (
        F.datediff("d_max", "d_min") == (F.col("n_dates") - 1) * 7)
    rule4 = F.col("n_rows") == F.col("n_dates")
    rules = [rule1, rule2, rule3, rule4, F.col("any_nan") == 0, F.col("any_neg") == 0,
             F.col("any_bad_order") == 0]
    errors = F.array_compact(F.array(*[F.when(~F.coalesce(r, F.lit(False)), F.lit(i + 1))
                                       for i, r in enumerate(rules)]))
    return agg.select(*key, (F.size(errors) == 0).alias("ok"), errors.alias("errors"))


def combine_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """One ledger entry per key out of several: the latest status, ties by status order, and all attempts."""
    best = F.max(F.struct("logged_at", _status_rank(F.col("status")).alias("rank"), "status", "msg"))
    return entries.groupBy(*extra_keys, *LEDGER_KEY).agg(best.alias("b"), F.sum("attempts").alias("attempts")).select(
        *extra_keys, *LEDGER_KEY, F.col("b.status").alias("status"), F.col("b.msg").alias("msg"),
        F.col("b.logged_at").alias("logged_at"), "attempts")


def fold_ledger(log: DataFrame) -> DataFrame:
    """Final status per (challenge, test, unit): the latest attempt, ties by status order.

    The fold is a pure function of the append-only log, so rerunning it on the
    same log gives the same ledger.
    """
    rows = log.select(*[F.trim(c).alias(c) for c in LEDGER_KEY], "status", "msg", "logged_at", F.lit(1).cast("long").alias("attempts"))
    return combine_entries(rows.dropna(subset=LEDGER_KEY))


def status_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("challenge", "status").agg(F.count(F.lit(1)).alias("entries"))


def delivery_candidates(forecast_rows: DataFrame, team: str) -> DataFrame:
    """Distinct (challenge, test, unit, level) forecasts of one team."""
    return forecast_rows.filter(F.col("team") == team).select(
        F.concat(F.lit("dengue_"), F.col("level")).alias("challenge"),
        F.col("test").cast("string").alias("test"), "unit", "level").distinct()


def pending(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidates without an accepted ('ok') attempt, with the status of their latest attempt."""
    ledger = fold_ledger(log)
    accepted = log.filter(F.trim("status") == "ok").select(
        F.trim("challenge").alias("challenge"), F.trim("test").alias("test"), F.trim("unit").alias("unit"))
    keys = ["challenge", "test", "unit"]
    return candidates.join(accepted, keys, "left_anti").join(
        ledger.select(*keys, F.col("status").alias("last_status")), keys, "left")


def outbox(pending_rows: DataFrame, forecast_rows: DataFrame, states: DataFrame, team: str) -> DataFrame:
    """One delivery record per pending forecast: admin codes, validation, payload, status."""
    chosen = latest_forecasts(forecast_rows.filter(F.col("team") == team))
    check = validation_errors(chosen)
    payload_rows = chosen.select("level", "unit", "test", "date", *QUANTILE_COLUMNS).distinct()
    item = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), *[F.col(c) for c in QUANTILE_COLUMNS])
    payload = payload_rows.groupBy("level", "unit", "test").agg(
        F.countDistinct("date").alias("n_rows"),
        F.to_json(F.array_sort(F.collect_list(item)), {"ignoreNullFields": "false"}).alias("payload"))
    per_forecast = payload.join(check.select("level", "unit", "test", "ok", "errors"),
                                ["level", "unit", "test"], "inner").withColumn(
        "test", F.col("test").cast("string"))
    lookup = F.broadcast(states.select(F.col("uf_code").alias("_uf_code"), F.col("uf").alias("_uf")))
    joined = pending_rows.join(per_forecast, ["level", "unit", "test"], "inner").withColumn(
        "_uf_code", F.when(F.col("level") == "city", uf_code("unit"))).join(lookup, "_uf_code", "left")
    return joined.select(
        "challenge", "test", "unit",
        F.when(F.col("level") == "city", F.col("_uf")).otherwise(F.col("unit")).alias("adm_1"),
        F.when(F.col("level") == "city", F.col("unit")).alias("adm_2"),
        F.when(F.col("ok"), F.lit("ready")).otherwise(F.lit("invalid")).alias("status"),
        "errors", "n_rows", "payload")


def outbox_ledger_entries(box: DataFrame) -> DataFrame:
    """Ledger attempts recording an outbox run: invalid forecasts are held back, ready ones logged as dry runs."""
    return box.select(
        "challenge", "test", "unit",
        F.when(F.col("status") == "invalid", F.lit("invalido")).otherwise(F.lit("dry_run")).alias("status"),
        F.when(F.col("status") == "invalid",
               F.concat(F.lit("failed rules "), F.array_join(F.col("errors").cast("array<string>"), ","))).alias("msg"),
        F.current_timestamp().alias("logged_at"))


def missing_forecasts(forecast_rows: DataFrame, tests=(1, 2, 3, 4)) -> DataFrame:
    """Expected (team, level, unit, test) with no forecast row.

    Expected: every unit seen at a level, times the backtests, times every
    team. The teams are one row, a list, which each unit takes up and expands.
    """
    everyone = forecast_rows.agg(F.collect_set("team").alias("teams")).withColumn("all", F.lit(1))
    units = forecast_rows.select("level", "unit").distinct().withColumn("all", F.lit(1))
    expected = units.join(F.broadcast(everyone), "all").select(
        "level", "unit", F.explode("teams").alias("team")).select(
        "team", "level", "unit", F.explode(F.array(*[F.lit(t) for t in tests])).alias("test"))
    present = forecast_rows.select("team", "level", "unit", "test").distinct()
    return expected.join(present, ["team", "level", "unit", "test"], "left_anti").select(
        "team", "level", "unit", F.col("test").cast("int"))
