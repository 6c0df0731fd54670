"""Cleaning of raw weekly case reports.

Case reports are republished: the same unit, disease and week can appear in
several rows, some exact repeats and some revisions published later. The
clean table keeps one row per (geocode, disease, date): the report with the
latest ``reported_at``, then the larger ``casos``.

The winner is found with one grouped ``max`` of a struct: a single shuffle on the
key with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.codes import normalise_label

DENGUE = "dengue"
CHIKUNGUNYA = "chikungunya"
DISEASES = (DENGUE, CHIKUNGUNYA)


def with_clean_disease(cases: DataFrame) -> DataFrame:
    """Replace ``disease`` by its trimmed, lower-cased form."""
    return cases.withColumn("disease", normalise_label("disease"))


def latest_reports(cases: DataFrame, keys=("geocode", "disease", "date"),
                   extra: tuple[str, ...] = ("casos_est",)) -> DataFrame:
    """One row per key: the report with the latest reported_at, then larger casos.

    Rows repeated exactly collapse into one. Null ``casos`` stays null here.
    Output columns: the keys, casos, reported_at and the ``extra`` columns.
    """
    order = ["reported_at", "casos", *extra]
    winner = F.max(F.struct(*[F.col(c) for c in order])).alias("w")
    return cases.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in order]
    )


def clean_cases(cases: DataFrame, disease: str | None = None,
                null_as_zero: bool = True, keep_null_keys: bool = False,
                estimates: bool = True) -> DataFrame:
    """Clean weekly cases, optionally for one disease.

    Returns geocode, disease, date, casos, casos_est (with ``estimates``) and
    reported_at, one row per (geocode, disease, date). ``null_as_zero`` turns missing counts into 0.
    The disease filter runs before the shuffle.
    """
    df = with_clean_disease(cases.select("geocode", "disease", "date", "casos", "casos_est", "reported_at"))
    if disease is not None:
        df = df.filter(F.col("disease") == F.lit(disease))
    if not keep_null_keys:
        df = df.filter(F.col("geocode").isNotNull() & F.col("date").isNotNull())
    extra = ("casos_est",) if estimates else ()
    out = latest_reports(df, extra=extra)
    if null_as_zero:
        out = out.withColumn("casos", F.coalesce(F.col("casos"), F.lit(0).cast("bigint")))
    return out.select("geocode", "disease", "date", "casos", *extra, "reported_at")


def dengue_weekly(cases: DataFrame, null_as_zero: bool = True) -> DataFrame:
    """Clean dengue series: geocode, date, casos (one row per unit and week)."""
    return clean_cases(cases, DENGUE, null_as_zero, estimates=False).select("geocode", "date", "casos", "reported_at")
