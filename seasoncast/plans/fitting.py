"""Season curve fits and the targets derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasoncast.operators import fitting as ft
from seasoncast.operators import targets as tg
from seasoncast.operators.cleaning import DENGUE, clean_cases
from seasoncast.operators.seasons import fitted_duration
from seasoncast.sources.tables import read_table

CASE_COLUMNS = ["geocode", "disease", "date", "casos", "casos_est", "reported_at"]


def fit_season_curves(spark: SparkSession, root: str) -> DataFrame:
    """Growth-curve fit and derived parameters per unit, disease and season with at least 50 cases."""
    return ft.fit_season_curves(clean_cases(read_table(spark, root, "cases", CASE_COLUMNS), estimates=False))


def epidemic_duration(spark: SparkSession, root: str) -> DataFrame:
    """Onset, end, duration and peak week of every fitted season, read off its growth curve."""
    clean = clean_cases(read_table(spark, root, "cases", CASE_COLUMNS), estimates=False)
    return fitted_duration(ft.fit_season_curves(clean), clean)


def write_season_curves(spark: SparkSession, root: str, out: str) -> None:
    """Store the season parameter table, partitioned by disease."""
    fit_season_curves(spark, root).write.mode("overwrite").partitionBy("disease").parquet(out)


def normalize_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit standardised dengue season targets after their link transforms, with the inverse."""
    fits = ft.fit_season_curves(clean_cases(read_table(spark, root, "cases", CASE_COLUMNS), DENGUE, estimates=False))
    return tg.normalize_targets(tg.season_targets(fits))
