"""Season targets of the parameter model and their per-unit normalisation.

Each fitted season gives six targets. Before the per-unit standardisation a
link maps each to the real line: the inverse softplus log(e^x - 1) for
positive quantities (R0, beta, gamma, peak week), the logit for alpha, and
none for log1p(total cases). The standardisation is a window partitioned by
(unit, target), so no unit ever meets another unit's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions import calendar as cal

# Link of each target: softplus, logit or none.
TARGET_LINKS = {
    "log_total_cases": "none",
    "alpha": "logit",
    "R0": "softplus",
    "beta": "softplus",
    "gamma": "softplus",
    "peak_week": "softplus",
}
EPSILON = 1e-8


def softplus(y: Column) -> Column:
    """log(1 + e^y), computed without overflow."""
    return F.when(y > 30.0, y + F.log1p(F.exp(-y))).otherwise(F.log1p(F.exp(y)))


def softplus_inverse(x: Column) -> Column:
    """log(e^x - 1) for x > 0, computed without overflow."""
    return x + F.log1p(-F.exp(-x))


def link(name: str, x: Column) -> Column:
    kind = TARGET_LINKS[name]
    if kind == "softplus":
        return softplus_inverse(x)
    if kind == "logit":
        return F.log(x / (F.lit(1.0) - x))
    return x


def unlink(name: str, y: Column) -> Column:
    kind = TARGET_LINKS[name]
    if kind == "softplus":
        return softplus(y)
    if kind == "logit":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-y))
    return y


def season_targets(fits: DataFrame) -> DataFrame:
    """Long table (geocode, season_end_year, target, value) of the six season targets.

    The peak week counts weeks after the season's first Sunday, plus 1.
    """
    first = cal.season_first_sunday(F.col("season_end_year") - 1)
    peak_week = (F.datediff(F.col("peak_date"), first) / 7 + 1).cast("double")
    values = {
        "log_total_cases": F.log1p(F.col("total_cases").cast("double")),
        "alpha": F.col("alpha"), "R0": F.col("R0"), "beta": F.col("beta"), "gamma": F.col("gamma"),
        "peak_week": peak_week,
    }
    wide = fits.select("geocode", "season_end_year", *[v.alias(k) for k, v in values.items()])
    return wide.unpivot(["geocode", "season_end_year"], list(values), "target", "value")


def normalize_targets(targets: DataFrame) -> DataFrame:
    """Per (geocode, target): z = (link(value) - mean) / (sample std + 1e-8), and its inverse.

    A unit with one season has deviation 0. ``restored`` applies the inverse
    transform to z and reproduces ``value``.
    """
    linked = F.lit(None).cast("double")
    for name in TARGET_LINKS:
        linked = F.when(F.col("target") == name, link(name, F.col("value"))).otherwise(linked)
    w = Window.partitionBy("geocode", "target")
    df = targets.withColumn("_y", linked).withColumn("_mean", F.avg("_y").over(w)).withColumn(
        "_std", F.coalesce(F.stddev_samp("_y").over(w), F.lit(0.0)))
    scale = F.col("_std") + F.lit(EPSILON)
    df = df.withColumn("z", (F.col("_y") - F.col("_mean")) / scale)
    back = F.col("z") * scale + F.col("_mean")
    restored = F.lit(None).cast("double")
    for name in TARGET_LINKS:
        restored = F.when(F.col("target") == name, unlink(name, back)).otherwise(restored)
    return df.select("geocode", "season_end_year", "target", "value", "z", restored.alias("restored"))
