"""One forecast from those of all teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.scores import QUANTILE_COLUMNS
from seasoncast.operators.delivery import validation_errors
from seasoncast.operators.evaluation import FORECAST_KEY, latest_rows


def team_ensemble(forecast_rows: DataFrame) -> DataFrame:
    """The mean of all teams' latest valid forecasts, per level, unit, test and week.

    A team whose latest submission breaks a format rule takes no part; an
    earlier submission does not replace it. ``teams`` counts those that do.
    """
    rows = latest_rows(forecast_rows)
    valid = validation_errors(rows, FORECAST_KEY).filter("ok").select(*FORECAST_KEY)
    return rows.join(valid, FORECAST_KEY, "left_semi").groupBy("level", "unit", "test", "date").agg(
        *[F.avg(c).alias(c) for c in QUANTILE_COLUMNS], F.count("*").alias("teams"))
