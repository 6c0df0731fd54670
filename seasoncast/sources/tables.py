"""Declared schemas of the raw input tables and a by-name reader.

Every table is read as Parquet from ``<root>/<name>.parquet`` and then
selected and cast *by column name* against the declared schema, so that a file
with extra or reordered columns still loads correctly. Only the columns a
query asks for are selected, which lets Catalyst prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of each raw table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "cases": (
        "geocode string, date date, epiweek int, casos bigint, casos_est double, "
        "uf string, uf_code int, disease string, reported_at timestamp"
    ),
    "climate": (
        "geocode string, date date, epiweek int, temp_med double, precip_med double, "
        "rel_humid_med double"
    ),
    "climate_forecast": (
        "geocode string, reference_month string, forecast_months_ahead int, "
        "temp_med double, umid_med double, precip_tot double"
    ),
    "ocean": "date date, enso double, iod double, pdo double",
    "population": "geocode string, year int, population bigint",
    "environment": "geocode string, uf_code int, koppen string, biome string",
    "health_regions": "geocode string, macroregion_name string, regional_name string",
    "municipalities": (
        "geocode string, geocode_name string, uf string, uf_code int, "
        "rings array<array<struct<x:double,y:double>>>"
    ),
    "forecast_rows": (
        "submission_id bigint, team string, level string, unit string, test int, date date, "
        "lower_95 double, lower_90 double, lower_80 double, lower_50 double, pred double, "
        "upper_50 double, upper_80 double, upper_90 double, upper_95 double, "
        "submitted_at timestamp"
    ),
    "upload_log": (
        "challenge string, test string, unit string, status string, msg string, "
        "logged_at timestamp"
    ),
    "states": "uf_code int, uf string, state_name string, macroregion string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types."""
    wanted = columns or schema.fieldNames()
    fields = {f.name: f for f in schema.fields}
    present = set(df.columns)
    cols = []
    for name in wanted:
        field = fields[name]
        if name in present:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema.

    ``columns`` limits the read to the named columns (the scan then reads
    only those column chunks).
    """
    raw = spark.read.parquet(table_path(root, name))
    return conform(raw, schema_of(name), columns)
