"""Unit boundaries delivered as well-known text, as lists of rings.

The text is checked by reducing it: every point becomes one letter, then every
row of points, every ring and every polygon. A valid text ends as one of a few
short words, whatever its length, and anything else is broken. All steps are
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:E[-+]?\d+)?"
POINT = "struct<x:double,y:double>"


def _tidy(text: Column) -> Column:
    """Upper case, single spaces, and none beside brackets and commas."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.upper(text), r"\s+", " "), r" ?([(),]) ?", "$1"))


def _shape(tidy: Column) -> Column:
    shape = F.regexp_replace(tidy, f"{_NUMBER} {_NUMBER}", "p")
    for item, name in (("p", "r"), ("r", "b"), ("b", "m")):
        shape = F.replace(F.regexp_replace(shape, f"{item},(?={item})", F.lit("")), F.lit(f"({item})"), F.lit(name))
    return shape


def polygon_rings(text: Column) -> Column:
    """The polygons of a text, each as a list of rings of points, outer boundary first; null if the text is broken.

    Reads POLYGON and MULTIPOLYGON in two dimensions, in any letter case and
    with any white space. An EMPTY text is one polygon without rings. A
    multipolygon with an EMPTY member, a null text and other shapes are broken.
    """
    tidy = _tidy(text)
    shape = _shape(tidy)
    body = F.regexp_replace(tidy, r"^[A-Z]+\(+|\)+$", "")

    def point(pair: Column) -> Column:
        numbers = F.split(pair, " ")
        return F.struct(F.get(numbers, F.lit(0)).try_cast("double").alias("x"), F.get(numbers, F.lit(1)).try_cast("double").alias("y"))

    def rings(polygon: Column) -> Column:
        return F.transform(F.split(polygon, r"\),\("), lambda ring: F.transform(F.split(ring, ","), point))

    empty = F.array(F.array().cast(f"array<array<{POINT}>>"))
    return (F.when(shape.isin("POLYGON EMPTY", "MULTIPOLYGON EMPTY"), empty)
            .when(shape == "POLYGONb", F.array(rings(body)))
            .when(shape == "MULTIPOLYGONm", F.transform(F.split(body, r"\)\),\(\("), rings)))


def read_boundaries(delivered: DataFrame) -> DataFrame:
    """One row per polygon of each delivered text (code, text): code, part (from 1) and rings.

    A broken text gives one row with part 0 and null rings.
    """
    parsed = delivered.select("code", polygon_rings(F.col("text")).alias("polygons"))
    parts = parsed.select("code", F.posexplode_outer("polygons").alias("at", "rings"))
    return parts.select("code", F.coalesce(F.col("at") + 1, F.lit(0)).alias("part"), "rings")


def broken_boundaries(delivered: DataFrame) -> DataFrame:
    """The delivered texts that cannot be read, to be stored apart and sent back."""
    return delivered.filter(polygon_rings(F.col("text")).isNull())
