"""Polygon operators: shared corners and centroids.

Polygons are rows of rings (first ring the outer boundary, others holes),
each ring an array of (x, y) points, closed. Coordinates are compared
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vertices(polys: DataFrame) -> DataFrame:
    """Distinct (geocode, x, y) over every ring of every polygon."""
    return polys.select("geocode", F.explode(F.flatten(F.coalesce("rings", F.array()))).alias("p")).select(
        "geocode", F.col("p.x").alias("x"), F.col("p.y").alias("y")).distinct()


def queen_pairs(polys: DataFrame) -> DataFrame:
    """Ordered pairs of distinct geocodes listing at least one identical vertex (both directions)."""
    v = vertices(polys)
    a = v.select(F.col("geocode").alias("source_geocode"), "x", "y")
    b = v.select(F.col("geocode").alias("target_geocode"), "x", "y")
    return a.join(b, ["x", "y"]).filter(F.col("source_geocode") != F.col("target_geocode")).select(
        "source_geocode", "target_geocode").distinct()


def _ring_sums(ring: Column) -> tuple[Column, Column, Column]:
    """Shoelace sums of one closed ring: (2 * signed area, 6 * A * cx, 6 * A * cy)."""
    n = F.size(ring)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    terms = F.transform(idx, lambda i: F.struct(
        (ring[i - 1]["x"] * ring[i]["y"] - ring[i]["x"] * ring[i - 1]["y"]).alias("c"),
        (ring[i - 1]["x"] + ring[i]["x"]).alias("sx"),
        (ring[i - 1]["y"] + ring[i]["y"]).alias("sy")))
    valid = n >= 2
    zero = F.lit(0.0)
    a2 = F.aggregate(terms, zero, lambda acc, t: acc + t["c"])
    cx = F.aggregate(terms, zero, lambda acc, t: acc + t["c"] * t["sx"])
    cy = F.aggregate(terms, zero, lambda acc, t: acc + t["c"] * t["sy"])
    return (F.when(valid, a2).otherwise(zero), F.when(valid, cx).otherwise(zero),
            F.when(valid, cy).otherwise(zero))


def centroids(polys: DataFrame) -> DataFrame:
    """Area and area-weighted centroid per polygon; holes subtract; null for empty or zero area."""
    rings = polys.select("geocode", F.posexplode_outer("rings").alias("k", "ring"))
    a2, sx, sy = _ring_sums(F.col("ring"))
    per_ring = rings.select("geocode", "k", a2.alias("a2"), sx.alias("sx"), sy.alias("sy"))
    # A ring's centroid is (sx, sy) / (3 * a2); its absolute area |a2| / 2 weights it.
    sign = F.when(F.col("k") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    area = F.abs(F.col("a2")) / 2
    cx = F.when(F.col("a2") != 0, F.col("sx") / (3 * F.col("a2")))
    cy = F.when(F.col("a2") != 0, F.col("sy") / (3 * F.col("a2")))
    weighted = per_ring.select("geocode", (sign * area).alias("w"),
                               (sign * area * F.coalesce(cx, F.lit(0.0))).alias("wx"),
                               (sign * area * F.coalesce(cy, F.lit(0.0))).alias("wy"))
    agg = weighted.groupBy("geocode").agg(F.sum("w").alias("area"), F.sum("wx").alias("wx"),
                                          F.sum("wy").alias("wy"))
    ok = F.col("area").isNotNull() & (F.col("area") != 0)
    return agg.select("geocode", F.when(ok, F.col("area")).alias("area"),
                      F.when(ok, F.col("wx") / F.col("area")).alias("cx"),
                      F.when(ok, F.col("wy") / F.col("area")).alias("cy"))
