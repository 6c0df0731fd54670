"""Table sinks: compact Parquet with narrowed types and recorded column roles.

Narrowing needs each numeric column's range. All ranges come from one
aggregate over the table (a single pass with map-side partial aggregation);
the result is one row, read on the driver to choose the types.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer types from narrowest to widest, with their bounds.
INTEGER_TYPES = [
    (T.ByteType(), -(2 ** 7), 2 ** 7 - 1),
    (T.ShortType(), -(2 ** 15), 2 ** 15 - 1),
    (T.IntegerType(), -(2 ** 31), 2 ** 31 - 1),
    (T.LongType(), -(2 ** 63), 2 ** 63 - 1),
]
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def narrow_integer(lo, hi) -> T.DataType:
    """Smallest integer type whose bounds contain ``lo`` and ``hi`` (long if none is known)."""
    if lo is None or hi is None:
        return T.LongType()
    for dtype, tmin, tmax in INTEGER_TYPES:
        if tmin <= lo and hi <= tmax:
            return dtype
    return T.LongType()


def narrowed(df: DataFrame, roles: dict[str, list[str]] | None = None) -> DataFrame:
    """Cast doubles to float and integers to their narrowest type; attach each column's role as metadata."""
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL)]
    ranges = {}
    if ints:
        row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(ints)],
                     *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(ints)]).first()
        ranges = {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(ints)}
    role_of = {c: role for role, cols in (roles or {}).items() for c in cols}
    cols = []
    for f in df.schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            col = col.cast(T.FloatType())
        elif f.name in ranges:
            col = col.cast(narrow_integer(*ranges[f.name]))
        meta = {"role": role_of[f.name]} if f.name in role_of else {}
        cols.append(col.alias(f.name, metadata=meta))
    return df.select(*cols)


def write_compact_parquet(df: DataFrame, path: str, roles: dict[str, list[str]] | None = None) -> None:
    """Write ``df`` narrowed and zstd-compressed; the role lists are stored in each column's metadata.

    Parquet dictionary-encodes repetitive string columns on its own. The role
    lists are also kept whole in the metadata of the first column.
    """
    out = narrowed(df, roles)
    if roles and out.columns:
        first = out.columns[0]
        meta = dict(out.schema[first].metadata)
        meta["roles"] = json.dumps(roles)
        out = out.withMetadata(first, meta)
    out.write.mode("overwrite").option("compression", "zstd").parquet(path)
