"""Readers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def sample_rows(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same at every run: those whose id has the least hash.

    Ids are chosen first, so that the driver never gets other rows' content from
    every task. Rows without an id are not chosen, and of rows that repeat an id
    all are.
    """
    chosen = rows.select(F.col(id_col).alias("__chosen")).dropna().distinct().orderBy(F.xxhash64("__chosen"), "__chosen").limit(size)
    return rows.join(F.broadcast(chosen), rows[id_col] == chosen["__chosen"], "left_semi")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def packs(batches: Iterator[pa.RecordBatch], column: str, rows: int, chars: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut Arrow batches into slices of at most ``rows`` rows and about ``chars`` characters of text.

    Kernels that build arrays per slice then need memory for one slice, or for
    one text where a single text is longer.
    """
    for batch in batches:
        texts = batch.column(column).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= chars or i + 1 - start == rows or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
