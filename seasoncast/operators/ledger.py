"""A stored delivery ledger that takes up new attempts without being rewritten.

Entries lie in buckets by a hash of their key. A merge writes new files only
for the buckets that its attempts fall into. Then it adds one row to the table
of versions, which names the files of every bucket. That row is one file, moved
into place at once, and readers follow the newest row: a merge that stops
halfway leaves the version before it as it was.

Run one merge at a time. Files of older versions stay until the ledger's owner
deletes them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators.delivery import LEDGER_KEY, combine_entries, fold_ledger

ENTRY_SCHEMA = "challenge string, test string, unit string, status string, msg string, logged_at timestamp, attempts long"
VERSION_SCHEMA = "version long, batch string, folders array<string>"
BUCKETS = 64


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)


def _newest(versions: DataFrame) -> Row | None:
    return versions.orderBy(F.desc("version")).first()


def _entries(spark: SparkSession, folders: list[str | None]) -> DataFrame:
    stored = [f for f in folders if f is not None]
    return spark.read.schema(ENTRY_SCHEMA).parquet(*stored) if stored else spark.createDataFrame([], ENTRY_SCHEMA)


def _publish(spark: SparkSession, path: str, version: int, batch: str, folders: list[str | None]) -> None:
    """Make a version the newest one."""
    spark.createDataFrame([(version, batch, folders)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the ledger at ``path``; empty if nothing was merged yet."""
    newest = _newest(_versions(spark, path))
    return _entries(spark, newest["folders"] if newest else [])


def batch_name(log: DataFrame) -> str:
    """A name for a batch of attempts that depends on its rows alone, not on their order."""
    row = log.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*log.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h'] or 0}"


def merge_attempts(log: DataFrame, path: str, batch: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge the attempts in ``log`` into the ledger at ``path`` and return its newest version.

    A batch that was merged before changes nothing; without a name, batches of
    equal rows are the same batch. ``buckets`` counts for a new ledger only.
    """
    spark = log.sparkSession
    versions, batch = _versions(spark, path), batch or batch_name(log)
    newest = _newest(versions)
    if versions.filter(F.col("batch") == batch).isEmpty():
        folders = list(newest["folders"]) if newest else [None] * buckets
        bucket = F.pmod(F.xxhash64(*LEDGER_KEY), F.lit(len(folders))).cast("int")
        fresh = fold_ledger(log).withColumn("bucket", bucket).persist()
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        before = _entries(spark, [folders[b] for b in touched]).withColumn("bucket", bucket)
        target = f"{path}/entries/{uuid4().hex}"
        combine_entries(before.unionByName(fresh).repartition("bucket"), "bucket").write.partitionBy("bucket").parquet(target)
        fresh.unpersist()
        for b in touched:
            folders[b] = f"{target}/bucket={b}"
        _publish(spark, path, newest["version"] + 1 if newest else 1, batch, folders)
    return read_ledger(spark, path)
