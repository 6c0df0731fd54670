"""Keep the clean case table and the weekly state totals current as reports arrive.

Case reports are published continuously and late rows revise weeks long
past. The job reads newly landed report files as a Structured Streaming
source and, per micro-batch (``foreachBatch``):

1. appends the batch's fingerprinted rows to an append-only log of
   every row ever seen, partitioned by season;
2. recomputes, from that log, only the seasons the batch touched: the
   winning report per (geocode, disease, date) with its revision count, and
   the dengue totals per (state, week); and
3. replaces exactly those season partitions of the two output tables
   (dynamic partition overwrite).

Every output row is a pure function of the set of rows seen, so the result
does not depend on how arrivals were split into batches. A replayed batch
appends rows already in the log; they share fingerprints with the first
copy and change nothing. Progress is kept in the stream's checkpoint, so a
restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seasoncast.functions import calendar as cal
from seasoncast.functions.codes import normalise_label, uf_code
from seasoncast.operators.cleaning import DENGUE
from seasoncast.sources.tables import schema_of

KEY = ["geocode", "disease", "date"]


def report_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw case reports landing as Parquet files under ``landing``, oldest file first."""
    return (spark.readStream.schema(schema_of("cases"))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def fingerprint_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a content fingerprint, normalised disease and season.

    Rows without a date or geocode are skipped. The fingerprint covers every
    raw column, so exact repeats (within or across batches) share it. It is only
    compared among the few rows of one key, for which 64 bits are plenty.
    """
    cols = schema_of("cases").fieldNames()
    # JSON keeps only milliseconds of a timestamp.
    exact = [F.unix_micros(c).alias(c) if c == "reported_at" else F.col(c) for c in cols]
    fp = F.xxhash64(F.to_json(F.struct(*exact)))
    return (raw.filter(F.col("geocode").isNotNull() & F.col("date").isNotNull())
            .select(fp.alias("fingerprint"), "geocode", normalise_label("disease").alias("disease"), "date",
                    "casos", "reported_at", cal.season_start_year("date").alias("season")))


def clean_from_log(log: DataFrame) -> DataFrame:
    """Winner per (geocode, disease, date) and revisions = distinct rows seen - 1.

    The winner has the latest reported_at, then the larger casos; a null
    casos stays null. Rows are shuffled once: both the distinct count and the
    winner need no more than all rows of a unit in one place.
    """
    per_key = log.repartition("geocode").groupBy("season", *KEY).agg(
        F.max(F.struct("reported_at", "casos")).alias("w"),
        F.count_distinct("fingerprint").alias("seen"))
    return per_key.select("season", *KEY, F.col("w.casos").alias("casos"), F.col("w.reported_at").alias("reported_at"),
                          (F.col("seen") - 1).cast("bigint").alias("revisions"))


def state_totals_from_clean(clean: DataFrame) -> DataFrame:
    """Weekly dengue totals per state from the winning reports (null casos as 0)."""
    dengue = clean.filter(F.col("disease") == DENGUE)
    return dengue.groupBy("season", uf_code("geocode").alias("uf_code"), "date").agg(
        F.sum(F.coalesce("casos", F.lit(0))).cast("bigint").alias("casos"),
        F.max("reported_at").alias("last_reported_at"))


class CaseTableMerger:
    """``foreachBatch`` sink that merges each micro-batch into the tables under ``root``.

    ``root/log`` is the append-only row log, ``root/clean`` the clean case
    table and ``root/state_totals`` the dengue totals per state and week; all
    three are partitioned by season.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"
        self.clean_path = f"{self.root}/clean"
        self.totals_path = f"{self.root}/state_totals"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fingerprint_rows(batch)
        rows.write.mode("append").partitionBy("season").parquet(self.log_path)
        # Seasons are bounded by the calendar, so this list stays small.
        seasons = [r[0] for r in rows.select("season").distinct().collect()]
        if not seasons:
            return
        log = spark.read.parquet(self.log_path).filter(F.col("season").isin(seasons))
        clean = clean_from_log(log)
        (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season").parquet(self.clean_path))
        written = spark.read.parquet(self.clean_path).filter(F.col("season").isin(seasons))
        (state_totals_from_clean(written).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season").parquet(self.totals_path))


def start_case_merge(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the merge of a report stream into the tables under ``root``.

    With ``available_now`` the query processes everything that has landed
    and stops; otherwise it keeps running with the default trigger.
    """
    writer = stream.writeStream.foreachBatch(CaseTableMerger(root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_cases(spark: SparkSession, root: str) -> DataFrame:
    """The merged clean case table."""
    return spark.read.parquet(f"{root.rstrip('/')}/clean").select(
        "geocode", "disease", "date", "casos", "reported_at", "revisions")


def read_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """The merged weekly dengue totals per state."""
    return spark.read.parquet(f"{root.rstrip('/')}/state_totals").select(
        F.col("uf_code").cast("int").alias("uf_code"), "date", "casos", "last_reported_at")
