"""Spark session helpers.

The library never creates a session on its own: every operator takes the
caller's DataFrames. These helpers build a sensibly configured local session
for scripts and tests, and resolve the shared checkpoint folder that jobs use
to cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library relies on: UTC so that dates and
# timestamps compare the same everywhere, AQE for runtime re-planning and skew
# handling, and Arrow for the few pandas kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Only for sessions this module starts itself (local scripts and tests): a
# driver heap large enough for iterative jobs with long query plans.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", app_name: str = "seasoncast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder; set a private one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is. Only a local session without one (tests, scripts) gets a fresh folder.
    """
    current = checkpoint_dir(spark)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="seasoncast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared checkpoint folder, and read from there by all that use it."""
    path = scratch_path(df.sparkSession, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cpu_partitions(spark: SparkSession, per_core: int = 4) -> int:
    """Partition count for CPU-heavy Python stages: at least ``per_core`` tasks per core.

    Such stages are small in bytes, so the shuffle-partition setting (sized
    for data volume) can leave cores idle or unbalanced; the larger count wins.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, per_core * spark.sparkContext.defaultParallelism)

