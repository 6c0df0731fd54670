"""Turn raw documents into token ids for training, in five stages.

Each stage takes all that the one before it kept. ``run`` stores what a stage
returns as Parquet in the shared checkpoint folder and reads it again, so a lost
executor costs a task and not the stages before it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm import decontaminate, language, pieces, secrets, simhash
from seasoncast.llm.tables import table
from seasoncast.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the labelled ones teach the languages."""
    return language.keep_known_languages(docs, language.learn_prototypes(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.remove_documents(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, and count each changed text's characters again."""
    masked = secrets.mask_secrets(docs, secrets.learn_thresholds(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into the token ids that training reads."""
    return pieces.encode_pieces(docs, pieces.model_bytes())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    out = scratch_path(spark, f"corpus-{uuid4().hex}")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
