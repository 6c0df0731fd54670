"""Approximate nearest neighbours by cosine, with learned partitions.

A sample of the vectors is linked to its nearest neighbours, and this graph is
cut into parts of equal size with few links between them. A small classifier
learns which part a vector belongs to. It then deals every vector to its most
likely part, and sends each query to as many of its most likely parts as the
sample shows to be needed. Candidates there are ranked by their exact cosine.

Equal vectors are searched once. Of those only the ids that can reach a result
are kept: the smallest, one more than are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasoncast.llm.tables import sample_rows, table
from seasoncast.session import scratch_path

NEAREST = 5
#: Vectors that the partitions are learned from (distinct ones, by hash), and links of each.
SAMPLE = 8192
LINKS = 10
#: Distinct vectors for each part, about; the most parts; and vectors compared in one group.
PER_PART = 2000
MOST_PARTS = 256
PER_GROUP = 20_000
#: Share of true neighbours that the probed parts must hold, measured on the sample.
RECALL = 0.96


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def nearest_in_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of each unit vector's ``k`` nearest others."""
    out = []
    for start in range(0, len(vectors), 256):
        likeness = vectors[start : start + 256] @ vectors.T
        likeness[np.arange(len(likeness)), np.arange(start, start + len(likeness))] = -2
        out.append(np.argpartition(likeness, len(vectors) - k, axis=1)[:, -k:].copy())
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, links: np.ndarray, parts: int) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` (a power of two) parts of about equal size.

    Halves along the direction of most variance give the start. Then vectors
    move to the part that most of their neighbours are in, those with the
    largest gain first, as long as the part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    for _ in range(parts.bit_length() - 1):
        halves = np.zeros(len(vectors), np.int64)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] = 1
        part = 2 * part + halves
    room = int(np.ceil(1.1 * len(vectors) / parts))
    ends, starts = links.ravel(), np.repeat(np.arange(len(vectors)), links.shape[1])
    for _ in range(20):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (starts, part[ends]), 1)
        np.add.at(votes, (ends, part[starts]), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(votes)), wish] - votes[np.arange(len(votes)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[wish[i]] < room:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights (with a constant) of a softmax classifier from unit vectors to parts."""
    inputs = np.c_[vectors, np.ones(len(vectors))]
    weights, first, second = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    goal = np.eye(parts)[part]
    for t in range(1, steps + 1):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - goal) / len(inputs) + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.2 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
    return weights


def route(vectors: np.ndarray, weights: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` most likely parts of each unit vector, the most likely first."""
    return np.argsort(-(vectors @ weights[:-1] + weights[-1]), axis=1, kind="stable")[:, :probes]


def learn_partitions(sample: np.ndarray, parts: int, nearest: int = NEAREST, recall: float = RECALL) -> tuple[np.ndarray, int]:
    """The classifier's weights, and the number of parts that a query must visit."""
    vectors = unit(sample).astype(np.float32)
    if parts == 1 or len(vectors) <= max(parts, LINKS):
        return np.zeros((sample.shape[1] + 1, 1)), 1
    links = nearest_in_sample(vectors, LINKS)
    weights = fit_router(vectors, balanced_parts(vectors, links, parts), parts)
    order = route(vectors, weights, parts)
    place = np.argsort(order, axis=1)  # of each part in a vector's order
    true = nearest_in_sample(vectors, nearest)
    needed = np.sort(place[np.arange(len(vectors))[:, None], order[true, 0]].ravel())
    return weights, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rank_group(base: pd.DataFrame, queries: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` nearest of ``base`` for each query, by exact cosine; ties go to the smaller head."""
    columns = ["query", "head", "score"]
    if base.empty or queries.empty:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c == "score" else "int64") for c in columns})
    vectors, heads = np.stack(base["vector"]).astype(np.float64), base["head"].to_numpy()
    lengths, units, out = np.sqrt((vectors * vectors).sum(axis=1)), unit(vectors), []
    for query, vector in zip(queries["head"], queries["vector"]):
        vector = np.asarray(vector, np.float64)
        rough = units @ unit(vector[None])[0]
        least = np.partition(rough, len(rough) - keep)[len(rough) - keep] if len(rough) > keep else -2
        near = np.flatnonzero(rough >= least - 1e-9)
        score = (vectors[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((heads[near], -score))[:keep]
        out.append(pd.DataFrame({"query": query, "head": heads[near][best], "score": score[best]}))
    return pd.concat(out)[columns]


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For the rows of ``vectors`` where ``queries`` holds, the ``nearest`` other rows by cosine.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id. Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do rows without an id or with another length than most
    vectors. Rows that repeat an id and its vector count once.
    """
    spark = vectors.sparkSession
    out = scratch_path(spark, f"neighbours-{uuid4().hex}")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == width[0]).dropDuplicates(["id", "vector"])
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first_ids = rows.select("id", "vector", place.alias("place")).where(F.col("place") <= nearest + 1)
    grouped = first_ids.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    grouped.select(F.element_at("ids", 1).alias("head"), "ids", "vector").write.parquet(f"{out}/distinct")
    distinct = spark.read.parquet(f"{out}/distinct")
    total = distinct.count()
    sample = sample_rows(distinct.select("head", "vector"), "head", SAMPLE).orderBy("head").toPandas()["vector"]
    parts = min(MOST_PARTS, 1 << max(0, total // PER_PART).bit_length())
    weights, probes = learn_partitions(np.stack(sample), parts, nearest)

    def deal(count: int):
        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                    yield pa.RecordBatch.from_arrays([batch.column("head"), batch.column("vector"), pa.array(route(unit(flat), weights, count).tolist())], names=["head", "vector", "parts"])

        return dealt

    schema = "head long, vector array<double>, parts array<long>"
    base = distinct.select("head", "vector").mapInArrow(deal(1), schema).select("head", "vector", F.col("parts")[0].alias("part"))
    base.write.parquet(f"{out}/base")
    base = spark.read.parquet(f"{out}/base")
    splits = 1 + base.groupBy("part").count().agg(F.max("count")).first()[0] // PER_GROUP
    base = base.withColumn("split", F.pmod(F.xxhash64("head"), F.lit(splits)))
    asking = rows.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("asked"))
    asking = asking.join(distinct.select("head", "vector"), F.col("asked") == F.col("vector")).select("query_id", F.col("head").alias("query"))
    heads = distinct.join(asking.select(F.col("query").alias("head")).distinct(), "head", "left_semi").select("head", "vector")
    sent = heads.mapInArrow(deal(probes), schema).select("head", "vector", F.explode("parts").alias("part"))
    sent = sent.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))).alias("split"))
    ranked = base.groupBy("part", "split").cogroup(sent.groupBy("part", "split")).applyInPandas(lambda b, q: rank_group(b, q, nearest + 1), "query long, head long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "head"))
    found = ranked.withColumn("place", best).where(F.col("place") <= nearest + 1).join(distinct.select("head", "ids"), "head")
    answers = asking.join(found.select("query", "score", F.explode("ids").alias("vec_id")), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all others."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
