"""Groups of texts that share most of their word shingles.

All texts order their shingles the same way, rare ones first. Two texts that are
similar enough must then share a shingle among the first few of each, the
prefix. Texts are joined on prefix shingles; pairs whose lengths, positions in
the order or spread of shingles rule out enough shared ones are dropped, and the
rest are compared once by their whole sets.

How frequent a shingle is, is read from a table of counters of fixed size that
shingles share by their hash. The table only sets the order: any order that is
the same for all texts gives the same result.

Texts with equal sets count as one. Of the texts that share a prefix shingle,
the most typical one (its rarest shingle is the least rare) is compared with all
others first. What is then still in different groups is compared pair by pair,
so a group of near copies of one text does not become a list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import packs, table
from seasoncast.operators.components import least_reachable
from seasoncast.session import ensure_checkpoint_dir

SHINGLE = 4
#: Texts are linked if they share at least this percentage of the shingles that either has.
PERCENT = 85
COUNTERS = 1 << 18
#: Odd, so that no bit of a word's hash is lost.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Classes of shingles whose numbers (32,767 at most) are compared before whole sets are.
CLASSES = 128
#: Ids of at most so many texts are sent to every task to choose their texts (8 bytes each).
CHOSEN = 8_000_000


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of a text's lower-cased (A-Z only) word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    found = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        found = found * FACTOR + hashes[i : i + len(found)]
    return np.unique(found)


def count_hashes(docs: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, texts in packs(batches, "text", 4096, 1 << 22):
            total += np.bincount(np.concatenate([shingles(t, size) for t in texts]) & np.uint64(COUNTERS - 1), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = docs.select("text").mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(COUNTERS, np.int64)
    counters[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counters


def describe(docs: DataFrame, counters: np.ndarray, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, a name of the set, its size n, how common its rarest shingle is, its shingles by class, and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(counters)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, "text", 1024, 1 << 22):
            rows = []
            for text in texts:
                found = shingles(text, size)
                count = shared.value[found & np.uint64(COUNTERS - 1)]
                prefix = np.lexsort((found, count))[: len(found) - -(-percent * len(found) // 100) + 1]
                classes = np.bincount(found // np.uint64(2**64 // CLASSES), minlength=CLASSES)
                rows.append((xxhash.xxh3_128_digest(found.tobytes()), len(found), int(count.min(initial=1 << 62)), np.minimum(classes, 32767).astype(np.int16), found[prefix].view(np.int64)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int16()), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "name", "n", "common", "classes", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(described, f"doc_id {kind}, name binary, n long, common long, classes array<short>, prefix array<long>")


def _needed(percent: int) -> Column:
    """The least number of shared shingles that links sets of ``n`` and ``other_n`` shingles."""
    return F.ceil(percent * (F.col("n") + F.col("other_n")) / F.lit(100 + percent) - F.lit(1e-9))


def _may_link(percent: int) -> Column:
    """Whether lengths and the places of a shared shingle allow enough shared ones, if it is the first that both have.

    Linked texts always pass with the first shingle that they share: all others come after it in both.
    """
    shorter, longer = F.least("n", "other_n"), F.greatest("n", "other_n")
    after = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return (100 * shorter >= percent * longer) & (after >= _needed(percent))


def verify(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (node, other) whose whole sets are similar enough."""
    own = sets.select("node", "n", "classes", "name", "first_id")
    other = sets.select(*[F.col(c).alias(f"other_{c}") for c in own.columns]).withColumnRenamed("other_node", "other")
    apart = F.aggregate(F.zip_with("classes", "other_classes", lambda a, b: F.abs(a.cast("int") - b)), F.lit(0), lambda a, b: a + b)
    close = apart <= F.col("n") + F.col("other_n") - 2 * _needed(percent)
    pairs = pairs.distinct().join(own, "node").join(other, "other").where(close).drop("classes", "other_classes").checkpoint()
    ids = pairs.select(F.explode(F.array("first_id", "other_first_id")).alias("chosen")).distinct()
    if pairs.count() <= CHOSEN // 2:
        ids = F.broadcast(ids)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for _, texts in packs(batches, "text", 1024, 1 << 22):
            found = {xxhash.xxh3_128_digest(f.tobytes()): f.view(np.int64) for f in (shingles(t, size) for t in texts)}
            new = [name for name in found if name not in seen]
            seen.update(new)
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.binary()), pa.array([found[name] for name in new], pa.list_(pa.int64()))], names=["name", "shingles"])

    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi").select("text")
    whole = texts.mapInArrow(hashed, "name binary, shingles array<long>").checkpoint()
    both = pairs.join(whole, "name").join(whole.select(F.col("name").alias("other_name"), F.col("shingles").alias("other_shingles")), "other_name")
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    return both.where(100 * shared >= percent * (F.col("n") + F.col("other_n") - shared)).select("node", "other").distinct().checkpoint()


def link_sets(sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links (node, other) between similar sets to reach each set of a group from every other one."""
    rows = sets.select("node", "n", "common", F.posexplode("prefix").alias("place", "shingle"))
    often = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = rows.join(often, "shingle").checkpoint()
    typical = shared.groupBy("shingle").agg(F.max(F.struct("common", "node", "n", "place")).alias("first"))
    typical = typical.select("shingle", F.col("first.node").alias("other"), F.col("first.n").alias("other_n"), F.col("first.place").alias("other_place"))
    compared = shared.join(typical, "shingle").where("node != other")
    links = verify(compared.where(_may_link(percent)).select("node", "other"), sets, docs, size, percent)

    groups = least_reachable(links).withColumnRenamed("node", "member")
    rest = compared.select("shingle", "node", "n", "place").join(groups, F.col("node") == F.col("member"), "left").withColumn("root", F.coalesce("root", "node")).drop("member").checkpoint()
    split = rest.groupBy("shingle").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("shingle")
    rest = rest.join(split, "shingle").checkpoint()
    others = rest.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "place", "root")])
    pairs = rest.join(others, "shingle").where((F.col("node") < F.col("other_node")) & (F.col("root") != F.col("other_root")) & _may_link(percent))
    return links.union(verify(pairs.select("node", F.col("other_node").alias("other")), sets, docs, size, percent))


def similar_texts(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Texts are linked if they share ``percent`` percent of the distinct shingles
    that either has; component_id is the least id reachable over links. A text
    with fewer words than a shingle is one shingle. Texts without words, null
    ones included, are linked with nothing. Repeated rows give repeated results;
    a row without an id belongs to its group but never names it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = describe(docs, count_hashes(docs, size), size, percent).checkpoint()
    own = [F.first(c).alias(c) for c in ("n", "common", "classes", "prefix")]
    sets = found.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("first_id"), *own).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    roots = least_reachable(link_sets(sets, docs, size, percent)).withColumnRenamed("node", "member")
    rooted = sets.select("name", "node", "first_id").join(roots, F.col("node") == F.col("member"), "left").select("name", "first_id", F.coalesce("root", "node").alias("root")).checkpoint()
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = rooted.join(least, "root").select("name", "component_id").checkpoint()
    groups = found.select("doc_id", "name", "n").join(named, "name", "left")
    return groups.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's shingle set and its group of similar documents."""
    return similar_texts(table(spark, root, "documents"))
