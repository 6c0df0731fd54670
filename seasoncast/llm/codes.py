"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Nearest entries are found by Orchard's search. Every codebook entry keeps the
other entries sorted by distance from it. The search walks along the list of
the best entry so far, moves to the list of any better entry it meets, never
measures an entry twice, and stops where the list goes beyond twice the
distance between vector and best entry: whatever lies further is no nearer.

All arithmetic is on integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import table
from seasoncast.session import ensure_checkpoint_dir

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors searched together, and entries of a list looked at in one step.
AT_ONCE = 8192
STEP = 16
#: Rows of one label are added up in so many groups.
SALTS = 64


class Codebook:
    """The entries for one part of the vectors, each with the others sorted by their distance from it."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry, the lower one on ties, and their squared distance."""
        rows, count = np.arange(len(parts)), len(self.entries)
        best, error = np.zeros(len(parts), np.int64), ((parts - self.entries[0]) ** 2).sum(axis=1)
        seen, place = np.zeros((len(parts), count), bool), np.zeros(len(parts), np.int64)
        seen[:, 0] = True
        while len(rows):
            at = np.minimum(place[rows, None] + np.arange(STEP), count - 1)
            entries, apart = self.near[best[rows, None], at], self.apart[best[rows, None], at]
            # Distances are squared: twice the distance is four times its square.
            row, column = np.nonzero((apart <= 4 * error[rows, None]) & ~seen[rows[:, None], entries])
            tried, owner = entries[row, column], rows[row]
            seen[owner, tried] = True
            found = np.full((len(rows), STEP), np.iinfo(np.int64).max)
            found[row, column] = ((parts[owner] - self.entries[tried]) ** 2).sum(axis=1)
            least = found.min(axis=1)
            entry = np.where(found == least[:, None], entries, count).min(axis=1)
            better = (least < error[rows]) | (least == error[rows]) & (entry < best[rows])
            done = ~better & ((apart[:, -1] > 4 * error[rows]) | (at[:, -1] == count - 1))
            best[rows[better]], error[rows[better]] = entry[better], least[better]
            place[rows] = np.where(better, 0, place[rows] + STEP)
            rows = rows[~done]
        return best, error


def _cuts(width: int, parts: int) -> list[slice]:
    """Equal consecutive parts of a vector; where it cannot be cut equally, lengths differ by one."""
    ends = [width * k // parts for k in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """floor(``SCALE`` * x) of each component, within bounds that keep sums of squares in 64 bits."""
    bound = isqrt(2**61 // width) // 2
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(values, -bound, bound).astype(np.int64).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for i in range(0, len(batch), AT_ONCE):
            some = batch.slice(i, AT_ONCE)
            yield some, _integers(some.column("vector"), width)


def first_vectors(rows: DataFrame, width: int, count: int) -> np.ndarray:
    """The vectors of the ``count`` smallest ids; of rows that repeat an id, the least vector."""
    ids = rows.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(count).withColumnRenamed("vec_id", "chosen")
    chosen = rows.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("chosen")), "left_semi")
    found = chosen.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("vec_id"))
    return _integers(found.toArrow()["vector"].combine_chunks(), width)


def improve(rows: DataFrame, books: list[Codebook], cuts: list[slice]) -> list[Codebook]:
    """Replace every used entry by the mean, rounded down, of the parts that it is nearest to."""
    width, count = cuts[-1].stop, len(books[0].entries)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros((count, width), np.int64), np.zeros((count, len(cuts)), np.int64)
        for _, vectors in _blocks(batches, width):
            for k, (book, cut) in enumerate(zip(books, cuts)):
                nearest, _ = book.nearest(vectors[:, cut])
                np.add.at(sums[:, cut], nearest, vectors[:, cut])
                uses[:, k] += np.bincount(nearest, minlength=count)
        values = np.hstack([uses, sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), pa.array(list(values), pa.list_(pa.int64()))], names=["entry", "sums"])

    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(len(cuts) + width)])
    found = rows.select("vector").mapInArrow(added, "entry long, sums array<long>").groupBy("entry").agg(total.alias("sums")).toArrow().sort_by("entry")
    sums = np.array(found["sums"].to_pylist(), np.int64)
    uses, sums = sums[:, : len(cuts)], sums[:, len(cuts) :]
    return [Codebook(np.where(uses[:, [k]] > 0, sums[:, cut] // np.maximum(uses[:, [k]], 1), book.entries)) for k, (book, cut) in enumerate(zip(books, cuts))]


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part of the vectors and encode every vector with it.

    Returns the rows (vec_id, label, code, error) and the entries of each part.
    A code has two hex digits for each part. Codebooks start with the vectors of
    the smallest ids and are improved ``rounds`` times.

    Null vectors and those with null or non-finite components are left out, and
    so are empty ones and those whose length is not the most common one (the
    smaller on ties). Repeated rows are encoded each; a row without an id is
    encoded too. Components are clipped where squares would leave 64 bits (at
    64 components, beyond about 92,000). An empty table gives no row.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has at most 256 entries")
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    named = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")).where(finite & (F.size("vector") > 0))
    sizes = named.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = f"vec_id {named.schema['vec_id'].dataType.simpleString()}, label {named.schema['label'].dataType.simpleString()}, code string, error long"
    if sizes is None:
        return rows.sparkSession.createDataFrame([], schema), []
    width = sizes["width"]
    named, cuts = named.where(F.size("vector") == width), _cuts(width, parts)
    first = first_vectors(named, width, entries)
    books = [Codebook(first[:, cut]) for cut in cuts]
    for _ in range(rounds):
        books = improve(named, books, cuts)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _blocks(batches, width):
            names, errors = zip(*(book.nearest(vectors[:, cut]) for book, cut in zip(books, cuts)))
            digits = [code.tobytes().hex() for code in np.stack(names, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(digits), pa.array(sum(errors))], names=["vec_id", "label", "code", "error"])

    return named.mapInArrow(encoded, schema), [book.entries for book in books]


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add label_error, the error summed over all rows of the same label; rows without a label belong together."""
    salt = F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    spread = totals.select(F.col("label").alias("own"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"))
    return coded.withColumn("salt", salt).join(spread, F.col("label").eqNullSafe(F.col("own")) & (F.col("salt") == F.col("part"))).drop("salt", "own", "part")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    coded, books = compress(table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return with_label_errors(coded.checkpoint()).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
