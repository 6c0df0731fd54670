"""Remove long passages that occur more than once in a corpus.

A passage is a string of ``LENGTH`` bytes. The corpus is indexed by
sampled blocks: of all blocks of ``BLOCK`` bytes only those are kept whose hash is
the least within some passage, about one in a hundred. Equal passages hold equal blocks at the same place, so a repeated
passage always meets its copies under the same block.

Documents arrive in batches. Each batch gets its own table of block hashes, which is
joined with those of earlier batches to find blocks that occur again. Tables of
equal size are merged, so that their number grows with the logarithm of the
number of batches.

Blocks that occur once are done with. For the others the text around the block
is compared: neighbourhoods that are equal as a whole are repeated as a whole;
only where copies differ are the single passages compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import packs, table
from seasoncast.session import scratch_path

LENGTH = 400
BLOCK = 200
BATCHES = 3
#: Neighbourhoods compared in one group, about.
PER_GROUP = 20_000
#: Documents whose list of neighbourhoods is broadcast. A longer table is joined by a shuffle.
BROADCAST_DOCS = 500_000
#: A block is common if a batch holds it more often than once in so many suffixes of the corpus.
COMMON = 1000
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64(31)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)], dtype=np.uint64) for b in (BASE, pow(BASE, -1, 2**64)))
    return up, down


class Hashes:
    """Hashes of any substring of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, len(data).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed(self._sums[end] - self._sums[start], self._down[start])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes."""
        return self._mixed(self._sums[length:] - self._sums[:-length], self._down[: len(self._sums) - length])

    @staticmethod
    def _mixed(sums: np.ndarray, scale: np.ndarray) -> np.ndarray:
        out = sums * scale
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
        return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    pad = -len(values) % width
    rows = np.r_[values, np.full(pad, np.iinfo(values.dtype).max, values.dtype)].reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def sampled_suffixes(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The kept suffixes of some texts.

    ``row`` is the text, ``at`` where the block starts, ``first`` and ``last``
    where the passages start whose least block it is. ``block`` is the block's
    hash and ``whole`` that of all those passages together.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return {k: none for k in ("row", "at", "first", "last", "block", "whole")}
    hashes = Hashes(data)
    blocks = hashes.all_of(BLOCK)
    placed = blocks >> PLACE << PLACE | np.arange(len(blocks), dtype=np.uint64)
    at = (sliding_least(placed, LENGTH - BLOCK + 1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), ends - starts)[: len(at)]
    passage = np.flatnonzero(np.arange(len(at)) + LENGTH <= ends[row])
    at, row = at[passage], row[passage]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])]) if len(at) else none
    first, last = passage[new], passage[np.r_[new[1:], len(passage)] - 1] if len(at) else none
    at, row = at[new], row[new]
    whole = hashes.of(first, last + LENGTH) ^ ((at - first) * 1_000_003 + last - first).astype(np.uint64)
    begin = starts[row]
    return {"row": row, "at": at - begin, "first": first - begin, "last": last - begin, "block": blocks[at].view(np.int64), "whole": whole.view(np.int64)}


def suffix_array(docs: DataFrame) -> DataFrame:
    """The kept suffixes of every text of ``docs`` (doc, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, "text", 1000, 500_000):
            found = sampled_suffixes([(t or "").encode("utf-8", "surrogatepass") for t in texts])
            doc = batch.column("doc").take(pa.array(found.pop("row")))
            yield pa.RecordBatch.from_arrays([doc, *(pa.array(found[k], pa.int64() if k in ("block", "whole") else pa.int32()) for k in found)], names=["doc", *found])

    return docs.mapInArrow(cut, f"doc {docs.schema['doc'].dataType.simpleString()}, at int, first int, last int, block long, whole long")


def stored(frame: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``frame`` to ``path`` and read it from there."""
    frame.write.partitionBy(*partitions).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def rows_in(rows: DataFrame, keys: DataFrame, common: DataFrame, on: list[str]) -> DataFrame:
    """The ``rows`` whose columns ``on`` are in ``keys``.

    ``common`` holds those keys that very many rows share, at most COMMON. It is
    broadcast, so that their rows stay where they are instead of meeting in one
    task.
    """
    few = F.broadcast(common)
    return rows.join(few, on, "left_semi").unionAll(rows.join(few, on, "left_anti").join(keys, on, "left_semi"))


def repeated_blocks(suffixes: DataFrame, batches: int, out: str) -> tuple[DataFrame, DataFrame]:
    """The blocks that occur more than once in ``suffixes`` (block, batch), and the common ones among them.

    Adds one batch after the other to the levels, which are stored under
    ``out``: a level has each of its blocks once, sorted, with its count.
    """
    levels: list[tuple[int, DataFrame]] = []
    found: list[DataFrame] = []
    common: list[DataFrame] = []
    often = max(1, suffixes.count() // COMMON)

    def level(frame: DataFrame, count: str, name: str) -> DataFrame:
        counted = frame.groupBy("block").agg(F.expr(count).alias("n"))
        return stored(counted.sortWithinPartitions("block"), f"{out}/{name}")

    for k in range(batches):
        new = level(suffixes.where(F.col("batch") == k), "count(*)", f"batch{k}")
        again = [new.where("n > 1").select("block"), *(new.join(old, "block", "left_semi").select("block") for _, old in levels)]
        found.append(stored(reduce(DataFrame.unionAll, again), f"{out}/again{k}"))
        common.append(new.where(F.col("n") > often).select("block"))
        levels.append((0, new))
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (rank, one), (_, other) = levels.pop(), levels.pop()
            levels.append((rank + 1, level(one.unionAll(other), "sum(n)", f"level{k}-{rank + 1}")))
    return reduce(DataFrame.unionAll, found).distinct(), reduce(DataFrame.unionAll, common).distinct()


def compare_neighbourhoods(rows: pd.DataFrame) -> pd.DataFrame:
    """Passages that occur in more than one place of ``rows`` (doc, first, piece), as byte ranges.

    ``piece`` is the text from where the first passage starts to where the last
    one ends.
    """
    sizes = rows["piece"].str.len().to_numpy()
    data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    hashes = Hashes(data).of(start, start + LENGTH)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    shared = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    new = np.flatnonzero(np.r_[True, np.diff(shared) > 1] | np.r_[True, np.diff(owner[shared]) > 0]) if len(shared) else shared
    begin, end = shared[new], shared[np.r_[new[1:], len(shared)] - 1] if len(shared) else shared
    first = rows["first"].to_numpy()[owner[begin]]
    return pd.DataFrame({"doc": rows["doc"].to_numpy()[owner[begin]], "start": first + inside[begin], "end": first + inside[end] + LENGTH})


def repeated_spans(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc`` and ``spans`` (byte ranges, unordered, may overlap) of every text with repeated passages.

    ``docs`` has ``doc``, a key that only equal texts share, and ``text``.
    """
    out = scratch_path(docs.sparkSession, f"repeats-{uuid4().hex}")
    suffixes = stored(suffix_array(docs).withColumn("batch", F.pmod("doc", F.lit(batches))), f"{out}/suffixes", "batch")
    again, common = repeated_blocks(suffixes, batches, out)
    repeated = stored(rows_in(suffixes.drop("batch", "at"), again, common, ["block"]), f"{out}/repeated")
    kinds = repeated.groupBy("block", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one"))
    often = max(1, repeated.count() // COMMON)
    several, most = (kinds.where(F.col("n") > least).select("block", "whole") for least in (1, often))
    equal = rows_in(repeated, several, most, ["block", "whole"])
    covered = equal.select("doc", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    # Single neighbourhoods differ from all others of their block as a whole, and may still share passages.
    mixed = kinds.groupBy("block").agg(F.min("n").alias("least"), F.count("*").alias("kinds")).where("least = 1 and kinds > 1")
    unsure = kinds.join(mixed, "block", "left_semi").select("one.*", "block")
    places = stored(unsure.groupBy("doc").agg(F.collect_list(F.struct("block", "first", "last")).alias("places")), f"{out}/places")
    some, total = places.agg(F.count("*"), F.coalesce(F.sum(F.size("places")), F.lit(0))).first()
    groups = 1 + total // PER_GROUP

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, "text", 1000, 1_000_000):
            rows = []
            for doc, text, found in zip(batch.column("doc").to_pylist(), texts, batch.column("places").to_pylist()):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(p["block"] % groups, doc, p["first"], data[p["first"] : p["last"] + LENGTH]) for p in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=["bucket", "doc", "first", "piece"])

    pieces = docs.join(F.broadcast(places) if some <= BROADCAST_DOCS else places, "doc").mapInArrow(cut, "bucket long, doc long, first int, piece binary")
    shared = pieces.groupBy("bucket").applyInPandas(lambda rows: compare_neighbourhoods(rows), "doc long, start int, end int")
    return covered.unionAll(shared).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """Remove every byte that lies in a passage of ``LENGTH`` bytes which also starts anywhere else.

    Returns, for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept (the remaining bytes of the UTF-8 text, which may
    end within a character). Passages do not cross texts. Null counts as empty.
    Repeated rows are copies of each other, so all their passages go.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = repeated_spans(source.select("doc", "text"), batches)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, "text", 1000, 1_000_000):
            rows = []
            for text, found in zip(texts, batch.column("spans").to_pylist()):
                data, parts, at, runs = text.encode("utf-8", "surrogatepass"), [], 0, merge_spans(found)
                for start, end in runs:
                    parts.append(data[at:start])
                    at = end
                kept = b"".join([*parts, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(runs), kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()]))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated long passages from all documents; returns counts and a digest of what is left."""
    kept = remove_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
