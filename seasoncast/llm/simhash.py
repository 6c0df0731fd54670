"""Near-duplicate texts by SimHash fingerprints, found by meeting in the middle.

A fingerprint has 64 bits: a bit is set if it is set in most hashes of the
text's word shingles. Two fingerprints within ``RADIUS`` bits of each other
share at least one 64-bit value within half that distance of both. So every
distinct fingerprint stands for all values within half the radius (its
variants), and fingerprints that share a variant are linked.

Variants are dealt to tasks by a few of their bits and parities. A fingerprint
is sent once to each task that gets any of its variants, and the task writes the
variants out; shuffling 8 bytes some forty times replaces shuffling two
thousand variants. Each task returns at most one link for each fingerprint it
saw, so a large group of copies never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import table
from seasoncast.operators.components import least_reachable
from seasoncast.session import ensure_checkpoint_dir

BITS = 64
SHINGLE = 4
RADIUS = 4
SEED = 42
#: Bit sets whose parities deal variants with equal leading bits to several tasks.
PARITIES = (0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F)
#: Fingerprints for each value of the leading bits, about; and variants written out at a time.
PER_PREFIX = 4096
AT_ONCE = 4_000_000


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's lower-cased (A-Z only) word shingles; zero if it has no word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)] if words else []
    counts, total, digest = np.zeros(BITS, np.int64), 0, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, SEED) for g in grams), "<u8")
    for part in np.split(hashes, range(8192, len(hashes), 8192)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row; a null text has fingerprint zero."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(hashed, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def ball(radius: int) -> np.ndarray:
    """All 64-bit values with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)], np.uint64)


def _bucket(values: np.ndarray, prefix: int) -> np.ndarray:
    """The leading bits and parities of each value. The bucket of x ^ y is that of x ^ that of y."""
    out = values >> np.uint64(BITS - prefix)
    for mask in PARITIES:
        out = out << np.uint64(1) | np.bitwise_count(values & np.uint64(mask)).astype(np.uint64) & np.uint64(1)
    return out.astype(np.int64)


def _bucket_column(value: Column, prefix: int) -> Column:
    """``_bucket`` as a column expression."""
    out = F.shiftrightunsigned(value, BITS - prefix)
    for mask in PARITIES:
        out = F.shiftleft(out, 1).bitwiseOR(F.bit_count(value.bitwiseAND(F.lit(mask))).cast("long").bitwiseAND(F.lit(1)))
    return out


def link_bucket(prints: np.ndarray, bucket: int, changes: dict[int, np.ndarray], prefix: int, radius: int) -> np.ndarray:
    """Link fingerprints that share a variant in this bucket.

    ``changes`` holds the bit changes within half the radius by their own
    bucket. Returns, for each of the sorted distinct ``prints``, the index of
    the least one it is linked with, directly or through others.
    """
    root = np.arange(len(prints))
    needed = _bucket(prints, prefix) ^ bucket
    parts = [(np.flatnonzero(needed == key), masks) for key, masks in changes.items()]
    slices = 1 + sum(len(at) * len(masks) for at, masks in parts) // AT_ONCE
    for k in range(slices):
        variants, owners = [], []
        for at, masks in parts:
            for some in np.array_split(at, 1 + len(at) * len(masks) // AT_ONCE):
                made, owner = (prints[some, None] ^ masks).ravel(), np.repeat(some, len(masks))
                if slices > 1:
                    own = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(slices) == k
                    made, owner = made[own], owner[own]
                variants.append(made)
                owners.append(owner)
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variants)
        variants, owners = variants[order], owners[order]
        same = np.zeros(len(variants) + 1, bool)
        same[1:-1] = variants[1:] == variants[:-1]
        shared = same[1:] | same[:-1]
        members, starts = owners[shared], np.flatnonzero(~same[:-1][shared])
        if not len(members):
            continue
        run = np.repeat(np.arange(len(starts)), np.diff([*starts, len(members)]))
        close = np.bitwise_count(prints[members] ^ prints[members[starts]][run]) <= radius
        members, run = members[close], run[close]  # the first of a run is always close to itself
        starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        while True:
            roots = root[members]
            least = np.minimum.reduceat(roots, starts)[run]
            if (roots == least).all():
                break
            np.minimum.at(root, roots, least)
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Link the distinct fingerprints (column ``fingerprint``) within ``radius`` bits, an even number.

    Returns pairs (fingerprint, other): enough of them to reach each
    fingerprint in a group from every other one.
    """
    if radius % 2:
        raise ValueError("the radius must be even, so that both halves are equal")
    prefix = min(24, max(4, (prints.count() // PER_PREFIX).bit_length()))
    masks = ball(radius // 2)
    keys = _bucket(masks, prefix)
    changes = {int(k): masks[keys == k] for k in np.unique(keys)}

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        root = link_bucket(own, int(key[0]), changes, prefix, radius)
        moved = root != np.arange(len(own))
        return pd.DataFrame({"fingerprint": own[moved].view(np.int64), "other": own[root[moved]].view(np.int64)})

    change = F.explode(F.array(*map(F.lit, changes)))
    dealt = prints.select("fingerprint", change.alias("change")).select("fingerprint", _bucket_column(F.col("fingerprint"), prefix).bitwiseXOR(F.col("change")).alias("bucket"))
    return dealt.groupBy("bucket").applyInPandas(link, "fingerprint long, other long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    component_id is the least id reachable over links. Texts without words,
    null ones included, share fingerprint zero. Repeated rows give repeated
    results; a row without an id belongs to its component but never names it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    least = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = least_reachable(link_fingerprints(least.select("fingerprint"), radius))
    rooted = least.join(roots, least["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select(F.col("fingerprint").alias("own"), "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(components, F.col("fingerprint") == F.col("own")).select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the least ``doc_id``.

    Rows are told apart by id and text, so an id that repeats with different
    texts loses only the copies among them. Rows that repeat both count once.
    Rows without an id come last in their group.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    found = near_duplicates(docs.select(own.alias("row"), "text"), shingle, radius, id_col="row")
    copies = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(copies, own == F.col("__copy"), "left_anti").dropDuplicates(["doc_id", "text"])


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates."""
    return near_duplicates(table(spark, root, "documents"))
