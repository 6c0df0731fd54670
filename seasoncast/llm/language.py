"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: each letter's vector is rotated by its place and the
three are multiplied element by element. A text is the sum (bundle) of its
trigram vectors, a language prototype the sum over all texts labelled with that
language. A text gets the language whose prototype has the largest cosine.

Both sums are integers, so prototypes do not depend on how Spark splits the
work. Only the prototypes (one vector for each language) reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import packs, table

DIMENSION = 1024
SEED = 20240501
#: Symbol 0 stands for everything between words; a-z have one symbol each and
#: all other letters share the rest by code point.
SYMBOLS = 64
UNDETERMINED = "und"
HELD_OUT = 2


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """The symbol of every code point."""
    out = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if chr(point).isalpha():
            out[point] = 27 + point % (SYMBOLS - 27)
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return out


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The letter vectors, rotated for the first, second and third place."""
    own = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSION))
    return np.stack([np.roll(own, 2, axis=1), np.roll(own, 1, axis=1), own])


def trigram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes that occur in the texts, and their counts for each text."""
    points = [np.frombuffer((t or "").lower().encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    gap = np.zeros(1, "<u4")
    symbols = _symbol_of()[np.concatenate([x for p in points for x in (gap, p, gap)])]
    owner = np.repeat(np.arange(len(texts)), [len(p) + 2 for p in points])
    first = np.ones(len(symbols), bool)
    first[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0) | (owner[1:] != owner[:-1])
    symbols, owner = symbols[first], owner[first]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    whole = (owner[:-2] == owner[2:]) & (symbols[1:-1] != 0)
    codes, owner = codes[whole], owner[:-2][whole]
    used = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS**3))
    place = np.zeros(SYMBOLS**3, np.int64)
    place[used] = np.arange(len(used))
    counts = np.bincount(owner * max(len(used), 1) + place[codes], minlength=len(texts) * len(used))
    return used, counts.reshape(len(texts), len(used))


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram code."""
    one, two, three = _letters()
    return one[codes // SYMBOLS**2] * two[codes // SYMBOLS % SYMBOLS] * three[codes % SYMBOLS]


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Bundle all labelled texts of ``docs`` into one unit vector for each language.

    Rows without text or label teach nothing. An empty result means that no
    language can be told.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSION, np.int64))
        for batch, texts in packs(batches, "text", 256, 1_000_000):
            codes, counts = trigram_counts(texts)
            vectors, langs = trigram_vectors(codes), np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                total = counts[langs == lang].sum(axis=0).astype(np.float64)
                sums[lang] += (total @ vectors).astype(np.int64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "total": [total.tolist()]}, schema=pa.schema([("lang", pa.string()), ("total", pa.list_(pa.int64()))]))

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sums = labelled.mapInArrow(bundle, "lang string, total array<long>")
    rows = sums.select("lang", F.posexplode("total").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value")).collect()
    found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSION))
    for row in rows:
        found[row.lang][row["at"]] = row.value
    return {lang: v / norm for lang, v in sorted(found.items()) if (norm := np.linalg.norm(v)) > 0}


def closest_languages(texts: list[str | None], prototypes: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """The most similar language of each text and its cosine; ``und`` and 0 for texts without a letter."""
    if not prototypes:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    names, matrix = list(prototypes), np.array(list(prototypes.values()), np.float32)
    codes, counts = trigram_counts(texts)
    vectors = counts.astype(np.float32) @ trigram_vectors(codes).astype(np.float32)
    known = counts.sum(axis=1) > 0
    cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    langs = [names[b] if k else UNDETERMINED for b, k in zip(cosines.argmax(axis=1), known)]
    return langs, np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64)


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, lang_pred and score (the cosine, 0 to 1).

    Texts that are null, empty or without a letter get ``und`` and score 0; so
    does every text if there are no prototypes. Equal cosines go to the
    language that sorts first. Repeated rows get repeated results.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, "text", 256, 1_000_000):
            langs, score = closest_languages(texts, prototypes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` (all columns) whose ``text`` ``identify_language`` gives a language.

    Exactly the undetermined ones go: null and empty texts and texts without a
    letter, or every row if there are no prototypes.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, "text", 256, 1_000_000):
            langs, _ = closest_languages(texts, prototypes)
            yield batch.filter(pa.array([lang != UNDETERMINED for lang in langs], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labels.

    ``held_out`` marks the quarter (by a hash of the id) that taught nothing, so
    accuracy can be measured on it.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT
    prototypes = learn_prototypes(docs.where(~held_out))
    return identify_language(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
