"""Phrases that occur more often than their parts would by chance.

Words are numbered by falling frequency. A pair of neighbouring words is then a
cell of a large square, and frequent words meet in its first corner: a tile of
the square that holds many pairs is counted by direct address, the thinly filled
rest by sorting. Frequent pairs are numbered the same way, and a pair with the
word after it is a cell again, so every length is counted by the same step. A
phrase can only be frequent if the phrases it begins and ends with are, which
leaves few cells for longer phrases.

The number tables that tasks hold have a fixed size. Where a language has more
frequent words or phrases than that, the windows outside the tables are counted
by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasoncast.llm.tables import packs, table
from seasoncast.session import ensure_checkpoint_dir

LEAST = 10
LONGEST = 3
BEST = 2000
#: A phrase goes if a longer one has at least this share (in percent) of its occurrences.
COVERED = 50
#: Words and phrases of one length that get a number, at most.
WORDS = 1 << 20
PHRASES = 1 << 22
TILE = 1024
#: A tile is counted by direct address from this number of windows on; windows are counted so many at a time.
DENSE = 1 << 16
AT_ONCE = 1 << 20
BREAK, UNKNOWN = -2, -1

MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
COUNTS = pa.schema([("lang", pa.string()), ("cell", pa.int64()), ("phrase", pa.string()), ("n", pa.int64())])


def words_and_breaks(text: str) -> list[bytes]:
    """The lower-cased (A-Z only) words of a text, with a line feed wherever a punctuation mark or line end parts them."""
    marked = text.encode("utf-8", "surrogatepass").lower().translate(MARKS)
    return list(filter(None, marked.replace(b"\n", b" \n ").split(b" ")))


def count_cells(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells ``left * WORDS + right`` with their counts."""
    tile = left // TILE * (WORDS // TILE) + right // TILE
    cells, counts, rest = [], [], np.ones(len(tile), bool)
    for full in np.flatnonzero(np.bincount(tile) >= DENSE):
        own = tile == full
        rest &= ~own
        found = np.bincount(left[own] % TILE * TILE + right[own] % TILE)
        at = np.flatnonzero(found)
        first = full // (WORDS // TILE) * TILE * WORDS + full % (WORDS // TILE) * TILE
        cells.append(first + at // TILE * WORDS + at % TILE)
        counts.append(found[at])
    sparse, times = np.unique(left[rest] * WORDS + right[rest], return_counts=True)
    return np.concatenate([*cells, sparse]), np.concatenate([*counts, times])


@dataclass
class Numbers:
    """Numbers of the most frequent words and, for each further length, of phrases by their cell.

    ``whole`` tells whether every frequent phrase of the longest numbered length has a number.
    """

    words: pa.Array
    cells: list[np.ndarray]
    whole: bool

    def __post_init__(self) -> None:
        self.order = [np.argsort(cells) for cells in self.cells]

    def of_phrases(self, words: np.ndarray) -> np.ndarray:
        """For each word, the number of the longest numbered length of phrase that starts there, or a negative number."""
        left = words
        for length, (cells, order) in enumerate(zip(self.cells, self.order), 2):
            cell = np.where((left[:-1] >= 0) & (words[length - 1 :] >= 0), left[:-1] * WORDS + words[length - 1 :], -1)
            at = order[np.searchsorted(cells, cell, sorter=order) % len(order)] if len(order) else np.zeros(len(cell), np.int64)
            left = np.where(cells[at] == cell, at, UNKNOWN) if len(order) else np.full(len(cell), UNKNOWN)
        return left

    def text(self, cells: np.ndarray) -> list[str]:
        """The phrases of cells one word longer than the longest numbered phrases."""
        ends = []
        for known in self.cells[::-1]:
            ends.append(cells % WORDS)
            cells = known[cells // WORDS]
        ends += [cells % WORDS, cells // WORDS]
        return pc.binary_join_element_wise(*[self.words.take(pa.array(column)) for column in ends[::-1]], " ").to_pylist()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each slice of rows, by language, with a break after every text."""
    few = (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256))
    for batch, texts in packs(few, "text", 256, 1 << 20):
        found: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            found.setdefault(lang, []).extend(words_and_breaks((text or "") + "\n"))
        yield from found.items()


def _rows(lang: str, counts: Counter) -> pa.RecordBatch:
    phrases = [p.decode("utf-8", "replace") for p in counts]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.nulls(len(counts), pa.int64()), pa.array(phrases, pa.string()), pa.array(list(counts.values()), pa.int64())], schema=COUNTS)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "cell", "phrase").agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language (columns as in ``count_phrases``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for lang, words in _by_language(batches):
            held.setdefault(lang, Counter()).update(words)
            if sum(map(len, held.values())) > AT_ONCE // 4:
                yield from (_rows(*item) for item in held.items())
                held = {}
        yield from (_rows(*item) for item in held.items())

    return _summed(docs.mapInArrow(counted, "lang string, cell long, phrase string, n long").where("phrase != '\\n'"))


def count_phrases(docs: DataFrame, numbers: Numbers) -> DataFrame:
    """How often each phrase, one word longer than the longest numbered ones, occurs in each language.

    Phrases that cannot be frequent may be missing. A phrase is named by its
    cell, or by its text if part of it has no number.
    """
    length = len(numbers.cells) + 2
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        known = {w.as_py().encode(): i for i, w in enumerate(numbers.words)} | {b"\n": BREAK}
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                cells, counts = count_cells(*map(np.concatenate, zip(*parts)))
                for i in range(0, len(cells), 1 << 16):
                    some = cells[i : i + (1 << 16)]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.nulls(len(some), pa.string()), pa.array(counts[i : i + (1 << 16)])], schema=COUNTS)

        for lang, tokens in _by_language(batches):
            words = np.fromiter(map(known.get, tokens, repeat(UNKNOWN)), np.int64, len(tokens))
            left = numbers.of_phrases(words)
            right = words[length - 1 :]
            both = (left[:-1] >= 0) & (left[1:] >= 0)
            held.setdefault(lang, []).append((left[:-1][both], right[both]))
            size += int(both.sum())
            if not numbers.whole:
                breaks = np.cumsum(np.r_[0, words == BREAK])
                inside = breaks[length:] == breaks[:-length]
                yield _rows(lang, Counter(b" ".join(tokens[i : i + length]) for i in np.flatnonzero(inside & ~both)))
            if size >= AT_ONCE:
                yield from flush()
                held, size = {}, 0
        yield from flush()

    return _summed(docs.mapInArrow(counted, "lang string, cell long, phrase string, n long"))


def _most_frequent(rows: DataFrame, name: str, most: int) -> tuple[pa.Array, bool]:
    """The values of ``name`` by falling frequency, at most ``most`` of them, and whether no row has another value.

    Values are taken by classes of similar frequency, so that no sort of all of them is needed.
    """
    totals = rows.groupBy(name).agg(F.sum("n").alias("n")).withColumn("class", F.floor(F.log2("n") * 32))
    named = totals.where(F.col(name).isNotNull())
    taken, least = 0, None
    for row in named.groupBy("class").count().orderBy(F.desc("class")).collect():
        if taken + row["count"] > most:
            break
        taken, least = taken + row["count"], row["class"]
    found = named.where(F.col("class") >= F.lit(least)).select(name, "n").toArrow().sort_by([("n", "descending")])
    return found[name].combine_chunks(), taken == totals.count()


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, words: int = WORDS, phrases: int = PHRASES) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's word count.

    The first result has lang, phrase, length and n, the second lang and n.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = count_words(texts).checkpoint()
    found = every.where(F.col("n") >= least)
    ranked, whole = _most_frequent(found, "phrase", min(words, WORDS))
    numbers = Numbers(ranked, [], whole)
    result = found.select("lang", "phrase", F.lit(1).alias("length"), "n")
    for length in range(2, longest + 1):
        found = count_phrases(texts, numbers).where(F.col("n") >= least).checkpoint()
        result = result.union(_named(found, numbers).select("lang", "phrase", F.lit(length), "n"))
        if length < longest:
            cells, whole = _most_frequent(found, "cell", phrases)
            numbers = Numbers(numbers.words, [*numbers.cells, cells.to_numpy()], whole)
    return result, every.groupBy("lang").agg(F.sum("n").alias("n"))


def _named(found: DataFrame, numbers: Numbers) -> DataFrame:
    """Write out the phrases that are given by their cell."""
    shared = found.sparkSession.sparkContext.broadcast(numbers)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = shared.value.text(batch.column("cell").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(texts, pa.string()), batch.column("n")], names=["lang", "phrase", "n"])

    cells = found.where("cell is not null").select("lang", "cell", "n").mapInArrow(named, "lang string, phrase string, n long")
    return cells.unionByName(found.where("cell is null").select("lang", "phrase", "n"))


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED, words: int = WORDS, phrases: int = PHRASES) -> DataFrame:
    """The ``best`` phrases of each language by how much they stick together.

    A phrase that occurs a times and is cut into parts that occur l and r times
    scores floor(1000000 * a * a / (l * r)); its weakest cut counts, the first
    one on ties. A phrase is left out if a longer one covers ``covered`` percent
    of its occurrences. Returns lang, rank, phrase, a, l, r, n (the language's
    words) and score.

    Null texts are empty and null languages are ``und``. Repeated rows count as
    often as they occur. A table without frequent phrases gives no row.
    """
    found, totals = frequent_phrases(docs, least, longest, words, phrases)
    found = found.checkpoint()
    long = found.where("length > 2")
    shorter = F.expr("array(substring_index(phrase, ' ', length - 1), substring(phrase, instr(phrase, ' ') + 1))")
    covers = long.select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = found.where("length > 1").join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    first = found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(table(spark, root, "documents"))
