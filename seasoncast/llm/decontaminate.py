"""Find and remove passages of benchmark texts in training documents.

Benchmark items are cut into windows of ten consecutive words. Their hashes form
a set that is broadcast; every word position of every document is looked up in
it, and each hit is verified word by word. All of it is DataFrame expressions in
one pass over the documents; only positions that hit, and one row for each
document, are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import ascii_lower, table

WINDOW = 10
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TOKEN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+|[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Windows (about 200 bytes each) in one broadcast. More are looked up in several passes.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _window_hash(hashes: Column, at: Column, length: Column) -> Column:
    """Hash of ``length`` (at most WINDOW) word hashes from position ``at``."""
    return F.xxhash64(length, *(F.when(length > i, F.get(hashes, at + i)) for i in range(WINDOW)))


def _word_hashes(found: Column) -> Column:
    return F.transform(found, lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items (item_id, text): key, length, words and the items that hold them.

    An item with fewer than ten words is one window; one without words has none.
    """
    split = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    sized = split.where(F.size("words") > 0).withColumn("length", F.least(F.lit(WINDOW), F.size("words")))
    cut = sized.select("item", "length", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("at"))
    windows = cut.select("item", "length", F.slice("words", F.col("at") + 1, F.col("length")).alias("window"))
    grouped = windows.groupBy("length", "window").agg(F.collect_set("item").alias("items"))
    return grouped.select(_window_hash(_word_hashes(F.col("window")), F.lit(0), F.col("length")).alias("key"), "length", "window", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: which of its words lie in windows of the benchmark, and whose.

    Returns doc_id, text_hash, n_words, hits (sorted positions of the windows
    found, with their lengths), n_hit (words inside any of them) and items
    (sorted ids). Null and empty texts have no words. Rows that repeat both id
    and text give one row; items without an id are looked for but not named.
    """
    windows = benchmark_windows(benchmark)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [WINDOW]
    passes = 1 + windows.count() // BROADCAST_WINDOWS
    split = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    hashed = split.select("*", _word_hashes(F.col("words")).alias("hashes"))
    places = hashed.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))).alias("at"))
    if len(lengths) > 1:
        places = places.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("span"))
    else:
        places = places.select("*", F.lit(lengths[0]).alias("span"))
    keyed = places.select("*", _window_hash(F.col("hashes"), F.col("at"), F.col("span")).alias("place_key"))

    def look_up(part: int) -> DataFrame:
        own = windows.where(F.pmod("key", F.lit(passes)) == part) if passes > 1 else windows
        found = keyed.join(F.broadcast(own), F.col("place_key") == F.col("key"), "left")
        # Compared after the join: as a join key the words would be cut out at every position.
        same = F.coalesce(F.col("window") == F.slice("words", F.col("at") + 1, F.col("span")), F.lit(False))
        hit = found.withColumn("same", same).where(F.col("same") | (F.col("at") == 0))
        return hit.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.when(F.col("same"), F.struct("at", "length")).alias("hit"), F.when(F.col("same"), F.col("items")).alias("items"))

    found = reduce(DataFrame.unionAll, map(look_up, range(passes)))
    gathered = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("hit")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def cover(done: Column, hit: Column) -> Column:
        end = F.greatest(done["end"], hit["at"] + hit["length"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], hit["at"])).alias("n"))

    return gathered.withColumn("n_hit", F.aggregate("hits", start, cover, lambda done: done["n"].cast("long")))


def remove_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window; their columns and order of columns stay."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["__id"]) & (F.xxhash64(docs["text"]) == hit["__text"]), "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words inside benchmark windows cut out of ``text``; what stood between words stays."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text"), "hits")
    joined = docs.join(hit.withColumnRenamed("hits", "__hits"), docs["doc_id"].eqNullSafe(hit["__id"]) & (F.xxhash64(docs["text"]) == hit["__text"]), "left")
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    lead = F.when(F.col("text").rlike(r"^[0-9A-Za-z\x{80}-\x{10FFFF}]"), 0).otherwise(1)
    covered = F.flatten(F.transform("__hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    kept = F.filter(tokens, lambda t, i: ((i + lead) % 2 == 1) | ~F.array_contains(covered, ((i - lead) / 2).cast("int")))
    cut = F.when(F.col("__hits").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return joined.select(*(cut.alias("text") if c == "text" else docs[c] for c in docs.columns))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report for every document how many of its words stand in benchmark passages, and from which items."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
