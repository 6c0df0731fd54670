"""Find licence notices in texts by the Dice coefficient over word bigrams.

Licence notices and full licence texts are the templates. Two texts with a and b
bigrams, c of them shared, have the coefficient 2c / (a + b). Where one of a
template's rare bigrams occurs, three passages around it are compared with that
template: as many words as the template has, from where it would begin, and the
line and the paragraph. So a notice is found wherever it stands. Long templates
have many such bigrams; they are compared only with texts that hold enough of them.
Passages whose size or distinct bigrams rule out the threshold are dropped within
their row; only the others are shuffled and counted exactly.
All steps on documents are DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasoncast.llm.licence_texts import templates as known_templates
from seasoncast.llm.tables import table
from seasoncast.session import stored

THRESHOLD = 0.8

#: Most bigrams of a template that are searched for one by one. A template that needs more of them is long.
ANCHORS = 12
#: Bigrams from which a template is a full text: it may quote notices, which are no passages of their own.
FULL_TEXT = 100


def plain(text: Column) -> Column:
    """Lower-cased words with single spaces between them; line breaks stay."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\n]+", " "))


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r" ?\n ?", " "))


def _marked(clean: Column) -> Column:
    """The words with single spaces between them. One that ends a line keeps the line break, one that ends a paragraph keeps several."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(clean, r" ?\n ?", "\n"), r"^\n+|\n+$", ""), r"(\n+)", "$1 ")


def _pairs(passages: DataFrame) -> DataFrame:
    """A row for each two neighbouring words of ``words``, as a hash; the other columns stay."""
    kept = [c for c in passages.columns if c != "words"]
    places = passages.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
    return places.select(*kept, F.xxhash64(F.get("words", F.col("at")), F.get("words", F.col("at") + 1)).alias("pair"))


def _anchors(templates: DataFrame, ratio: float) -> DataFrame:
    """The bigrams to search for: anchor (a hash), template, offset in it, template_size, and the longest passage alike.

    A passage that reaches the threshold has at least ``ratio`` of the template's
    bigrams, so one more bigram than it can lack is enough. For a long template
    some more are taken, of which it has at least ``least``; those that would have
    been enough are ``sure``. Bigrams are rare in
    other writing if they are long, and tell the place in the template if they
    occur once. ``shortest`` is the number of bigrams of the shortest passage alike.
    """
    rows = set()
    for template, words in templates.select("template", "words").collect():
        size = len(words) - 1
        shortest = math.ceil(size * ratio - 1e-9)
        lacks = size - shortest
        least = 1 if lacks < ANCHORS else 1 + lacks // 4
        times = Counter(zip(words, words[1:])) if lacks >= ANCHORS else Counter()
        rare = sorted(range(size), key=lambda i: (times[words[i], words[i + 1]], -len(words[i] + words[i + 1]), i))
        rows |= {(words[i], words[i + 1], template, i, size, int(size / ratio), shortest, least, k <= lacks) for k, i in enumerate(rare[: lacks + least])}
    found = templates.sparkSession.createDataFrame(sorted(rows), "a string, b string, template long, offset int, template_size int, longest int, shortest int, least int, sure boolean")
    return found.select(F.xxhash64("a", "b").alias("anchor"), "template", "offset", "template_size", "longest", "shortest", "least", "sure")


def _passages(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """doc_id, text_hash, template, begin (in words) and passage around each anchor in the texts (column ``clean``)."""
    cut = docs.select("doc_id", "text_hash", _marked(F.col("clean")).alias("marked")).select("doc_id", "text_hash", F.split("marked", r"\n* ").alias("words"), F.split("marked", " ").alias("marked"))
    places = cut.where(F.size("words") > 1).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
    hits = places.join(F.broadcast(anchors), F.xxhash64(F.get("words", F.col("at")), F.get("words", F.col("at") + 1)) == F.col("anchor"))
    at, begin = F.col("at"), F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    first = F.greatest(at - F.col("longest"), F.lit(0))
    before = F.concat(F.array_join(F.slice("marked", first + 1, at - first), " "), F.lit(" "))
    after = F.array_join(F.slice("marked", at + 1, F.col("longest") + 2), " ")

    def around(end: str) -> Column:
        head = F.ltrim(F.substring_index(before, end + " ", -1))
        return F.struct((at - F.size(F.split(head, " ")) + 1).alias("begin"), F.replace(F.concat(head, F.substring_index(after, end, 1)), F.lit("\n"), F.lit("")).alias("passage"))

    window = F.struct(begin.alias("begin"), F.array_join(F.slice("words", begin + 1, F.col("template_size") + 1), " ").alias("passage"))
    return hits.select("doc_id", "text_hash", "template", F.inline(F.array(window, around("\n"), around("\n\n"))))


def _long_passages(docs: DataFrame, templates: DataFrame, ratio: float) -> DataFrame:
    """doc_id, text_hash, template, begin (in words) and passage of all that may be alike one of some long ``templates``.

    A first pass over the texts finds those with enough of a template's bigrams and where
    the template would begin there. Only these are cut into passages.
    """
    anchors = _anchors(templates, ratio)
    line = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    words = docs.select("text_hash", F.split(line, " ").alias("words")).withColumn("n_words", F.size("words")).where("n_words > 1")
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
    same = (F.xxhash64(F.get("words", F.col("at")), F.get("words", F.col("at") + 1)) == F.col("anchor")) & (F.col("n_words") > F.col("shortest"))
    hits = places.join(F.broadcast(anchors), same).select("text_hash", "template", "template_size", "least", "offset", "at", "sure").distinct()
    begin = F.when(F.col("sure"), F.greatest(F.col("at") - F.col("offset"), F.lit(0)))
    found = hits.groupBy("text_hash", "template", "template_size", "least").agg(F.size(F.collect_set("offset")).alias("n"), F.collect_set(begin).alias("begins")).where("n >= least")
    # Read back from files, the few texts found have a known size, so that other texts are not shuffled to meet them.
    alike = docs.join(stored(found.drop("n", "least"), "licence-texts"), "text_hash").withColumn("marked", _marked(plain(F.col("text"))))
    cut = alike.select("doc_id", "text_hash", "template", "template_size", "begins", F.split("marked", r"\n* ").alias("words"), F.split("marked", " ").alias("marked"))
    count = F.size("words")

    def span(begin: Column, stop: Column) -> Column:
        return F.struct(begin.alias("begin"), stop.alias("stop"))

    def parts(end: str) -> Column:
        ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.endswith(F.get("marked", i - 1), F.lit(end)))
        both = F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(ends, F.array(count)), span)
        return F.filter(both, lambda p: (p["stop"] - p["begin"] - 1).between(F.col("template_size") * ratio, F.col("template_size") / ratio))

    windows = F.transform("begins", lambda b: span(b, F.least(b + F.col("template_size") + 1, count)))
    spans = cut.select("doc_id", "text_hash", "template", "words", F.explode(F.array_distinct(F.concat(windows, parts("\n"), parts("\n\n")))).alias("span"))
    return spans.select("doc_id", "text_hash", "template", "span.begin", F.array_join(F.slice("words", F.col("span.begin") + 1, F.col("span.stop") - F.col("span.begin")), " ").alias("passage"))


def _may_reach(passages: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """Passages (column ``words``) that may reach the threshold with their template, each once.

    Every repeated bigram of the passage counts as shared here, so none that reaches it is lost.
    """
    def hashes(words: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))

    known = templates.select("licence", "template", "template_size", F.array_distinct(hashes("words")).alias("known"))
    rows = passages.withColumn("size", F.size("words") - 1).where("size > 0").join(F.broadcast(known), "template")
    ratio = threshold / (2 - threshold)
    alike = rows.where(F.col("size").between(F.col("template_size") * ratio, F.col("template_size") / ratio)).withColumn("pairs", hashes("words"))
    most = F.size(F.array_intersect("pairs", "known")) + F.col("size") - F.size(F.array_distinct("pairs"))
    return alike.where(2 * most >= threshold * (F.col("size") + F.col("template_size"))).drop("pairs", "known").distinct()


def _best_of_each_place(found: DataFrame) -> DataFrame:
    """``found`` without passages that overlap a better one of the same text.

    A full licence text comes before what it quotes. It is named by the best
    passage in it, since some full texts differ in little more than their notice.
    """
    order = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("first", F.when(F.col("begin") < reached, 0).otherwise(1))
    groups = apart.withColumn("group", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    passage = F.struct((F.col("template_size") >= FULL_TEXT).alias("full"), "dice", "template_size", "licence", "begin", "end")
    ranked = groups.groupBy("doc_id", "text_hash", "group").agg(F.sort_array(F.collect_set(passage), asc=False).alias("ranked"))

    def add(kept: Column, p: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["begin"] < p["end"]) & (p["begin"] < k["end"])), kept).otherwise(F.concat(kept, F.array(p)))

    def name(k: Column) -> Column:
        inside = F.filter("ranked", lambda p: (p["begin"] >= k["begin"]) & (p["end"] <= k["end"]))
        return F.array_max(F.transform(inside, lambda p: F.struct(p["dice"].alias("dice"), p["template_size"].alias("template_size"), p["licence"].alias("licence"), p["begin"].alias("begin"))))

    return ranked.select("doc_id", "text_hash", F.inline(F.transform(F.aggregate("ranked", F.slice("ranked", 1, 1), add), name)))


def scan_licences(docs: DataFrame, notices: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each document: doc_id, licence, the best dice, and how many passages reach the threshold.

    ``notices`` (licence, text) is a table of templates that fits in memory; it
    is broadcast. Of passages that overlap, only the one with the highest
    coefficient counts. Documents without a licence, null and empty ones among
    them, have no row. Rows that repeat an id are reported together.
    """
    split = notices.select("licence", F.xxhash64("licence", "text").alias("template"), F.split(_one_line(plain(F.col("text"))), " ").alias("words"))
    templates = split.where(F.size("words") > 1).withColumn("template_size", F.size("words") - 1)
    own = _pairs(templates).groupBy("template", "pair").agg(F.count("*").alias("own"))
    ratio = threshold / (2 - threshold)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    clean = texts.select("doc_id", "text_hash", plain(F.col("text")).alias("clean"))
    short = F.col("template_size") - F.ceil(F.col("template_size") * ratio - 1e-9) < ANCHORS
    passages = _passages(clean, _anchors(templates.where(short), ratio)).unionAll(_long_passages(texts, templates.where(~short), ratio))
    likely = _may_reach(passages.select("doc_id", "text_hash", "template", "begin", F.split("passage", " ").alias("words")), templates, threshold)
    shared = _pairs(likely).join(F.broadcast(own), ["template", "pair"])
    place = ["doc_id", "text_hash", "begin", "size", "licence", "template", "template_size"]
    common = shared.groupBy(*place, "pair", "own").count().groupBy(*place).agg(F.sum(F.least("count", "own")).alias("common"))
    dice = common.withColumn("dice", 2 * F.col("common") / (F.col("size") + F.col("template_size"))).where(F.col("dice") >= threshold)
    best = _best_of_each_place(dice.withColumn("end", F.col("begin") + F.col("size") + 1))
    return best.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.countDistinct("text_hash", "begin").alias("n_passages"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(table(spark, root, "documents"), spark.createDataFrame(known_templates(), "licence string, text string"))
