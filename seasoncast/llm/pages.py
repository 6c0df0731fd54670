"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: text between two block-level tags. Each block is
labelled as main text or not by a chain model over the page. Its features are the
tags and class names of the block's ancestors and the form of its text. The most
likely labels of the whole page are found by the Viterbi algorithm.

The model is trained on pages that label themselves: in HTML 5 an ``article`` or
``main`` element holds the main text, and ``nav``, ``footer``, ``aside`` and the like do
not. During training these tags are hidden at random or put around other blocks,
so that the model also learns from names and text.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import sample_rows, table

#: Pages that train the model, and the longest page taken for it, in characters.
TRAINING_PAGES = 400
TRAINING_LENGTH = 100_000
ROUNDS = 12

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset("article main content entry post story".split())
ASIDE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments cookie cookies dialog footer form head header menu nav navbar navigation newsletter notice popup promo related replies select share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
#: In a class name like ``has-sidebar`` or ``comments-open``, these words say that it tells the state of an element, not its kind.
BEFORE_STATE = frozenset("has hide is no not show with without".split())
AFTER_STATE = frozenset("closed disabled enabled free off on open".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A leaf block: its text, the names of its ancestors, and how many characters are links."""

    text: str
    names: frozenset[str]
    linked: int


def kinds(attributes: str) -> Iterator[str]:
    """The words in an element's class names, id and role that say what it is."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).split():
            words = [w.lower() for w in WORDS.findall(name)]
            if words and words[-1] not in AFTER_STATE:
                yield from takewhile(lambda w: w not in BEFORE_STATE, words)


def names_within(tag: str, attributes: str, above: frozenset[str]) -> frozenset[str]:
    """The names of all ancestors of what stands in this element.

    Names on ``html`` and ``body`` describe the whole page and tell nothing of its
    blocks. A header within an article is the article's own. A form around an article
    is the frame of the page.
    """
    if tag in ("html", "body"):
        return above
    inside = above & {"article", "main"}
    if tag in ("article", "main"):
        above = above - {"form"}
    names = {tag, *kinds(attributes)}
    if inside and tag == "header":
        names.discard("header")
    return above if names <= above else above | names


def leaf_blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    opened: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    counts: Counter[str] = Counter()
    parts: list[str] = []
    links: list[str] = []
    in_link, at = False, 0

    def end_block() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append(Block(text, opened[-1][1], len("".join(links))))
            parts.clear()
            links.clear()

    def close(tag: str) -> None:
        """Close the innermost open element of this tag with all in it; a tag that is not open closes nothing."""
        while counts[tag]:
            last = opened.pop()[0]
            counts[last] -= 1
            if last == tag:
                return

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if in_link:
                links.append(parts[-1])
        at = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_block()
            if closing:
                close(tag)
            elif tag not in EMPTY:
                if opened[-1][0] == "p" or tag == opened[-1][0] and tag in ("li", "dt", "dd", "option", "tr", "td", "th"):
                    close(opened[-1][0])
                opened.append((tag, names_within(tag, m[4] or "", opened[-1][1])))
                counts[tag] += 1
    parts.append(html[at:])
    end_block()
    return blocks


def features(block: Block) -> list[str]:
    text, size = block.text, len(block.text)
    out = [f"in {name}" for name in block.names]
    out += ["any", f"size {min(size.bit_length(), 10)}"]
    if block.names & ASIDE:
        out.append("aside")
    if block.names & MAIN:
        out.append("main")
    if 2 * block.linked > size:
        out.append("linked")
    if text[-1] in ".!?":
        out.append("sentence")
    if "©" in text:
        out.append("copyright")
    return out


class ChainModel:
    """A conditional random field over two labels. Weights are the gain of main text (1) over the rest (0)."""

    def __init__(self) -> None:
        #: What holds without any training page.
        self.weights: dict[str, float] = defaultdict(float, {"main": 3.0, "aside": -6.0, "linked": -2.0, "copyright": -1.0, "sentence": 1.0})
        self.moves = [[0.5, 0.0], [0.0, 0.5]]

    def gains(self, page: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in found) for found in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The most likely labels (Viterbi)."""
        best, back, moves = (0.0, 0.0), [], self.moves
        for k, gain in enumerate(self.gains(page)):
            if k:
                ways = [(best[0] + moves[0][y], best[1] + moves[1][y]) for y in (0, 1)]
                back.append([int(b > a) for a, b in ways])
                best = max(ways[0]), max(ways[1])
            best = best[0], best[1] + gain
        labels = [int(best[1] > best[0])]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1] if page else []

    def learn(self, page: list[list[str]], labels: list[int], squares: dict, rate: float = 0.5) -> None:
        """One step up the log-likelihood of the labels of a page."""

        def add(a: float, b: float) -> float:
            return max(a, b) + math.log1p(math.exp(-abs(a - b)))

        def step(key: object, slope: float) -> float:
            squares[key] += slope * slope
            return rate * slope / math.sqrt(squares[key] + 1e-6)

        gains, t, n = self.gains(page), self.moves, len(page)
        ahead, behind = [(0.0, gains[0])], [(0.0, 0.0)]
        for g in gains[1:]:
            a = ahead[-1]
            ahead.append((add(a[0] + t[0][0], a[1] + t[1][0]), add(a[0] + t[0][1], a[1] + t[1][1]) + g))
        for g in reversed(gains[1:]):
            b = behind[-1]
            behind.append(tuple(add(t[y][0] + b[0], t[y][1] + g + b[1]) for y in (0, 1)))
        behind.reverse()
        total = add(*ahead[-1])
        slopes = [[0.0, 0.0], [0.0, 0.0]]
        for k in range(1, n):
            for y in (0, 1):
                for z in (0, 1):
                    slopes[y][z] += (labels[k - 1] == y and labels[k] == z) - math.exp(ahead[k - 1][y] + t[y][z] + z * gains[k] + behind[k][z] - total)
        for k, found in enumerate(page):
            slope = labels[k] - math.exp(ahead[k][1] + behind[k][1] - total)
            if abs(slope) > 1e-4:
                for f in found:
                    self.weights[f] += step(f, slope)
        for y in (0, 1):
            for z in (0, 1):
                t[y][z] += step((y, z), slopes[y][z])


def own_labels(blocks: list[Block]) -> list[int] | None:
    """What a page says of its blocks by its tags; None if it marks no main text."""
    labels = [int(bool(b.names & {"article", "main"}) and not b.names & ASIDE) for b in blocks]
    return labels if any(labels) else None


def train(pages: list[str]) -> ChainModel:
    """Train on those pages that label themselves. Without any, the model keeps its first weights."""
    model, squares, dice = ChainModel(), defaultdict(float), random.Random(1)
    known = [(blocks, labels) for blocks in map(leaf_blocks, pages) if (labels := own_labels(blocks))]
    for _ in range(ROUNDS):
        dice.shuffle(known)
        for blocks, labels in known:
            hide, move = dice.random() < 0.3, dice.random() < 0.3
            seen = []
            for block, label in zip(blocks, labels):
                names = block.names - MAIN if hide else block.names | {"article", "p"} if move and not label else block.names
                seen.append(features(block._replace(names=names)))
            model.learn(seen, labels, squares)
    return model


def main_text(html: str, model: ChainModel) -> str:
    """The blocks that the model takes as main text, joined by spaces."""
    blocks = leaf_blocks(html)
    return " ".join(b.text for b, label in zip(blocks, model.decode([features(b) for b in blocks])) if label)


def training_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> list[str]:
    """A sample of at most TRAINING_PAGES pages, the same at every run."""
    usable = pages.where(F.length(html_col).between(1, TRAINING_LENGTH))
    chosen = sample_rows(usable, id_col, TRAINING_PAGES).orderBy(id_col, html_col).limit(TRAINING_PAGES)
    return [r[0] for r in chosen.select(html_col).collect()]


def extract_text(pages: DataFrame, model: ChainModel, html_col: str = "html") -> DataFrame:
    """``pages`` without the column ``html_col`` and with ``text`` and ``n_chars`` (replaced if there).

    Null and empty pages, and pages without main text, have the empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    weights, moves = dict(model.weights), model.moves

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = ChainModel()
        chain.weights, chain.moves = weights, moves
        for batch in batches:
            texts = [main_text(html or "", chain) for html in batch.column("__html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*kept, "text", "n_chars"])

    source = pages.select(*kept, F.col(html_col).alias("__html"))
    return source.mapInArrow(extract, source.drop("__html").schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, root, "pages")
    return extract_text(pages.select("page_id", "url", "html"), train(training_pages(pages)))
