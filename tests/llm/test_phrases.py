"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from seasoncast.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, cell string"


def brute_force(rows: list[tuple], least: int, best: int) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = {}
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            longer = [f for p, f in count.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and f >= least]
            if len(phrase) > 1 and a >= least and not any(100 * f >= 50 * a for f in longer):
                score, _, l, r = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        total = sum(f for p, f in count.items() if len(p) == 1)
        if found:
            result[lang] = [(i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts of few words, with marks, odd spaces, nulls, repeats and one very long text."""
    dice = random.Random(4)
    words = ["New", "york", "ÉTÉ", "été", "a", "b", " x", "new", "日本", "of", "the", "rare"]
    weights = [3, 3, 1, 1, 9, 5, 1, 2, 1, 8, 8, 0.2]
    texts = ["".join(w + dice.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for w in dice.choices(words, weights, k=60)) for _ in range(60)]
    texts += [None, "", " ", "?!", "one", texts[0], texts[0], " ".join(dice.choices(words, weights, k=30_000))]
    return [(i % 50, t, ["en", None, "und", "fr"][i % 4], 1, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("sizes", [{}, {"words": 5, "phrases": 4}, {"words": 0}])
def test_matches_a_plain_count_whatever_the_tables_hold(spark, rows, sizes):
    found: dict[str, list[tuple]] = {}
    for r in phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), best=40, **sizes).orderBy("lang", "rank").collect():
        found.setdefault(r["lang"], []).append(tuple(r)[1:])
    assert found == brute_force(rows, 10, 40)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_tiles_are_counted_like_thin_ones(monkeypatch):
    dice = np.random.default_rng(1)
    left, right = dice.zipf(1.3, 20_000) % 5000, dice.zipf(1.3, 20_000) % 5000
    plain = phrases.count_cells(left, right)
    monkeypatch.setattr(phrases, "DENSE", 100)
    tiled = phrases.count_cells(left, right)
    order = np.argsort(tiled[0])
    assert (tiled[0][order] == plain[0]).all() and (tiled[1][order] == plain[1]).all()
