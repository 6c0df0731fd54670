"""Similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from seasoncast.llm import jaccard

SCHEMA = "doc_id long, text string, n long, node string, name int"


def word_sets(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(rows: list[tuple]) -> dict:
    sets = {i: word_sets(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies of one text and of near copies, shared passages, odd and long ones."""
    dice = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: dice.choices(vocabulary, k=n)
    first, passage = prose(110), prose(60)

    def edited(words: list[str], edits: int) -> list[str]:
        return [f"x{dice.random()}" if i in at else w for at in [dice.sample(range(len(words)), edits)] for i, w in enumerate(words)]

    texts = [edited(first, dice.randint(0, 3)) for _ in range(40)]
    texts += [edited(texts[3], 1) for _ in range(10)] + [passage + prose(k) for k in range(0, 30, 2)] + [prose(80) for _ in range(20)]
    chain = prose(200)
    for _ in range(8):
        chain = edited(chain, 2)
        texts.append(chain)
    texts += [first, first[:3], first[:3], first[:4], ["a"], ["A"], [], prose(20_000)]
    joined = [" ".join(t) for t in texts] + [None, " \n", "W1\x0bw2  w3 w4 w5", "w1 w2 w3 w4 w5", "a\xa0b"]
    dice.shuffle(joined)
    return [(i + 5, t, 1, "x", 2) for i, t in enumerate(joined)]


def test_matches_all_pairs(spark, rows):
    found = jaccard.similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = brute_force(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected and len(found) == len(rows)
    assert 20 < len({g for _, g in expected.values()}) < len(rows) - 50


def test_missing_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e", 1, "x", 1), (4, "a b c d e", 1, "x", 1), (4, "a b c d e", 1, "x", 1), (4, "other words", 1, "x", 1), (None, None, 1, "x", 1), (None, "alone", 1, "x", 1)]
    found = sorted(map(tuple, jaccard.similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (4, 1, 4), (None, 0, None), (None, 1, None)], key=str)
    assert jaccard.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
