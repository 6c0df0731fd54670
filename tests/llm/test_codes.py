"""Vector codes against a plain search and plain Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from seasoncast.llm import codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error int"


def brute_force(rows: list[tuple], entries: int, rounds: int) -> dict:
    kept = sorted((i, [math.floor(1024 * x) for x in v], lab) for i, v, lab, *_ in rows if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v))
    books = [[v[2 * p : 2 * p + 2] for _, v, _ in kept[:entries]] for p in range(4)]

    def assign(v: list[int], p: int) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v[2 * p : 2 * p + 2], e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(4):
            own: dict[int, list] = {}
            for _, v, _ in kept:
                own.setdefault(assign(v, p)[1], []).append(v[2 * p : 2 * p + 2])
            books[p] = [[sum(c) // len(own[k]) for c in zip(*own[k])] if k in own else e for k, e in enumerate(books[p])]
    result, labels = {}, {}
    for i, v, lab in kept:
        best = [assign(v, p) for p in range(4)]
        result[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), lab)
        labels[lab] = labels.get(lab, 0) + result[i][1]
    return {"books": books, "rows": {i: (c, e, labels[lab]) for i, (c, e, lab) in result.items()}}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented vectors with ties, repeats, nulls, non-finite components and another length."""
    dice = random.Random(3)
    vectors = [[dice.choice([-1.5, -0.25, 0.0, 0.1, 0.5]) + dice.choice([0, 0, 1e-3]) for _ in range(8)] for _ in range(300)]
    odd = [None, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [1.0] * 6, []]
    return [(1000 - i, v, i % 3 or None, "x", 1) for i, v in enumerate(vectors + odd + vectors[:20])]


@pytest.mark.parametrize("entries", [7, 40, 256])
def test_matches_plain_integers(spark, rows, entries):
    coded, books = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries)
    expected = brute_force(rows, entries, codes.ROUNDS)
    assert [b.tolist() for b in books] == expected["books"]
    found = codes.with_label_errors(coded).collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in found} == expected["rows"]
    assert len(found) == len(expected["rows"])


def test_search_finds_the_nearest_entry():
    dice = np.random.default_rng(5)
    entries, parts = dice.integers(-40, 40, (256, 3)), dice.integers(-50, 50, (4000, 3))
    apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
    best, error = codes.Codebook(entries).nearest(parts)
    assert (best == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(None, [1.0, 2.0, 3.0, 4.0], 1, "x", 1), (1, [0.0] * 4, None, "x", 1), (1, [1e300] * 4, None, "x", 1)]
    coded, books = codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert len(books[0]) == 2 and coded.count() == 3
    empty, books = codes.compress(spark.createDataFrame([], SCHEMA))
    assert codes.with_label_errors(empty).count() == 0 and books == []
