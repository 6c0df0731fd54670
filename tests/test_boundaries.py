"""Boundaries read from well-known text. All texts are made up for the test."""

from __future__ import annotations

import random

from seasoncast.sources import boundaries

TEXTS = {
    "plain": ("POLYGON ((0 0, 1 0, 1 1, 0 0))", [[[(0, 0), (1, 0), (1, 1), (0, 0)]]]),
    "hole": ("polygon((0 0,9 0,9 9,0 0),\n ( 1 1 , 2 1,2  2,1 1) )", [[[(0, 0), (9, 0), (9, 9), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 1)]]]),
    "several": ("MultiPolygon (((0 0,\n1.5e1 -.5,0 0)),\t((1 1,2 2,1 1),(3 3,4 4,3 3)))", [[[(0, 0), (15, -0.5), (0, 0)]], [[(1, 1), (2, 2), (1, 1)], [(3, 3), (4, 4), (3, 3)]]]),
    "single member": ("MULTIPOLYGON(((1 2,3 4,1 2)))", [[[(1, 2), (3, 4), (1, 2)]]]),
    "empty": (" Polygon  empty ", [[]]),
}
BROKEN = [None, "", "POLYGON", "POLYGON ((0 0, 1 1, 0 0)", "POLYGON ((0 0, 1, 0 0))", "POLYGON ((0 0 0, 1 1 1))", "POLYGON (0 0, 1 1)", "POLYGON ((0 0, 1 1,))",
          "POLYGON ((1.2.3 4, 1 1))", "POINT (1 2)", "MULTIPOLYGON ((0 0, 1 1))", "POLYGON (((0 0, 1 1)))", "POLYGON ((0 0, 1 1)) x", "POLYGON ((0 0, nan 1))", "POLYGON b"]


def read(spark, rows: list[tuple]) -> dict:
    found = boundaries.read_boundaries(spark.createDataFrame(rows, "code string, text string")).collect()
    return {(r["code"], r["part"]): r["rings"] and [[tuple(p) for p in ring] for ring in r["rings"]] for r in found}


def test_valid_texts(spark):
    expected = {(name, i): polygon for name, (_, polygons) in TEXTS.items() for i, polygon in enumerate(polygons, 1)}
    assert read(spark, [(name, text) for name, (text, _) in TEXTS.items()]) == expected


def test_broken_texts_are_set_aside(spark):
    rows = [(str(i), text) for i, text in enumerate(BROKEN)]
    assert read(spark, rows) == {(code, 0): None for code, _ in rows}
    assert boundaries.broken_boundaries(spark.createDataFrame(rows, "code string, text string")).count() == len(BROKEN)


def test_long_boundaries_come_back_bit_for_bit(spark):
    dice = random.Random(1)
    ring = [(dice.uniform(-1e9, 1e9), dice.gauss(0, 1e-7)) for _ in range(50_000)]
    text = "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + "))"
    assert read(spark, [("a", text), ("b", text[:-1])]) == {("a", 1): [ring], ("b", 0): None}
