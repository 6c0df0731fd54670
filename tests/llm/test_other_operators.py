"""Pages, vectors and conversations: operators on rows that the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasoncast.llm import chat, neighbours, pages


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Name</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>{body}<footer>&copy; Us</footer></body></html>"


def test_main_text_of_pages(spark):
    # Invented pages.
    sentences = [f"Sentence number {i} says that some things are so, and others are not." for i in range(40)]
    known = [page(f"<div class='ad'>Buy {i}</div><article><h1>Title {i}</h1><p>{sentences[i]}<p>{sentences[-i]}</article>") for i in range(40)]
    model = pages.train(known)
    rows = [(1, known[3], "u"), (2, None, "u"), (3, "", None), (4, page("<article><p>A&nbsp;b &lt;c&gt;<br>d  <b>e</b>f, and the text goes on here.</p><aside>More</aside></article>")[:-40], "u"), (None, "<p>", "u")]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in pages.extract_text(frame, model).collect()}
    assert found == {1: f"Title 3 {sentences[3]} {sentences[-3]}", 2: "", 3: "", 4: "A b <c> d ef, and the text goes on here.", None: ""}
    assert pages.extract_text(frame.limit(0), model).count() == 0
    assert pages.training_pages(frame.where("html is null")) == [] and pages.train([]).decode([]) == []


# Invented text in the layouts of common page templates.
STORY = "<h1 class='entry-title'>A headline here</h1><p>The first sentence is long enough to read.</p><p>A second one follows, and says more than the first.</p>"
MENU = "<ul class='main-nav'><li><a href='/'>Home</a></li><li><a href='/x'>About</a></li></ul>"
LAYOUTS = {
    "names on body": f"<body class='single has-sidebar'>{MENU}<article>{STORY}</article>",
    "state of the article": f"<body>{MENU}<article class='post comments-open'>{STORY}</article>",
    "header of the article": f"<body><header><p>Name of the site.</p></header>{MENU}<article><header class='entry-header'>{STORY}</header></article>",
    "sidebar": f"<body>{MENU}<div id='content'>{STORY}</div><div class='sidebar-right'><p>Read this other thing as well.</p></div>",
    "comments": f"<body>{MENU}<div class='wrap no-sidebar'><div class='post-body'>{STORY}</div><div class='post-comments'><p>I like this text a lot, thanks.</p></div></div>",
    "no names": f"<body>{MENU}<div>{STORY}</div>",
    "form as frame": f"<body><form id='page'>{MENU}<main>{STORY}</main></form>",
    "table": f"<body><table><tr><td>{MENU}</td><td>{STORY}</td></tr></table>",
    "joined names": f"<body><div class='cookieNotice'><p>We use cookies on this site.</p></div><div class='articleText'>{STORY}</div>",
}


@pytest.fixture(scope="module")
def page_model():
    """A model that has seen a single layout only."""
    return pages.train([page(f"<div class='ad'>Buy {i}.</div><article><h1>Title {i}</h1><p>Sentence number {i} says that some things are so, and others are not.<p>Then {i} more are said.</article>") for i in range(100)])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_other_layouts(page_model, layout):
    html = f"<html><head><title>Site</title></head>{LAYOUTS[layout]}<div class='site-footer'><p>&copy; 2020 Us. All rights reserved.</p></div></body></html>"
    assert pages.main_text(html, page_model) == "A headline here The first sentence is long enough to read. A second one follows, and says more than the first."


def test_unmatched_tags_close_nothing():
    blocks = pages.leaf_blocks("<article><div>" * 20_000 + "x</span></section>" * 20_000)
    assert len(blocks) == 20_000 and all(b.names == {"article", "div"} for b in blocks)


def test_best_labels_are_found():
    model = pages.ChainModel()
    chain = [["main"], ["linked"], ["sentence"], ["aside"]]
    score = lambda labels: sum(g for g, y in zip(model.gains(chain), labels) if y) + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))
    every = [[n >> k & 1 for k in range(4)] for n in range(16)]
    assert score(model.decode(chain)) == max(map(score, every))


def test_neighbours_match_brute_force(spark):
    dice = np.random.default_rng(0)
    centres = dice.normal(size=(12, 8))
    data = [(centres[i % 12] + 0.2 * dice.normal(size=8)).tolist() for i in range(600)]
    data[10] = data[11] = data[50]
    rows = list(enumerate(data)) + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [1.0]), (604, [None] * 8), (None, data[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    matrix = np.array(data) / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        own = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in sorted(own, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]
        score = matrix @ matrix[query]
        score[query] = -2
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(600), -np.round(score, 12)))[:5].tolist()))
    assert hits >= 0.9 * 60
    first = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == 50)
    assert first[:2] == [(1, 10), (2, 11)]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_learned_partitions_reach_the_recall():
    dice = np.random.default_rng(1)
    sample = dice.normal(size=(40, 16))[dice.integers(0, 40, 2000)] + 0.3 * dice.normal(size=(2000, 16))
    weights, probes = neighbours.learn_partitions(sample, 8)
    vectors = neighbours.unit(sample)
    home = neighbours.route(vectors, weights, 1)[:, 0]
    visited = neighbours.route(vectors, weights, probes)
    true = neighbours.nearest_in_sample(vectors, 5)
    assert probes < 8 and np.mean([home[t] in visited[i] for i in range(2000) for t in true[i]]) >= 0.9


def test_every_participant_becomes_the_assistant(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, "ann", "Late"), (2, None, None, "x")]
    found = {(r["conv_id"], r["part"], r["speaker"]): r for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, 0, "ann"), (1, 0, "bob"), (2, 0, "unnamed")}
    ann = found[1, 0, "ann"]
    assert ann["text"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nLate<|im_end|>\n"
    assert [ann["text"][m["start"] : m["end"]] for m in ann["mask"]] == ["Hi < |im_end|><|im_end|>", "Late<|im_end|>"]
    assert found[1, 0, "bob"]["n_turns"] == 4


def test_parts_of_a_large_conversation_keep_its_system_message_and_participants(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, "ann" if i < 150 else "bob", f"Turn {i}.") for i in range(1, 200)] + [(None, 1, "eve", "Hi")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = chat.rotate_perspectives(messages).collect()
    assert sorted((r["conv_id"] or 0, r["part"], r["speaker"], r["n_turns"]) for r in whole) == [(0, 0, "eve", 1), (1, 0, "ann", 200), (1, 0, "bob", 200)]
    cut = chat.rotate_perspectives(messages.union(messages), 100 * chat.MESSAGE_SIZE).where("conv_id = 1").collect()
    assert sorted((r["part"], r["speaker"], r["n_turns"], len(r["mask"])) for r in cut) == [(0, "ann", 101, 100), (0, "bob", 101, 0), (1, "ann", 100, 49), (1, "bob", 100, 50)]
    assert all(r["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n") for r in cut)
