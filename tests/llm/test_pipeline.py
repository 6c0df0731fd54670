"""The corpus pipeline keeps clean documents and the columns of its input, and takes odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seasoncast.llm import simhash


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, ids = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == docs.dtypes, name
        docs = kept.checkpoint()
    assert docs.columns == columns and 0.7 * ids < docs.count() < ids
    assert corpus_pipeline.token_ids(spark, docs, small).count() == docs.count()


#: Odd rows made up for the test: doc_id and text. Each comment tells what stays after the first two stages.
LONG = "a quiet river runs past the old mill and the village green " * 3000
ODD = [
    (None, "nobody gave this short note a number of its own"),  # stays
    (1, None), (2, ""), (3, " \n\t"), (4, "12345 !!!"),  # no letter: all go
    (5, "Hi"), (6, "Καλημέρα κόσμε"),  # short and in another script: both stay
    (7, LONG), (8, LONG),  # the first stays
    (9, "every row of this text comes twice under one number"), (9, "every row of this text comes twice under one number"),  # one stays
    (10, "under this number stands a text that a smaller number has"), (4, "under this number stands a text that a smaller number has"),  # that of 4 stays
    (10, "and also one that is found nowhere else in the whole table"),  # stays
]
KEPT = [(None, ODD[0][1]), (4, ODD[12][1]), (5, "Hi"), (6, ODD[6][1]), (7, LONG), (9, ODD[9][1]), (10, ODD[13][1])]


@pytest.fixture(scope="module")
def odd(spark, small):
    """The odd rows with columns named like those that the stages use themselves."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en" if k % 2 else None, None, None) for k, (i, t) in enumerate(ODD)]
    clashes = {name: F.lit("own") for name in ("fingerprint", "component_id", "row", "item_id", "spans", "ids")}
    return spark.createDataFrame(rows, schema).withColumns(clashes)


def test_odd_rows_in_every_stage(spark, small, odd):
    docs = odd
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        assert stage(spark, odd.limit(0), small).count() == 0, name
        assert stage(spark, odd, small).dtypes == odd.dtypes, name
        docs = stage(spark, docs, small).checkpoint()
        if k == 1:
            assert sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str) == sorted(KEPT, key=str)
    assert docs.count() == len(KEPT) and docs.where("row = 'own'").count() == len(KEPT)
    assert corpus_pipeline.token_ids(spark, docs, small).count() == len(KEPT)
    assert corpus_pipeline.token_ids(spark, odd, small).count() == len(ODD)
    assert corpus_pipeline.token_ids(spark, odd.limit(0), small).count() == 0


def test_copies_under_one_number(spark):
    text = " ".join(f"word{k}" for k in range(200))
    docs = spark.createDataFrame([(1, text), (1, text + " more"), (None, text)], "doc_id long, text string")
    assert simhash.keep_one_of_each(docs).count() == 1
