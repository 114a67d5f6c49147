"""Stages of the corpus pipeline on rows whose ids are missing or repeated.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"
SECRET = "password: hunter2hunter2"
PROSE = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))


def staged(spark, stage, rows, folder="") -> Counter:
    docs = spark.createDataFrame([(*row, None, "web") for row in rows], SCHEMA)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return Counter((row.doc_id, row.text) for row in out.collect())


def test_secrets_are_masked_whatever_the_ids(spark):
    rows = [(None, f"first {SECRET}"), (7, f"{SECRET} second"), (7, f"the third text {SECRET}"), (7, PROSE), (None, None)]
    assert staged(spark, corpus_pipeline.mask_secrets, rows) == Counter(
        [(None, "first [SECRET]"), (7, "[SECRET] second"), (7, "the third text [SECRET]"), (7, PROSE), (None, None)])


def test_one_of_each_stays_whatever_the_ids(spark):
    rows = [(8, PROSE), (8, PROSE), (None, PROSE), (9, PROSE), (8, OTHER), (None, OTHER), (3, ""), (3, "")]
    assert staged(spark, corpus_pipeline.keep_one_of_each, rows) == Counter([(8, PROSE), (8, OTHER), (3, ""), (3, "")])


def test_rejected_texts_go_whatever_the_ids(spark):
    rows = [(None, "too short"), (5, "short as well"), (5, PROSE), (None, OTHER)]
    assert staged(spark, corpus_pipeline.keep_good, rows) == Counter([(5, PROSE), (None, OTHER)])
