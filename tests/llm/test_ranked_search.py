"""Ranked search against scores computed one by one.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dockpulse.llm import queries, ranked_search

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(1, 4))) for _ in range(300)]


def skewed(count: int) -> str:
    return RANDOM.choice([" ", "_", "-\n"]).join(WORDS[min(int(RANDOM.paretovariate(0.6)) - 1, 299)] for _ in range(count))


def ranked(documents: list[tuple], items: list[tuple], top: int = 10) -> set[tuple]:
    """The definition, document by document."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    counted = [(key, Counter(split(text))) for key, text in documents]
    held = Counter(term for _, terms in counted for term in terms)
    documents_held, total = sum(1 for _, terms in counted if terms), sum(terms.total() for _, terms in counted)
    found = set()
    for item, text in items:
        scores = []
        for key, terms in counted:
            if terms:
                m = 100 - 90 + 90 * terms.total() * documents_held // total
                weight = lambda term: math.floor(1000 * math.log((2 * documents_held + 2) / (2 * held[term] + 1)))
                score = sum(weight(term) * (1_000_000_000 * terms[term] // (1000 * terms[term] + 8 * m)) for term in set(split(text)) if term in terms)
                scores.append((-score, key is not None, key))
        found |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1) if score < 0}
    return found


@pytest.mark.parametrize(("summed", "window", "group"), [(2048, 4096, 200_000), (40, 16, 200_000), (0, 7, 30), (10**9, 64, 100)])
def test_scores_equal_the_definition(spark, monkeypatch, summed, window, group):
    monkeypatch.setattr(ranked_search, "SUMMED_POSTINGS", summed)
    monkeypatch.setattr(ranked_search, "WINDOW", window)
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", group)
    texts = [None, "", "...", "ONE Two", "É é", *(skewed(RANDOM.randint(1, 80)) for _ in range(250))]
    documents = [(number * 7 % 1000, text) for number, text in enumerate(texts + texts[5:40] + [texts[9]] * 50)] + [(None, texts[9])]
    items = [(number, skewed(RANDOM.randint(1, 12))) for number in range(12)] + [(50, None), (51, "none of these"), (52, texts[9])]
    rows = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, score string, rank long").repartition(4)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = ranked_search.rank_documents(rows, asked).collect()
    assert {tuple(row) for row in found} == ranked(documents, items)
    assert len(found) == len(set(found))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    something = spark.createDataFrame([(1, 1, "word")], "doc_id long, item_id long, text string")
    assert ranked_search.rank_documents(nothing, something).count() == 0
    assert ranked_search.rank_documents(something, nothing).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_benchmark_items(spark, tables_root, table_set):
    tables = [spark.read.parquet(f"{tables_root}/{table_set}/{name}.parquet") for name in ("documents", "benchmark")]
    documents, items = [tuple(row) for row in tables[0].select("doc_id", "text").collect()], [tuple(row) for row in tables[1].select("item_id", "text").collect()]
    assert {tuple(row) for row in queries.best_documents(spark, f"{tables_root}/{table_set}").collect()} == ranked(documents, items)
