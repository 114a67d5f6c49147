"""Token counts against the tokenizer library.  All texts here are made up for the tests."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from dockpulse.llm import queries, token_counts

RANDOM = random.Random(3)
PARTS = [
    "word", "Word", "naïve", "über", "слово", "漢字", "ไทย", "العربية", "é", "😀", "👩\u200d👩\u200d👧", "don't", "'s", "'", "12", "3.5", "½", "²", "_", "!?", "...", "\x00", "\x1c",
    " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x85", "\xa0", "\u1680", "\u180e", "\u2003", "\u200b", "\u2028", "\u202f", "\u3000", "\ufeff",
    "<|endoftext|>", "<|endoftext|", "endoftext|>", "aaaaaaaaaaaaaaaa", "𝒳", "ǅ", "́",
]
TEXTS = [None, "", " ", "\n\n", "<|endoftext|>", " <|endoftext|> ", "x" * 20_000, "word " * 30_000,
         *("".join(RANDOM.choices(PARTS, k=RANDOM.randint(1, 30))) for _ in range(4_000))]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library(spark, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = dict(rows.select("doc_id", token_counts.token_counter(tokenizer_json)("text")).collect())
    expected = {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(TEXTS)}
    assert {i: (TEXTS[i], found[i], n) for i, n in expected.items() if found[i] != n} == {}
    assert rows.limit(0).select(token_counts.token_counter(tokenizer_json)("text")).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_totals_of_documents(spark, tables_root, tokenizer_json, table_set):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    documents = spark.read.parquet(f"{tables_root}/{table_set}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for row in documents:
        tokens = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), tokens, tokens > 512))
    found = [tuple(row) for row in queries.token_totals(spark, f"{tables_root}/{table_set}").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_other_tokenizers_are_refused(tokenizer_json):
    settings = json.loads(tokenizer_json)
    settings["normalizer"] = {"type": "Lowercase"}
    with pytest.raises(ValueError):
        token_counts.token_counter(json.dumps(settings))


def test_few_words_are_whole_tokens_by_chance(tokenizer_json):
    whole = token_counts.whole_tokens(tokenizer_json)
    assert {" the", "the", "\n", " ", "<|endoftext|>"} <= whole
    assert len(whole) > 40_000
