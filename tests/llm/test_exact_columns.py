"""Columns with exact rules, over a table of odd rows, against plain Python.

The texts, credentials and notices are random and made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from dockpulse.llm import queries

RANDOM = random.Random(11)
SECRET_PARTS = ["password", "Api_Key", "APIKEY", "token", "secret", "passwd", "'", '"', " ", "  ", ":", "=", "AKIA", "AKIAABCDEFGH", "JKLMNO1234", "0123456789abcdef",
                "deadbeef", "zz+/_.=-", "abcdefghijklmnop", "é", "😀", "\n", "ſ", "K"]
NOTICE_PARTS = ["under the", "MIT license", "mit", "license", "Apache License, Version", "2", "2.0", "cc-by-nc", "CC BY", "nc", "the", "ñ", ";", "\n", "_"]
LINE_PARTS = ["one two three", "one two three four five six seven eight", "### |", "\n", "\n", " ", "\t", " ", "é <b>", "word"]


def joined(parts: list[str], count: int, by: str = "") -> str:
    return by.join(RANDOM.choices(parts, k=count))


TEXTS = [
    None, "", " ", "\n\n", *(joined(SECRET_PARTS, RANDOM.randint(1, 40)) for _ in range(150)), *(joined(NOTICE_PARTS, RANDOM.randint(1, 30), " ") for _ in range(80)),
    *(joined(LINE_PARTS, RANDOM.randint(1, 60), " ") for _ in range(60)), *(joined(LINE_PARTS, RANDOM.randint(1, 60)) for _ in range(40)), joined(SECRET_PARTS, 20_000),
]
# Some rows occur twice.
ROWS = [(number, text) for number, text in enumerate(TEXTS)] + [(number, TEXTS[number]) for number in (0, 1, 20, 200)]


@pytest.fixture(scope="module")
def tables(spark, scratch) -> str:
    """A folder with the odd rows, whose other columns are named like those that the queries return."""
    rows = [(number, text, "en" if number % 3 else None, f"s{number % 2}", None, "7", True) for number, text in ROWS]
    folder = f"{scratch}/exact-columns"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans double, n_words string, kept boolean").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    return folder


def compare(frame, names: list[str], expected) -> None:
    assert Counter(tuple(row) for row in frame.select("doc_id", *names).collect()) == Counter((number, *expected(text or "")) for number, text in ROWS)


def test_secrets(spark, tables):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)

    def expected(text: str) -> tuple:
        found = [
            [m.span() for m in assign.finditer(text) if len(m[2]) >= 12],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
        ]
        spans = sorted((start, kind, end) for kind, places in enumerate(found) for start, end in places)
        digest = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        return *map(len, found), hashlib.sha256(digest.encode()).hexdigest()

    compare(queries.secrets(spark, tables), ["n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_licence_places(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

    def expected(text: str) -> tuple:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    compare(queries.licences(spark, tables), ["n_words", "n_base", "first_word", "last_word", "base_labels"], expected)


def test_quality_counts(spark, tables):
    def expected(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(8)})
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), repeated,
                len(words) < 20 or 100 * repeated > 30 * len(words))

    compare(queries.quality_rules(spark, tables), ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)


def test_rows_kept_from_learning(spark, tables):
    for query, divisor, left_out in ((queries.language, 4, 2), (queries.likelihood, 10, 0)):
        found = Counter((row.doc_id, row.held_out) for row in query(spark, tables).collect())
        assert found == Counter((number, crc32(str(number).encode()) % divisor == left_out) for number, _ in ROWS)
