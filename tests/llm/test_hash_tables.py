"""Counts by hash in many parts, looked up by one process."""

from __future__ import annotations

import os

import numpy as np

from dockpulse.llm import hash_tables, words
from dockpulse.llm.shared_arrays import SharedArrays


def test_lookups_keep_no_files_open(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_tables, "OPEN_PARTS", 100, raising=False)
    tables = hash_tables.HashTables(SharedArrays(str(tmp_path)), 8)
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 4_000, np.uint64))
    counts = np.stack([np.arange(len(keys)), np.arange(len(keys)) % 7])
    cuts = tables.cuts(keys)
    for part in range(256):
        tables.save("words", part, keys[cuts[part]:cuts[part + 1]], counts[:, cuts[part]:cuts[part + 1]])
    before = len(os.listdir("/proc/self/fd"))
    for _ in range(2):
        assert (tables.find("words", keys, 2) == counts).all()
    assert len(os.listdir("/proc/self/fd")) <= before + 1
    assert len(tables._open) <= 100


def test_words_are_hashed_alike_wherever_they_stand():
    text = "The cat\tthe CAT\r\n\v act tac \u00c9t\u00e9 \u00e9t\u00e9 \f\0 a\0 a aa \x1c ".encode() + b"Long" * 40 + b" " + b"lonG" * 40 + b"\n" + b"long" * 41
    hashes, starts = words.hash_words(text)
    expected = text.lower().split()
    assert [text[start:].lower().split()[0] for start in starts.tolist()] == expected
    assert len(set(zip(expected, hashes.tolist()))) == len(set(expected)) == len(set(hashes.tolist()))
    assert [len(part) for part in words.hash_words(b" \n")] == [len(part) for part in words.hash_words(b"")] == [0, 0]
