"""Words of raw UTF-8 text as arrays of 64-bit hashes, for use inside tasks.

A word is a run of bytes other than ASCII white space, with A-Z lowered.
``bytes.split`` and ``bytes.lower`` do exactly that, whatever the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 150_000


class WordHashes(dict):
    """Maps a word to its 64-bit hash, computing each one once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_bytes(text: str | Column) -> Column:
    """The text as UTF-8 bytes; a missing text counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_LETTERS = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))
# Words of more bytes are rare and hashed one by one.
LONG_WORD = 64


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text, repeated ones too, and where each word starts."""
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    longer = np.flatnonzero(lengths <= LONG_WORD)
    for offset in range(LONG_WORD):
        longer = longer[lengths[longer] > offset]
        if not len(longer):
            break
        hashes[longer] += _LETTERS[letters[starts[longer] + offset]] * np.uint64(pow(0x9E3779B97F4A7C15, offset, 1 << 64))
    hashes = mix(hashes)
    for number in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[number] = xxhash.xxh3_64_intdigest(text[starts[number]:ends[number]].lower())
    return hashes, starts


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset:offset + count]
    return mix(total)


# Bytes that end a word, mapped to spaces; A-Z lowered; everything else stands for itself.
_FOLD = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256)
)


def fold_words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


def document_counts(documents: DataFrame, words: set[bytes], text_column: str = "text") -> dict[bytes, int]:
    """In how many documents each of the given words occurs, over all documents; b"" counts the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(fold_words(text.as_py())))
                found[b""] += 1
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())},
                                         pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    counted = documents.select(text_bytes(text_column).alias("text")).mapInArrow(count, "word binary, n long")
    return {bytes(row.word): row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
