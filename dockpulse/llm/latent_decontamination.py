"""Benchmark items found in documents by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's words, with each word's
rarity counted over all documents.  A randomised singular value decomposition
of the benchmark's and all documents' passages, computed where the passages
are, gives a small latent space.  Every passage of every document is compared
with every benchmark passage there by cosine.  Benchmark passages are no longer
than a document's, so that one can hold the other whole: of an item copied in
part, at least one passage is copied to the same part or more.  For the near
ones, the longest common subsequence of words with the whole item decides: an item is leaked if a document holds
most of its words in order, or, as a paraphrase, fewer of them but its answer, the words that it ends with.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.words import document_counts, fold_words, text_bytes

# A document's passages are two blocks of words long, and a new one starts with every block.
BLOCK_WORDS = 16
# Longer benchmark items are searched for in parts.
ITEM_WORDS = 64
LATENT_SIZE = 128
POWER_STEPS = 3
# Passages that are multiplied with the latent space at once; small matrices stay in the processor's cache.
PASSAGES_AT_ONCE = 32
# Benchmark words whose sums travel together.
SUMMED_WORDS = 256
# How much more the benchmark's passages count there than the documents', all told.
ITEM_WEIGHT = 20

# A candidate passage lies near a passage of the item, and makes up this much of its length in the latent space.
MIN_COSINE = 0.25
MIN_COVER = 0.35

MIN_SHARE = 0.8
MIN_PARAPHRASE_SHARE = 0.6
ANSWER_WORDS = 6


def common_subsequence(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine step for each word (bit-parallel)."""
    places: dict[bytes, int] = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def _parts(words: list[bytes], count: int) -> list[list[bytes]]:
    """The words in so many parts of about the same length."""
    return [words[part * len(words) // count:(part + 1) * len(words) // count] for part in range(count)]


def _blocks(words: list[bytes], numbers: dict[bytes, int], weighted: np.ndarray) -> np.ndarray:
    """Sum of the words' weighted vectors for each block of a text."""
    known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
    sums = np.zeros((max(1, -(-len(words) // BLOCK_WORDS)), weighted.shape[1]), np.float32)
    step = PASSAGES_AT_ONCE * BLOCK_WORDS
    for begin in range(0, len(known), step):
        part = known[begin:begin + step]
        at = np.flatnonzero(part >= 0)
        in_block = np.arange(-(-len(part) // BLOCK_WORDS))[:, None] == at // BLOCK_WORDS
        sums[begin // BLOCK_WORDS:][:len(in_block)] = in_block.astype(np.float32) @ weighted[part[at]]
    return sums


def _passages(texts: Iterable[list[bytes]], numbers: dict[bytes, int]) -> Iterator[np.ndarray]:
    """Numbers of the words of some passages at a time, one row each; -1 for other words and past the end."""
    rows = np.full((PASSAGES_AT_ONCE, 2 * BLOCK_WORDS), -1)
    filled = 0
    for words in texts:
        known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
        for at in range(0, len(known), rows.shape[1]):
            passage = known[at:at + rows.shape[1]]
            rows[filled, :len(passage)] = passage
            filled += 1
            if filled == len(rows):
                yield rows
                rows[:], filled = -1, 0
    yield rows


def _product(texts: Iterable[list[bytes]], numbers: dict[bytes, int], idf: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, int]:
    """The basis times the texts' TF-IDF matrix and its transpose, and the number of passages with known words."""
    total, count = np.zeros(basis.shape), 0
    for rows in _passages(texts, numbers):
        passage, place = np.nonzero(rows >= 0)
        words, column = np.unique(rows[passage, place], return_inverse=True)
        matrix = np.bincount(passage * len(words) + column, minlength=len(rows) * len(words)).reshape(len(rows), -1) * idf[words]
        lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
        matrix = (matrix / np.where(lengths > 0, lengths, 1)).astype(np.float32)
        total[words] += matrix.T @ (matrix @ basis[words])
        count += int(np.count_nonzero(lengths))
    return total, count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the tasks' results for each part of the words."""
    sums: dict[int, tuple[np.ndarray, int]] = {}
    for batch in batches:
        for part, total, count in zip(*(column.to_pylist() for column in batch.columns)):
            before, counted = sums.get(part, (0, 0))
            sums[part] = before + np.frombuffer(total, np.int64), counted + count
    for part, (total, count) in sums.items():
        yield pa.RecordBatch.from_pydict({"part": [part], "total": [total.tobytes()], "count": [count]})


def latent_basis(texts: DataFrame, items: list[list[bytes]], numbers: dict[bytes, int], idf: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix, by a randomised range finder with power steps.

    ``texts`` has a ``text`` column of bytes.  The first steps start from the
    items' passages, which weigh most.  The last one multiplies the matrix of all
    passages, the items' and every text's, with the basis found so far: in the
    tasks that read the texts, whose results, one row per benchmark word, are
    added up by parts of the words.
    """
    size = min(LATENT_SIZE, len(numbers))
    basis = np.random.default_rng(7).standard_normal((len(numbers), size)).astype(np.float32)
    # Each task gives a result as large as the basis, so their number follows the cluster and not the files.
    few = texts.select("text").coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    schema = "part long, total binary, count long"
    for _ in range(POWER_STEPS - 1):
        own, _ = _product(items, numbers, idf, basis)
        basis = np.linalg.qr(own + 1e-6 * basis)[0].astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = _product((fold_words(text.as_py()) for batch in batches for text in batch.column(0)), numbers, idf, basis)
        # Whole numbers, whose sum is the same in any order.
        whole = np.rint(total * 2.0 ** 20).astype(np.int64)
        for part, at in enumerate(range(0, len(whole) if count else 0, SUMMED_WORDS)):
            yield pa.RecordBatch.from_pydict({"part": [part], "total": [whole[at:at + SUMMED_WORDS].tobytes()], "count": [count]})

    # Each task gives a result as large as the basis, so their number follows the cluster and not the files.
    few = texts.select("text").coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    schema = "part long, total binary, count long"
    parts = few.mapInArrow(multiply, schema).repartition("part").mapInArrow(_add_up, schema).orderBy("part").collect()
    own, count = _product(items, numbers, idf, basis)
    both = ITEM_WEIGHT * own / count + 1e-6 * basis
    if parts:
        both += np.frombuffer(b"".join(row.total for row in parts), np.int64).reshape(basis.shape) / 2.0 ** 20 / parts[0]["count"]
    return np.linalg.qr(both)[0].astype(np.float32)


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold benchmark items.

    Returns one row per document row and item found: the id columns, ``cosine``
    of the nearest passages, ``share`` of the item's words found in order, and
    ``answered``, whether its last words are among them.  The benchmark's items
    are held by every task, so they must fit into its memory; the documents may
    be any number.  Null and empty texts match nothing, on either side;
    repeated items with equal ids count once.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column), text_bytes(text_column).alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    item_rows = benchmark.select(F.col(item_id_column), text_bytes(item_text_column).alias("text")).distinct()
    item_type = item_rows.schema[0].dataType.simpleString()
    items, item_ids = [], []
    for item_id, text in item_rows.collect():
        words = fold_words(bytes(text))
        for part in _parts(words, max(1, round(len(words) / ITEM_WORDS))) if words else []:
            items.append(part)
            item_ids.append(item_id)
    schema = f"`{id_column}` {id_type}, `{item_id_column}` {item_type}, cosine double, share double, answered boolean"
    if not items:
        return spark.createDataFrame([], schema)

    numbers = {word: number for number, word in enumerate(sorted({word for item in items for word in item}))}
    counts = document_counts(documents, set(numbers), text_column)
    total = counts.get(b"", 0)
    idf = np.array([math.log((total + 2) / (counts.get(word, 0) + 1)) for word in numbers], np.float32)
    weighted = latent_basis(texts, items, numbers, idf) * idf[:, None]
    item_passages = [(number, part) for number, item in enumerate(items) for part in _parts(item, -(-len(item) // (2 * BLOCK_WORDS)))]
    item_numbers = np.array([number for number, _ in item_passages])
    latent_items = np.stack([weighted[[numbers[word] for word in part]].sum(0) for _, part in item_passages])
    lengths = np.maximum(np.linalg.norm(latent_items, axis=1), 1e-9)
    directions = (latent_items / lengths[:, None]).T.copy()
    names = [id_column, item_id_column, "cosine", "share", "answered"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                words = fold_words(text.as_py())
                if not words:
                    continue
                blocks = _blocks(words, numbers, weighted)
                passages = blocks[:-1] + blocks[1:] if len(blocks) > 1 else blocks
                along = passages @ directions
                cosines = along / np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
                best: dict = {}
                near: dict[tuple[int, int], float] = {}
                for passage, part in zip(*np.nonzero((cosines >= MIN_COSINE) & (along >= MIN_COVER * lengths))):
                    pair = int(passage), int(item_numbers[part])
                    near[pair] = max(near.get(pair, 0.0), float(cosines[passage, part]))
                for (passage, number), cosine in near.items():
                    item = items[number]
                    begin = max(0, passage * BLOCK_WORDS - len(item))
                    around = words[begin:(passage + 2) * BLOCK_WORDS + len(item)]
                    # No more words can be in order than there are; counting those is much faster.
                    if sum(map(set(around).__contains__, item)) / len(item) < MIN_PARAPHRASE_SHARE:
                        continue
                    share = common_subsequence(item, around) / len(item)
                    if share < MIN_PARAPHRASE_SHARE:
                        continue
                    answer = item[-ANSWER_WORDS:]
                    answered = any(around[at:at + len(answer)] == answer for at, word in enumerate(around) if word == answer[0])
                    if share >= MIN_SHARE or answered:
                        match = (share, cosine, answered)
                        best[item_ids[number]] = max(best.get(item_ids[number], match), match)
                rows.extend([row] * len(best))
                found.extend((item_id, cosine, share, answered) for item_id, (share, cosine, answered) in best.items())
            if rows:
                columns = [pa.array(values) for values in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=names)

    return texts.mapInArrow(search, schema)
