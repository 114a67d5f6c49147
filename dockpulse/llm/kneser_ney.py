"""Word n-gram model with interpolated modified Kneser-Ney smoothing.

Words are counted first and numbered, frequent ones low.  N-grams are then
counted where the texts are and sent on as compressed word numbers, summed up
by parts of the hash space, and stored as sorted arrays of hashes with their
counts.  Scoring tasks map these files into memory, so a task holds only the
pages it looks up.

The chance of a word w after the words u is

    (c(u w) - D(c(u w))) / c(u)  +  spare(u) * P(w | u without its first word)

where D is a discount for n-grams seen once, twice or more often, and spare(u)
is what the discounts of u's successors leave over.  The longest n-grams count
as often as they occur, shorter ones by how many different words they follow.
What the single words leave over is spread evenly over all words and one
unknown word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.hash_tables import HashTables
from dockpulse.llm.shared_arrays import SharedArrays
from dockpulse.llm.words import hash_words, mix, text_bytes
from dockpulse.session import checkpoint_root, shared_work_dir

# Words in the longest n-grams.
ORDER = 3
# The mark after the last word of a text; words are never empty or hold spaces.
END = b" end"
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(END))
# Numbers of words never seen in training, and of the mark before the first word; others follow.
UNKNOWN, START, FIRST_WORD = 0, 1, 2
# Bytes of text whose words are looked up at a time; bounds a task's memory.
BYTES_AT_ONCE = 4 << 20
# Bytes of text whose n-grams one part holds; parts follow the data, so that each fits into a task's memory.
PART_BYTES = 8 << 20
# N-grams that are stored are shuffled in so many turns, so that few of them are on disk twice.
TURNS = 4
# Added to every count in the plain estimate.
PLAIN_EXTRA = 0.1
# Counts of an n-gram: its own, then those of its successors: their total, and how many were seen once, twice and more often.
_COUNTS = 5


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of some texts' tokens, and how many each text has."""
    hashes, starts = hash_words(b"\n".join(texts))
    words = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return np.insert(hashes, words, _END_HASH), np.diff(words, prepend=0) + 1


def _token_runs(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of about ``BYTES_AT_ONCE`` of the texts at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size >= BYTES_AT_ONCE:
            yield _tokens(held)
            held, size = [], 0
    if held:
        yield _tokens(held)


def _grams(words: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """One column for each token's number, with those of the tokens before it in the same text above it."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([np.where(place >= back, np.roll(words, back), START) for back in range(order - 1, -1, -1)])


def _gram_keys(grams: np.ndarray) -> np.ndarray:
    """One hash for each column of words."""
    keys = np.zeros(grams.shape[1], np.uint64)
    for words in grams:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint64) + np.uint64(1))
    return keys


def _summed(keys: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, and the sums of their columns."""
    if not len(keys):
        return keys, np.empty(0, np.int64), columns
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return keys[starts], order[starts], np.stack([np.add.reduceat(column[order], starts) for column in columns])


_ROWS = "size int, part int, width int, length int, items binary, numbers binary"
_SCHEMA = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("width", pa.int32()), ("length", pa.int32()), ("items", pa.binary()), ("numbers", pa.binary())])
_CODEC = "zstd"


def _packed(size: int, part: int, table: np.ndarray) -> dict:
    """Some columns of numbers as a row: sorted by word, the first number as its difference, and like bytes together, as these compress well."""
    if size:
        table = table[:, np.argsort((table[0] << 32) + table[1])]
    table = np.concatenate([np.diff(table[:1], prepend=0), table[1:]])
    # Each column takes as few bytes as its numbers need; most counts need one.
    items = [next(item for item in (1, 2, 4, 8) if max(column.max(), -1 - column.min()) < 1 << 8 * item - 1) for column in table]
    planes = b"".join(column.astype(f"<i{item}").view(np.uint8).reshape(-1, item).T.tobytes() for column, item in zip(table, items))
    return {"size": size, "part": part, "width": table.shape[0], "length": table.shape[1], "items": bytes(items), "numbers": pa.compress(planes, _CODEC, asbytes=True)}


def _unpacked(group: pa.Table) -> np.ndarray:
    tables = []
    for width, length, items, numbers in zip(*(group[name].to_pylist() for name in ("width", "length", "items", "numbers"))):
        planes = np.frombuffer(pa.decompress(numbers, sum(items) * length, _CODEC), np.uint8)
        table, at = np.empty((width, length), np.int64), 0
        for column, item in zip(table, items):
            column[:] = np.ascontiguousarray(planes[at:at + item * length].reshape(item, length).T).view(f"<i{item}").ravel()
            at += item * length
        np.cumsum(table[0], out=table[0])
        tables.append(table)
    return np.concatenate(tables, axis=1)


def _dealt(tables: HashTables, size: int, keys: np.ndarray, table: np.ndarray) -> list[dict]:
    """Rows for each part of the hash space, from columns in the order of their keys."""
    cuts = tables.cuts(keys).tolist()
    return [_packed(size, part, table[:, a:b]) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]


def _counted(tables: HashTables, order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count n-grams of ``order`` words in batches of texts; words by their hashes if it is 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, sizes in _token_runs((text.as_py() for text in batch.column(0))):
                grams = _grams(tables.find("words", tokens, 2)[1], sizes, order) if order else tokens.view(np.int64)[None, :]
                keys, places, counts = _summed(_gram_keys(grams) if order else tokens, np.ones((1, len(tokens)), np.int64))
                yield pa.RecordBatch.from_pylist(_dealt(tables, order, keys, np.concatenate([grams[:, places], counts])), _SCHEMA)

    return count


def _totals_row(part: int, totals: list[int]) -> dict:
    return {"size": -1, "part": part, "width": 0, "length": 0, "items": b"", "numbers": np.array(totals, np.int64).tobytes()}


def _number_words(tables: HashTables) -> Callable[[pa.Table], pa.Table]:
    """Sum up one part of the words and store their counts and numbers."""

    def store(group: pa.Table) -> pa.Table:
        part, (words, counts) = group["part"][0].as_py(), _unpacked(group)
        keys, _, counts = _summed(words.view(np.uint64), counts[None, :])
        ranks = np.empty(len(keys), np.int64)
        ranks[np.argsort(-counts[0], kind="stable")] = np.arange(len(keys))
        tables.save("words", part, keys, np.stack([counts[0], FIRST_WORD + (ranks << tables.bits) + part]))
        return pa.Table.from_pylist([_totals_row(part, [counts.sum(), len(keys)])], _SCHEMA)

    return store


def _store_grams(tables: HashTables) -> Callable[[pa.Table], pa.Table]:
    """Sum up one part of the n-grams, store it, and pass on what it says of those one word shorter."""

    def store(group: pa.Table) -> pa.Table:
        size, part, table = group["size"][0].as_py(), group["part"][0].as_py(), _unpacked(group)
        keys, places, columns = _summed(_gram_keys(table[:size]), table[size:])
        tables.save(f"grams-{size}", part, keys, columns)
        counts = columns[0]
        rows = [_totals_row(part, [counts.sum(), *((counts == n).sum() for n in (1, 2, 3, 4)), (counts > 2).sum()])]
        if size > 1:
            # Some are only known as what others follow.
            grams, counts = table[:size, places[counts > 0]], counts[counts > 0]
            shorter = np.concatenate([grams[:-1], grams[1:]], axis=1)
            nothing = np.zeros_like(counts)
            seen = np.concatenate([np.stack([nothing, counts, counts == 1, counts == 2, counts > 2]),
                                   np.stack([nothing + 1, *[nothing] * (_COUNTS - 1)])], axis=1)
            keys, places, seen = _summed(_gram_keys(shorter), seen)
            rows += _dealt(tables, size - 1, keys, np.concatenate([shorter[:, places], seen]))
        return pa.Table.from_pylist(rows, _SCHEMA)

    return store


def _discounts(totals: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = totals[1:5].astype(float)
    share = n[0] / max(1.0, n[0] + 2 * n[1])
    found = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(value, 0.05), k - 0.05) for k, value in enumerate(found, 1))])


class NgramModel:
    """The stored tables, with the few numbers that hold for all words."""

    def __init__(self, tables: HashTables, order: int, totals: dict[int, np.ndarray]):
        self.tables, self.order = tables, order
        nothing = np.zeros(6, np.int64)
        self.train_tokens, self.vocabulary = totals.get(0, nothing)[:2].tolist()
        self.discounts = {size: _discounts(totals.get(size, nothing)) for size in range(1, order + 1)}
        single = totals.get(1, nothing)
        self.single_total = int(single[0])
        self.even_share = float(self.discounts[1][1:] @ single[[1, 2, 5]]) / self.single_total if self.single_total else 1.0

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was seen in training, and its number."""
        counts, numbers = self.tables.find("words", hashes, 2)
        return counts, numbers

    def log_chances(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 of each token's chance after those before it, in texts of the given sizes."""
        # With a mark ahead of each text, what may follow a token's forerunners was looked up one place before it.
        marks = np.cumsum(sizes) - sizes
        grams = _grams(np.insert(words, marks, START), sizes + 1, self.order)
        chance = self.even_share / (self.vocabulary + 1)
        for size in range(1, self.order + 1):
            count, *successors = self.tables.find(f"grams-{size}", _gram_keys(grams[self.order - size:]), _COUNTS if size < self.order else 1)
            off = self.discounts[size]
            taken = count - off[np.minimum(count, 3)]
            if size == 1:
                chance = chance + taken / max(1, self.single_total)
            else:
                total, once, twice, more = before
                spare = off[1] * once + off[2] * twice + off[3] * more
                chance = np.where(total > 0, (taken + spare * chance) / np.maximum(total, 1), chance)
            before = [np.roll(column, 1) for column in successors]
        return np.log10(np.delete(chance, marks + np.arange(len(marks))))


def fit_ngrams(documents: DataFrame, *, order: int = ORDER, text_column: str = "text") -> NgramModel:
    """Count all words and all n-grams of up to ``order`` words, and store the model in the shared folder.

    A null text counts as empty: its end is its only token.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(text_bytes(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    work = shared_work_dir(spark, "ngrams")
    tables = HashTables(SharedArrays(f"{work}/arrays"), (size // PART_BYTES).bit_length())
    totals: dict[int, np.ndarray] = {}

    def stored(rows: DataFrame, store: Callable[[pa.Table], pa.Table], step: int, turns: int = 1) -> DataFrame:
        for turn in range(turns):
            some = rows.where(F.col("part") % turns == turn) if turns > 1 else rows
            some.groupBy("size", "part").applyInArrow(store, _ROWS).write.mode("append").parquet(f"{work}/{step}")
        written = spark.read.parquet(f"{work}/{step}")
        found = [np.frombuffer(row.numbers, np.int64) for row in written.where("size = -1").select("numbers").collect()]
        if found:
            totals[step] = np.sum(found, axis=0)
        return written.where("size != -1")

    # Nothing shuffled is needed once a step is written.
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        stored(texts.mapInArrow(_counted(tables, 0), _ROWS), _number_words(tables), 0)
        rows = texts.mapInArrow(_counted(tables, order), _ROWS)
        for step in range(order, 0, -1):
            rows = stored(rows, _store_grams(tables), step, 1 if step == order else TURNS)
    finally:
        spark.conf.set(cleanup, before)
    return NgramModel(tables, order, totals)


def score_texts(documents: DataFrame, model: NgramModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely the model takes each text to be.

    Returns one row per input row: the id column, ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``plain_score`` (by the words'
    own counts) and ``score``, both log10 probabilities, and ``perplexity``.
    A null text counts as empty; other columns are ignored.
    """
    names = ["n_tokens", "n_known", "plain_score", "score", "perplexity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = model.train_tokens + PLAIN_EXTRA * (model.vocabulary + 1)
        for batch in batches:
            columns: list[list[np.ndarray]] = []
            for tokens, sizes in _token_runs((text.as_py() for text in batch.column(1))):
                starts = np.cumsum(sizes) - sizes
                count, words = model.words(tokens)
                scores = np.add.reduceat(model.log_chances(words, sizes), starts)
                columns.append([sizes, np.add.reduceat((count > 0).astype(np.int64), starts),
                                np.add.reduceat(np.log10((count + PLAIN_EXTRA) / scale), starts), scores, 10 ** np.minimum(-scores / sizes, 300)])
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(column)) for column in zip(*columns))],
                                                 names=[batch.schema.names[0], *names])

    rows = documents.select(F.col(id_column), text_bytes(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_column}` {kind}, n_tokens long, n_known long, plain_score double, score double, perplexity double")
