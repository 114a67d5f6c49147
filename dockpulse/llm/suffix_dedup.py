"""Removal of long byte strings that occur more than once, by induced suffix sorting.

Only few suffixes are sorted outright.  Of the ``GRAM`` -byte strings that
start within a window, the one with the least hash is the window's anchor;
equal texts have equal anchors, so a string of ``LENGTH`` bytes can only
recur where its anchor does.  Suffixes that start at recurring anchors are
sorted, each with the length of the prefix it shares with its neighbour.  The
order of the suffixes one byte further left follows from that order and the
byte put in front, and so do their common prefixes; this is repeated until
the next anchor is reached.  A string recurs if its suffix shares ``LENGTH``
bytes with a neighbour.

The suffixes are dealt out by anchor, so that equal ones meet in one part.
Spark sorts the tuples into parts on disk; nothing has to fit into memory but
one part.  An anchor with more suffixes than that is divided: equal surroundings
recur as a whole and are sorted once, and the places where its strings may begin
are split into stretches.  Two strings of a stretch can only be equal if they
agree in the bytes that all strings of the stretch hold, so that these bytes
serve as a finer anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.key_filter import probably_among
from dockpulse.llm.words import mix, text_bytes
from dockpulse.session import checkpoint_root, shared_work_dir

LENGTH = 400
GRAM = 200
# Every string of LENGTH bytes holds as many starts of grams as a window has.
WINDOW = LENGTH - GRAM + 1
# Bytes of a text looked at in one go.
STRETCH = 1 << 20
# Suffixes that one part sorts in memory, on average and at one anchor.
SORTED_AT_ONCE = 20_000
# Stretches into which the strings at a busy anchor are split, again and again until a stretch is one string.
STRETCHES = 6
# Suffixes handed on at a time.
_BATCH = 5_000
# Low bits of a gram's rank that hold its place, so that the first of equal grams is the least.
_PLACE = np.uint64((1 << 28) - 1)

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the bytes, and the hash base's powers and inverse powers."""
    count = STRETCH + LENGTH + 1
    powers = lambda base: np.cumprod(np.append(np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)), dtype=np.uint64)
    return mix(np.arange(1, 257, dtype=np.uint64)), powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _window_minimum(values: np.ndarray) -> np.ndarray:
    width = 1
    count = len(values) - WINDOW + 1
    while 2 * width <= WINDOW:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[WINDOW - width:WINDOW - width + count])


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, the first window start of each, and their grams' hashes."""
    byte_values, powers, inverse = _tables()
    places, firsts, hashes = [], [], []
    for begin in range(0, len(text) - LENGTH + 1, STRETCH):
        stretch = text[begin:begin + STRETCH + LENGTH - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values[stretch] * powers[:len(stretch)], dtype=np.uint64)])
        count = len(stretch) - GRAM + 1
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:count])
        least = _window_minimum((grams & ~_PLACE) | np.arange(count, dtype=np.uint64))
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        place = (least[first] & _PLACE).astype(np.int64)
        places.append(place + begin)
        firsts.append(first + begin)
        hashes.append(grams[place])
    place, first, gram = np.concatenate(places), np.concatenate(firsts), np.concatenate(hashes)
    new = np.concatenate([[True], place[1:] != place[:-1]])
    return place[new], first[new], gram[new].view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each anchor occurs in each text."""
    for batch in batches:
        grams, counts, rows = [], [], []
        for row, text in enumerate(batch.column(1)):
            gram, count = np.unique(anchors(np.frombuffer(text.as_py(), np.uint8))[2], return_counts=True)
            grams.append(gram)
            counts.append(count)
            rows.append(np.full(len(gram), row))
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(grams), pa.int64()),
                                              pa.array(np.concatenate(counts), pa.int64())], names=["key", "anchor", "n"])


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes at the wanted anchors, as far as they matter, with the bytes back to the window starts."""
    schema = pa.schema([("key", pa.binary()), ("anchor", pa.int64()), ("place", pa.int64()), ("before", pa.binary()), ("suffix", pa.binary())])
    for batch in batches:
        for key, text, wanted in zip(*batch.columns):
            text, wanted = text.as_py(), np.array(wanted.as_py(), np.int64)
            place, first, gram = anchors(np.frombuffer(text, np.uint8))
            kept = np.isin(gram, wanted)
            place, first, gram = place[kept], first[kept], gram[kept]
            for begin in range(0, len(place), _BATCH):
                some = slice(begin, begin + _BATCH)
                found = list(zip(place[some].tolist(), first[some].tolist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([key.as_py()] * len(found), pa.binary()), pa.array(gram[some]), pa.array(place[some]),
                    pa.array([text[start:at] for at, start in found], pa.binary()),
                    pa.array([text[at:at + LENGTH] for at, _ in found], pa.binary())], schema=schema)


def _least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value of each stretch from start up to, but not including, end."""
    if not len(start):
        return np.empty(0, values.dtype)
    return np.minimum.reduceat(np.append(values, 0), np.stack([start, end], 1).ravel())[::2]


def recurring_strings(before: list[bytes], suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of LENGTH bytes recur: the suffix's number, and how far before its start the string begins."""
    count = len(suffixes)
    if not count:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    after = np.frombuffer(b"".join(s.ljust(LENGTH, b"\0") for s in suffixes), np.uint8).reshape(count, LENGTH)
    lead = np.frombuffer(b"".join(b[::-1].ljust(WINDOW, b"\0") for b in before), np.uint8).reshape(count, WINDOW)
    lengths, leads = np.array([len(s) for s in suffixes]), np.array([len(b) for b in before])
    order = np.argsort(np.ascontiguousarray(after).view(f"S{LENGTH}").ravel(), kind="stable")
    # common[i]: bytes that the i-th suffix in order shares with the one ahead of it.
    differ = after[order[1:]] != after[order[:-1]]
    common = np.where(differ.any(1), differ.argmax(1), LENGTH)
    common = np.concatenate([[0], np.minimum(common, np.minimum(lengths[order[1:]], lengths[order[:-1]]))])
    number, distance = [], []
    for back in range(WINDOW + 1):
        nearest = np.maximum(common, np.append(common[1:], 0))
        recurs = nearest >= LENGTH
        number.append(order[recurs])
        distance.append(np.full(recurs.sum(), back))
        # One more byte makes a common prefix one byte longer at best; those that can't get there are left out.
        ranks = np.flatnonzero((leads[order] > back) & (nearest >= GRAM + back - 1))
        if len(ranks) < 2:
            break
        common = _least_between(common, np.concatenate([[0], ranks[:-1] + 1]), ranks + 1)
        order = order[ranks]
        ahead = lead[order, back]
        moved = np.argsort(ahead, kind="stable")
        same = np.flatnonzero(ahead[moved[1:]] == ahead[moved[:-1]])
        induced = np.zeros(len(order), common.dtype)
        induced[same + 1] = 1 + _least_between(common, moved[same] + 1, moved[same + 1] + 1)
        order, common = order[moved], induced
    return np.concatenate(number), np.concatenate(distance)


def _recurring_spans(part: pa.Table) -> pa.Table:
    number, distance = recurring_strings(part["before"].to_pylist(), part["suffix"].to_pylist())
    start = part["place"].to_numpy()[number] - distance
    order = np.lexsort((start, number))
    number, start = number[order], start[order]
    first = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1)])) if len(number) else number
    last = np.append(first[1:], len(number)) - 1 if len(number) else first
    return pa.table({"key": part["key"].take(pa.array(number[first])).combine_chunks(), "start": start[first], "end": start[last] + LENGTH})


def _sorted_spans(suffixes: DataFrame, total: int) -> DataFrame:
    """Where strings recur, by sorting about ``total`` suffixes part by part."""
    return (
        suffixes.select("key", "place", "before", "suffix", F.pmod("anchor", F.lit(1 + total // SORTED_AT_ONCE)).alias("part"))
        .groupBy("part").applyInArrow(_recurring_spans, "key binary, start long, end long")
    )


def _divided(suffixes: DataFrame, width: int) -> DataFrame:
    """The suffixes once for each stretch of ``width`` string starts, with what all strings of the stretch hold as their anchor."""
    lead = F.octet_length("before")
    at = lead - F.col("back")
    ahead = F.least(at, F.lit(width - 1))
    return (
        suffixes.withColumn("back", F.explode(F.sequence(F.lit(0), lead, F.lit(width)))).withColumn("all", F.concat("before", "suffix"))
        .select("key", F.xxhash64("anchor", "back", F.substring("all", at + 1, F.lit(LENGTH - width + 1))).alias("anchor"),
                (F.col("place") - F.col("back")).alias("place"), F.substring("all", at - ahead + 1, ahead).alias("before"),
                F.substring("all", at + 1, F.lit(LENGTH)).alias("suffix"))
        .where(F.octet_length("before") + F.octet_length("suffix") >= LENGTH)
    )


def _busy_spans(suffixes: DataFrame) -> list[DataFrame]:
    """Where strings recur at anchors that have more suffixes than one part can sort."""
    spark, spans, width = suffixes.sparkSession, [], WINDOW
    while True:
        path = shared_work_dir(spark, "busy-anchors")
        suffixes.withColumn("content", F.xxhash64("before", "suffix")).write.option("compression", "zstd").parquet(path)
        suffixes = spark.read.parquet(path)
        contents = suffixes.groupBy("anchor", "content").agg(F.count("*").alias("n"))
        spans.append(
            suffixes.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
            .select("key", (F.col("place") - F.octet_length("before")).alias("start"), (F.col("place") + F.octet_length("suffix")).alias("end")))

        # Equal ones are settled, and one of them stands for all when it comes to the others.
        path = shared_work_dir(spark, "busy-anchor-sizes")
        contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").write.parquet(path)
        sizes = spark.read.parquet(path)
        few = F.col("n") <= SORTED_AT_ONCE
        total, busy = sizes.agg(F.sum(F.when(few, F.col("n"))), F.count_if(~few)).first()
        distinct = suffixes.join(sizes, "anchor").dropDuplicates(["anchor", "content"])
        if total:
            spans.append(_sorted_spans(distinct.where(few), total))
        if not busy or width == 1:
            return spans
        width = -(-width // STRETCHES)
        suffixes = _divided(distinct.where(~few), width)


def _joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans that touch or overlap, made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        text, removed = text.as_py(), _joined(found.as_py() or [])
        edges = [0, *(edge for span in removed for edge in span), len(text)]
        rows.append({"removed": [{"start": a, "end": b} for a, b in removed], "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))


def remove_recurring(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes that a recurring string of ``LENGTH`` bytes covers.

    Returns one row per input row: the id column, ``n_bytes``, ``removed``
    (maximal runs as byte offsets, ends exclusive) and ``kept``, the other bytes
    put end to end.  A string recurs if it starts anywhere else in any text,
    the same one included, overlaps counted; all copies go.  A null text
    counts as empty; other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text")).withColumn("key", F.unhex(F.md5("text")))
    long_rows = rows.where(F.octet_length("text") >= LENGTH)

    # Whole copies recur as a whole; from here on each distinct text counts once.
    copies = long_rows.groupBy("key").agg(F.count("*").alias("n"), F.first(F.octet_length("text")).cast("long").alias("end")).where("n > 1")

    path = shared_work_dir(spark, "anchors")
    long_rows.select("key", "text").mapInArrow(_anchor_rows, "key binary, anchor long, n long").write.parquet(path)
    found = spark.read.parquet(path)
    path = shared_work_dir(spark, "recurring-anchors")
    (
        found.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("n").alias("most"), F.sum("n").alias("n"))
        .where("a != b or most > 1").select("anchor", "n").write.parquet(path)
    )
    recurring = spark.read.parquet(path)
    few = F.col("n") <= SORTED_AT_ONCE
    total, busy = recurring.agg(F.sum(F.when(few, F.col("n"))), F.count_if(~few)).first()
    wanted_path = shared_work_dir(spark, "wanted-anchors")
    (
        found.select("key", "anchor").join(recurring, "anchor").groupBy("key")
        .agg(F.collect_set(F.when(few, F.col("anchor"))).alias("few"), F.collect_set(F.when(~few, F.col("anchor"))).alias("busy")).write.parquet(wanted_path)
    )

    def suffixes(kind: str) -> DataFrame:
        wanted = spark.read.parquet(wanted_path).where(F.size(kind) > 0).select("key", kind)
        among = probably_among(wanted.select(F.xxhash64("key")))
        return (
            long_rows.select("key", "text").where(among(F.xxhash64("key"))).dropDuplicates(["key"]).join(wanted, "key")
            .select("key", "text", kind).mapInArrow(_suffix_rows, "key binary, anchor long, place long, before binary, suffix binary")
        )

    found_spans = copies.select("key", F.lit(0).cast("long").alias("start"), "end")
    for more in [_sorted_spans(suffixes("few"), total or 0), *(_busy_spans(suffixes("busy")) if busy else [])]:
        found_spans = found_spans.unionByName(more)
    path = shared_work_dir(spark, "recurring-spans")
    found_spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).write.parquet(path)
    spans = spark.read.parquet(path)

    touched = probably_among(spans.select(F.xxhash64("key")))
    marked = rows.withColumn("touched", touched(F.xxhash64("key")))
    cut = F.arrow_udf(_cut, "struct<removed:array<struct<start:bigint,end:bigint>>,kept:binary>")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return (
        marked.where("not touched").select(
            F.col("id").alias(id_column), n_bytes, F.array().cast("array<struct<start:bigint,end:bigint>>").alias("removed"), F.col("text").alias("kept"))
        .unionByName(
            marked.where("touched").join(spans, "key", "left").withColumn("cut", cut("text", "spans"))
            .select(F.col("id").alias(id_column), n_bytes, "cut.removed", "cut.kept"))
    )
