"""Near-duplicate texts: an exact Jaccard join of shingle sets by parity sketches.

A sketch flips one bit for every shingle of a text, so the bits in which two
sketches differ number at most as many as the shingles that only one text has.
Texts as similar as asked can differ in few shingles; their sketches, cut into
more bands than that, must agree in a band.  Texts that agree in a band are
therefore all candidates there are.  Bands depend on the size of the sets, so
a text is entered for its own size and for the sizes that it can still match.

Equal sets count as one text throughout.  Candidates are compared by a short
sketch first and then by their whole sets; links that pass join components.
The first comparison links each text of a bucket to one similar text only.  The
second takes up the buckets that these links have not joined: texts outside a
bucket's largest component are compared with all of its texts.  So no link is
missed, and no large group is spelled out pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.components import component_labels
from dockpulse.llm.key_filter import probably_among
from dockpulse.llm.words import WordHashes, hash_runs, mix, text_bytes
from dockpulse.session import checkpoint_root, shared_work_dir

SHINGLE_WORDS = 5
# Linked when 100 * common shingles >= 80 * all shingles; the bounds below follow from it.
MIN_PERCENT = 80

SIZE_RATIO = 1.6
SKETCH_WORDS = 16
# Band keys that a task gathers before it hands them on; bounds its memory.
GATHERED_KEYS = 500_000
# Band keys that are sorted together; the number of parts follows from the sizes of the texts.
PART_KEYS = 3_000_000
# A bucket with more texts than this is compared in tiles.
TILE = 4096

_U32 = np.uint64(32)


def shingle_set(text: bytes, words: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    hashes = words.of(text.lower().split())
    return np.unique(hash_runs(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def set_class(shingles: np.ndarray) -> int:
    """One number for all texts with the same set, as a signed 64-bit integer."""
    total = np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64)])
    return int(mix(mix(total[:1]) + total[1:]).view(np.int64)[0])


def short_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each of the sketch's bits."""
    flips = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits(flips & 1).tobytes()


def _largest(size_band: int) -> int:
    return math.floor(SIZE_RATIO ** size_band)


def _size_band(size: int) -> int:
    band = max(0, math.ceil(math.log(size) / math.log(SIZE_RATIO)) - 1)
    while _largest(band) < size:
        band += 1
    return band


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a text's sketch bands, such that linked texts have one in common.

    Two linked sets of sizes a and b differ in at most (a + b) / 9 shingles,
    and each of these spoils one band.  Bands with a single shingle are often
    shared by chance.  They are left out if the text has more other bands than
    can be spoilt: one of those then agrees with any linked text.  The same
    goes for empty bands.
    """
    size, high, scrambled, keys = len(shingles), shingles >> _U32, mix(shingles), []
    for size_band in range(_size_band(size), _size_band(size * 100 // MIN_PERCENT) + 1):
        largest = _largest(size_band)
        spoilt = min(size // 4, 2 * largest // 9)
        bands = max(32, math.ceil(0.26 * largest) + 2)
        # The hashes are sorted, so each band is a stretch of them.
        band = (high * np.uint64(bands)) >> _U32
        starts = np.concatenate([[0], np.flatnonzero(band[1:] != band[:-1]) + 1])
        parity = np.bitwise_xor.reduceat(scrambled, starts)
        held = band[starts]
        several = np.diff(starts, append=size) > 1
        if several.sum() > spoilt:
            parity, held = parity[several], held[several]
        elif len(starts) <= spoilt:
            empty = np.setdiff1d(np.arange(bands, dtype=np.uint64), held)
            parity, held = np.concatenate([parity, np.zeros(len(empty), np.uint64)]), np.concatenate([held, empty])
        keys.append(mix(parity + mix(held + np.uint64(size_band << 32))))
    return np.concatenate(keys)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        sizes, classes, sketches = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py(), words)
            sizes.append(len(shingles))
            classes.append(set_class(shingles) if len(shingles) else None)
            sketches.append(short_sketch(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(sketches, pa.binary())],
                                         names=["id", "n_shingles", "class", "sketch"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        found = [shingle_set(text.as_py(), words) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array([set_class(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                                         names=["class", "shingles"])


def _banded(parts: int):
    """Band keys of some texts at a time, as one row for each part of the key space."""

    def packed(keys: list[np.ndarray], members: list[np.ndarray]) -> pa.RecordBatch:
        key, member = np.concatenate(keys), np.concatenate(members)
        order = np.argsort(key)
        key, member = key[order], member[order]
        cuts = np.searchsorted(((key >> _U32) * np.uint64(parts)) >> _U32, np.arange(parts + 1))
        rows = [part for part in range(parts) if cuts[part] < cuts[part + 1]]
        return pa.RecordBatch.from_pydict({
            "part": pa.array(rows, pa.int32()),
            "keys": pa.array([key[cuts[p]:cuts[p + 1]].tobytes() for p in rows], pa.binary()),
            "members": pa.array([member[cuts[p]:cuts[p + 1]].tobytes() for p in rows], pa.binary())})

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, keys, members, gathered = WordHashes(), [], [], 0
        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), words)
                if len(shingles):
                    keys.append(band_keys(shingles))
                    members.append(np.full(len(keys[-1]), set_class(shingles), np.int64))
                    gathered += len(keys[-1])
                if gathered >= GATHERED_KEYS:
                    yield packed(keys, members)
                    keys, members, gathered = [], [], 0
        if gathered:
            yield packed(keys, members)

    return banded


def _buckets(part: pa.Table) -> pa.Table:
    """The distinct groups of texts that share a band key."""
    keys = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in part["keys"]])
    members = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in part["members"]])
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (members[1:] != members[:-1])])
    keys, members = keys[new], members[new]
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    groups = {members[starts[i]:starts[i + 1]].tobytes() for i in np.flatnonzero(np.diff(starts) > 1)}
    return pa.table({"members": pa.array([np.frombuffer(group, np.int64) for group in groups], pa.list_(pa.int64()))})


def _candidates(part: pa.Table) -> pa.Table:
    """Pairs of a part's buckets that sizes and short sketches allow, of texts not yet in one component.

    A row with ``asks`` is compared with all rows of its bucket.  If no row
    has it, each is compared until it is part of a pair.
    """
    # The least class goes first, so that the buckets of a large group mostly link it to the same text.
    part = part.sort_by([(name, "ascending") for name in ("bucket", "tile", "class")])
    bucket, tile, node, label, size, asks = (part[name].to_numpy() for name in ("bucket", "tile", "class", "label", "n_shingles", "asks"))
    sketch = np.frombuffer(b"".join(x.as_py() for x in part["sketch"]), np.uint64).reshape(-1, SKETCH_WORDS)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(sketch[others] ^ sketch[one]).sum(1, dtype=np.int64)
        small, large = np.minimum(size[others], size[one]), np.maximum(size[others], size[one])
        return (label[others] != label[one]) & (100 * small >= MIN_PERCENT * large) & (9 * apart <= small + large)

    starts = np.concatenate([[0], np.flatnonzero((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])) + 1, [len(bucket)]])
    pairs = set()
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        left = np.arange(start, end)
        asking = left[asks[start:end]]
        for one in asking:
            pairs.update((min(node[one], other), max(node[one], other)) for other in node[left[similar(one, left)]])
        while not len(asking) and len(left) > 1:
            one, left = left[0], left[1:]
            passed = similar(one, left)
            pairs.update((min(node[one], other), max(node[one], other)) for other in node[left[passed]])
            left = left[~passed]
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _tiles(texts: Column) -> Column:
    return F.ceil(texts / TILE).cast("int")


def _tile_of(tiles: Column) -> Column:
    return F.pmod(F.xxhash64("class"), tiles).cast("int")


def _first_comparison(members: DataFrame) -> DataFrame:
    """Every bucket in tiles; its first text is in each of them and can join them."""
    tiles = _tiles(F.col("texts"))
    every = F.when(F.col("class") == F.col("first"), F.sequence(F.lit(0), tiles - 1)).otherwise(F.array(_tile_of(tiles)))
    return members.select("*", F.explode(every).alias("tile"), F.col("class").alias("label"), F.lit(False).alias("asks"))


def _second_comparison(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Buckets of several components: their texts, and again those outside the largest component, which ask."""
    labelled = members.join(labels, "class")
    counted = labelled.groupBy("bucket", "label").count().groupBy("bucket").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"), (F.sum("count") - F.max("count")).alias("others")).where("others > 0")
    split = labelled.join(counted, "bucket")
    tiles, asking = _tiles(F.col("texts")), _tiles(F.col("others"))
    # A tile of texts meets each tile of asking ones.
    rows = split.select("*", F.explode(F.transform(F.sequence(F.lit(0), asking - 1), lambda tile: tile * tiles + _tile_of(tiles))).alias("tile"), F.lit(False).alias("asks"))
    again = split.where("label != largest").select(
        "*", F.explode(F.transform(F.sequence(F.lit(0), tiles - 1), lambda tile: _tile_of(asking) * tiles + tile)).alias("tile"), F.lit(True).alias("asks"))
    return rows.unionByName(again)


def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two whole sets are similar enough."""
    out = []
    for one, other in zip(a, b):
        one, other = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
        common = len(np.intersect1d(one, other, assume_unique=True))
        out.append(100 * common >= MIN_PERCENT * (len(one) + len(other) - common))
    return pa.array(out, pa.bool_())


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The component of near-duplicate texts that each text belongs to.

    Returns one row per input row: the id column, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  Texts that are
    null or have no word are linked with nothing and keep their own id.  Rows
    with equal texts are linked, whatever their ids.  Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    path = shared_work_dir(spark, "shingle-sets")
    rows.mapInArrow(_sets, f"id {kind}, n_shingles long, class long, sketch binary").write.parquet(path)
    sets = spark.read.parquet(path)
    classes = sets.where("class is not null").groupBy("class").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))

    # A text has about as many band keys as half its shingles.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil((sets.agg(F.sum("n_shingles")).first()[0] or 0) / 2 / PART_KEYS))

    path = shared_work_dir(spark, "shingle-buckets")
    buckets = (
        rows.select("text").mapInArrow(_banded(parts), "part int, keys binary, members binary")
        .groupBy("part").applyInArrow(_buckets, "members array<long>").distinct()
        .select(F.xxhash64("members").alias("bucket"), F.size("members").alias("texts"), F.col("members")[0].alias("first"), F.explode("members").alias("class"))
    )
    buckets.join(classes, "class").write.parquet(path)
    members = spark.read.parquet(path)

    nodes = members.select("class").distinct()
    labels, links = nodes.withColumn("label", F.col("class")), None
    for compared in (_first_comparison, lambda members: _second_comparison(members, labels)):
        pairs = (
            compared(members).select("bucket", "tile", "class", "label", "n_shingles", "sketch", "asks")
            .withColumn("part", F.pmod(F.xxhash64("bucket", "tile"), F.lit(4 * parts)))
            .groupBy("part").applyInArrow(_candidates, "a long, b long").distinct().checkpoint()
        )
        if pairs.isEmpty():
            continue
        found = _verified(rows, classes, pairs)
        links = found if links is None else links.unionByName(found)
        linked = component_labels(links)
        labels = nodes.join(linked.withColumnRenamed("node", "class"), "class", "left").select("class", F.coalesce("label", "class").alias("label"))
    labelled = classes.join(labels, "class", "left").select("class", "first_id", F.coalesce("label", "class").alias("label"))
    components = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_class = labelled.join(components, "label").select("class", "component_id")
    return sets.join(by_class, "class", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _verified(rows: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    linked = F.arrow_udf(_linked, "boolean")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class").select(F.col("first_id").alias("id"))
    among = probably_among(wanted.select(F.xxhash64("id")))
    sets = (
        rows.where(among(F.xxhash64("id"))).join(wanted, "id", "left_semi").select("text").mapInArrow(_shingles, "class long, shingles binary")
        .dropDuplicates(["class"])
    )
    path = shared_work_dir(rows.sparkSession, "shingles")
    sets.write.parquet(path)
    sets = rows.sparkSession.read.parquet(path)
    one = sets.select(F.col("class").alias("a"), F.col("shingles").alias("shingles_a"))
    other = sets.select(F.col("class").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.join(one, "a").join(other, "b").where(linked("shingles_a", "shingles_b")).select("a", "b").checkpoint()
