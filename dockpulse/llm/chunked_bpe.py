"""Byte-level BPE encoding and decoding of texts of any length.

A text longer than one chunk is cut into overlapping chunks, which are split
into pre-tokens in parallel.  Within an overlap both chunks see the same
characters, so from the first pre-token boundary that both report, their
splits agree: the text is cut there, and the pieces are encoded in parallel.
Pre-tokens never merge with each other, so the pieces' ids put end to end are
the ids of the whole text.  Where an overlap holds no common boundary (one
run of letters longer than the overlap, say), the text isn't cut there.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

# How the rank files of this kind expect a text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function from text to its ids, packed as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks, pattern)
        for texts in batches:
            yield pa.array([np.array(encoding.encode_ordinary(text.as_py() or ""), "<u4").tobytes() for text in texts],
                           pa.binary())

    return encode


_CHECKED = StructType().add("ids", BinaryType()).add("decoded_sha256", StringType())


def _checked(ranks: bytes, pattern: str, given: str) -> Callable[[Column], Column]:
    """A column function from ``text`` or packed ``ids`` to the ids and the SHA-256 of what they decode to.

    Encoding and decoding share one Python worker, and decoded texts don't leave it.
    """

    @F.arrow_udf(_CHECKED)
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks, pattern)
        for values in batches:
            packed, digests = [], []
            for value in values:
                ids = encoding.encode_ordinary(value.as_py()) if given == "text" else np.frombuffer(value.as_py(), "<u4").tolist()
                packed.append(np.array(ids, "<u4").tobytes())
                digests.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(digests, pa.string())], ["ids", "decoded_sha256"])

    return check


def decoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function from packed ids to the UTF-8 bytes they stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks, pattern)
        for packed in batches:
            yield pa.array([encoding.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in packed],
                           pa.binary())

    return decode


def _boundaries(pattern: str, chunk_chars: int, overlap_chars: int) -> Callable[[Column, Column], Column]:
    """Where a chunk's pre-tokens start inside its overlaps, as offsets in the whole text.

    Only starts that the missing text around the chunk cannot change: after
    the first step from a word to white space, which is a boundary in any
    context, and two characters clear of the chunk's end.  Starts after
    white space are left out, as a piece that ends in white space would
    group it differently.
    """

    @F.arrow_udf("array<long>")
    def boundaries(starts: pa.Array, chunks: pa.Array) -> pa.Array:
        # White space as Unicode defines it, whichever library reads the pattern.
        split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        rows = []
        for start, chunk in zip(starts.to_pylist(), chunks.to_pylist()):
            known, found = start == 0, []
            for match in split.finditer(chunk):
                at = match.start()
                if at == 0 or chunk[at - 1].isspace():
                    continue
                known = known or chunk[at].isspace()
                if known and (at < overlap_chars or at >= chunk_chars) and at <= len(chunk) - 2:
                    found.append(start + at)
            rows.append(found)
        return pa.array(rows, pa.list_(pa.int64()))

    return boundaries


def text_pieces(texts: DataFrame, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Cut each row (digest, text) into pieces (digest, start, piece) that can be encoded on their own."""
    chunks = (
        texts.select("digest", "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))).alias("start"))
        .select("digest", "start", F.substring("text", F.col("start") + 1, F.lit(chunk_chars + overlap_chars)).alias("chunk"))
        .repartition("digest", "start")
    )
    shared = (
        chunks.select("digest", F.explode(_boundaries(pattern, chunk_chars, overlap_chars)(F.col("start"), F.col("chunk"))).alias("cut"))
        .groupBy("digest", "cut").count().where("count = 2")
        .groupBy("digest", F.floor(F.col("cut") / chunk_chars).alias("overlap")).agg(F.min("cut").alias("cut"))
        .groupBy("digest").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    )
    cuts = F.coalesce("cuts", F.array().cast("array<long>"))
    return (
        texts.join(shared, "digest", "left")
        .select("digest", "text", F.explode(F.arrays_zip(
            F.concat(F.array(F.lit(0).cast("long")), cuts).alias("start"),
            F.concat(cuts, F.array(F.length("text").cast("long"))).alias("end"))).alias("at"))
        .select("digest", F.col("at.start").alias("start"),
                F.substring("text", (F.col("at.start") + 1).cast("int"), (F.col("at.end") - F.col("at.start")).cast("int")).alias("piece"))
    )


def encode_documents(documents: DataFrame, ranks: bytes, *, id_column: str = "doc_id", text_column: str = "text",
                     pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """The ids of every text, as rows (id column, ``ids``, ``decoded_sha256``).

    ``ids`` packs the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256`` is the digest of the bytes they decode to.  A null text
    counts as empty and gets no ids.  Every input row gives one output
    row, repeated rows included; other input columns are ignored.  Special
    tokens in a text are ordinary text.
    """
    if chunk_chars <= 2 * overlap_chars:
        raise ValueError("a chunk must be longer than two overlaps")
    encode = encoder(ranks, pattern)
    rows = documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    # Long texts are few; each distinct one is encoded once and found again by its digest.
    long_rows = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    pieces = text_pieces(long_rows.select("digest", "text").dropDuplicates(["digest"]), pattern, chunk_chars, overlap_chars)
    encoded = (
        pieces.repartition("digest", "start").select("digest", "start", encode("piece").alias("ids"))
        .groupBy("digest").agg(F.expr("listagg(ids) within group (order by start)").alias("ids"))
    )
    checked = encoded.select("digest", _checked(ranks, pattern, "ids")("ids").alias("found"))
    return (
        rows.where(~is_long).select(id_column, _checked(ranks, pattern, "text")("text").alias("found"))
        .unionByName(long_rows.select(id_column, "digest").join(checked, "digest").select(id_column, "found"))
        .select(id_column, "found.*")
    )
