"""Preparation of the ``documents`` table for training, stage by stage.

Each stage takes what its predecessor kept and returns the same columns; the
last one returns the encoded texts.  Between stages the documents are a
written table in the shared folder, so that a lost executor repeats one stage
at most.  Ids may be missing or repeated: decisions belong to a row's id and
content together, so that none reaches another text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import chunked_bpe, latent_decontamination, parity_join, quality_outliers, secret_links
from dockpulse.llm.words import text_bytes
from dockpulse.session import prepare_session, shared_work_dir
from dockpulse.sources.tables import scan_table

# Up to so many rows a stage's decisions are sent to every executor; more are joined by a shuffle.
SENT_ROWS = 200_000


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, all that a row is judged by; keys sort by id, missing ids last, and are never null."""
    return docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "lang", "source",
                                            F.unhex(F.md5(text_bytes("text"))).alias("digest")))


def _decided(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """A stage's decisions as a written table, marked to be sent to the executors if it is small."""
    path = shared_work_dir(spark, label)
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    return F.broadcast(written) if written.count() <= SENT_ROWS else written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = _keyed(docs)
    rejected = quality_outliers.judge_quality(keyed, id_column="_key").where("not kept").select("_key")
    return keyed.join(_decided(spark, rejected, "rejected"), "_key", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates but for the one with the smallest id."""
    keyed = _keyed(docs)
    found = parity_join.near_duplicates(keyed, id_column="_key").where("n_shingles > 0")
    counted = found.groupBy("_key", "component_id").agg(F.count("*").alias("n"))
    copies = _decided(spark, counted.where("_key != component_id or n > 1").select("_key", (F.col("_key") == F.col("component_id")).alias("first")), "copies")
    # Rows that are equal in all they are judged by share the smallest key; one of them stays.
    repeated = keyed.join(copies.where("first").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(copies.select("_key"), "_key", "left_anti").unionByName(repeated).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    keyed = _keyed(docs)
    leaks = latent_decontamination.find_leaks(keyed, scan_table(spark, sf_dir, "benchmark"), id_column="_key").select("_key").distinct()
    return keyed.join(_decided(spark, leaks, "leaks"), "_key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    keyed = _keyed(docs)
    found = secret_links.find_secrets(keyed, id_column="_key").where(F.size("spans") > 0).select("_key", F.col("spans").alias("_spans"))
    marked = keyed.join(_decided(spark, found.dropDuplicates(["_key"]), "secrets"), "_key", "left")
    masked = F.when(F.col("_spans").isNotNull(), secret_links.mask_spans("text", "_spans")).otherwise(F.col("text"))
    return marked.select(*(masked.alias("text") if name == "text" else F.col(name) for name in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids, and check that they decode to the same bytes."""
    prepare_session(spark)
    ranks = chunked_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = chunked_bpe.encode_documents(docs, ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded_sha256")


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_leaks),
    ("secret_masking", mask_secrets),
    ("token_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
