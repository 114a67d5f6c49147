"""The operators with production settings, over the ``documents`` table of a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import centroid_langid, chunked_bpe, kneser_ney, latent_decontamination, license_index, parity_join, preference_ranking, quality_outliers, ranked_search, secret_links, suffix_dedup, token_counts
from dockpulse.session import prepare_session, shared_work_dir
from dockpulse.sources.tables import scan_table


def _remainder(divisor: int) -> Column:
    """Assigns documents to folds by their ids, whatever their order and partition."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    prepare_session(spark)
    ranks = chunked_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = chunked_bpe.encode_documents(scan_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the judged documents."""
    prepare_session(spark)
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", preference_ranking.measure_text("text").alias("features"))
    labels = scan_table(spark, tables_dir, "labels").select("doc_id", "quality").where(_remainder(4) != 2)
    # Texts are measured once, and only their features are shuffled.
    path = shared_work_dir(spark, "text-features")
    documents.write.parquet(path)
    measured = spark.read.parquet(path)
    model = preference_ranking.fit_ranking(measured.join(labels, "doc_id"), features_column="features")
    return (
        measured.select("doc_id", (_remainder(4) == 2).alias("held_out"), preference_ranking.rank_features(model)("features").alias("score"))
        .withColumn("predicted", (F.col("score") >= preference_ranking.GOOD_SCORE).cast("int"))
    )


def without_recurring_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's length, what of it recurs elsewhere, and a digest of the rest."""
    cleaned = suffix_dedup.remove_recurring(scan_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return latent_decontamination.find_leaks(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the strong kinds, a digest of their spans, and all spans."""
    found = secret_links.find_secrets(scan_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == secret_links.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_links.STRONG_KINDS),
        F.sha2(secret_links.spans_text("strong"), 256).alias("base_sha256"), secret_links.spans_text("spans").alias("spans"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, and whether the quality rules keep it."""
    return quality_outliers.judge_quality(scan_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near-duplicate texts."""
    return parity_join.near_duplicates(scan_table(spark, tables_dir, "documents"))


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = centroid_langid.fit_centroids(documents.where(_remainder(4) != 2))
    return (
        documents.select("doc_id", (_remainder(4) == 2).alias("held_out"), centroid_langid.identify_language(model)("text").alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
    )


def likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, by a model of nine tenths of the documents."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = kneser_ney.fit_ngrams(documents.where(_remainder(10) != 0))
    scored = kneser_ney.score_texts(documents, model)
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), F.col("plain_score").alias("base_score"), "score", "perplexity")


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence labels, with the places where a licence is named."""
    found = license_index.scan_licences(scan_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def token_totals(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        count = token_counts.token_counter(file.read())
    counted = scan_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "benchmark"))
