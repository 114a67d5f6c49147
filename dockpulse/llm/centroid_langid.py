"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed letter trigrams.  Each
language's training texts are clustered by cosine, so that a language with
several kinds of text (prose, upper case, lists) gets a centroid for each.  A
text takes the language of its nearest centroid; one that lies farther from
it than nearly all training texts do is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.letter_grams import BUCKETS, trigram_counts
from dockpulse.session import checkpoint_root

LETTER = regex.compile(r"\p{L}")

# The classifier is fitted on at most this many labelled texts of each language.
TRAINING_TEXTS = 500
SAMPLE_PARTS = 50
CLUSTERS = 4
ROUNDS = 8
# Share of a cluster's training texts that lie within its accepted distance.
ACCEPTED_SHARE = 0.995


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Spherical k-means from far-apart starts: centroids, each with the least cosine it accepts."""
    starts = [0]
    nearest = vectors @ vectors[0]
    while len(starts) < min(CLUSTERS, len(vectors)):
        starts.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[starts[-1]])
    centroids = vectors[starts]
    for _ in range(ROUNDS):
        member = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.stack([vectors[member == k].sum(0) if (member == k).any() else centroids[k] for k in range(len(centroids))]))
    cosines = vectors @ centroids.T
    member = cosines.argmax(1)
    return [(centroids[k], float(np.quantile(cosines[member == k, k], 1 - ACCEPTED_SHARE))) for k in range(len(centroids)) if (member == k).any()]


def _training_vectors(labelled: DataFrame, lang_column: str, text_column: str) -> DataFrame:
    """Trigram counts (lang, grams) of a bounded sample of each language's texts, picked by the texts' hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([trigram_counts(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), grams], names=["lang", "grams"])

    return (
        labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("order", F.xxhash64("text"))
        # A common language is thinned out in many parts before its sample is taken in one.
        .withColumn("part", F.pmod(F.hash("order"), F.lit(SAMPLE_PARTS)))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy("order")))
        .where(F.col("place") <= 2 * TRAINING_TEXTS // SAMPLE_PARTS)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
        .where(F.col("place") <= TRAINING_TEXTS).select("lang", "text")
        .mapInArrow(count, "lang string, grams binary")
    )


def fit_centroids(labelled: DataFrame, *, lang_column: str = "lang", text_column: str = "text") -> dict[str, np.ndarray]:
    """Learn from labelled texts: ``idf``, and for each centroid its ``lang``, ``vector`` and ``accepted`` cosine.

    The model has a few vectors per language, however many texts there are.
    Rows without a language, or whose text is null or holds no letter, are
    ignored; without any other row, the model has no centroid.
    """
    checkpoint_root(labelled.sparkSession)
    vectors = _training_vectors(labelled, lang_column, text_column).checkpoint()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(BUCKETS), 0
        for batch in batches:
            for grams in batch.column("grams"):
                held += np.frombuffer(grams.as_py(), np.float32) > 0
                texts += 1
        yield pa.RecordBatch.from_pydict({"held": [held.tobytes()], "texts": [texts]})

    parts = vectors.mapInArrow(spread, "held binary, texts long").collect()
    held = np.sum([np.frombuffer(row.held) for row in parts], axis=0) if parts else np.zeros(BUCKETS)
    idf = np.log((1 + sum(row.texts for row in parts)) / (1 + held)).astype(np.float32) + np.float32(1)

    def cluster(group: pa.Table) -> pa.Table:
        counts = np.stack([np.frombuffer(grams.as_py(), np.float32) for grams in group["grams"]])
        found = _cluster(_unit(np.log1p(counts) * idf))
        return pa.table({"lang": [group["lang"][0].as_py()] * len(found), "vector": [vector.astype(np.float32).tobytes() for vector, _ in found],
                         "accepted": [accepted for _, accepted in found]})

    rows = sorted(vectors.groupBy("lang").applyInArrow(cluster, "lang string, vector binary, accepted double").collect())
    return {
        "idf": idf,
        "lang": np.array([row.lang for row in rows], object),
        "vector": np.stack([np.frombuffer(row.vector, np.float32) for row in rows]) if rows else np.zeros((0, BUCKETS), np.float32),
        "accepted": np.array([row.accepted for row in rows]),
    }


def identify_language(model: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A column function from text to (lang, score, accepted).

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  ``accepted``
    is false where the text lies farther from it than the training texts do.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py()
            if not text or not len(model["lang"]) or not LETTER.search(text):
                rows.append({"lang": "und", "score": 0.0, "accepted": False})
                continue
            cosines = model["vector"] @ _unit(np.log1p(trigram_counts(text)) * model["idf"])
            best = int(cosines.argmax())
            score = float(min(1.0, max(0.0, cosines[best])))
            rows.append({"lang": model["lang"][best], "score": score, "accepted": score >= model["accepted"][best]})
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))

    return identify
