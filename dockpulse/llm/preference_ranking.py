"""Text quality by Bradley-Terry ranking of preference pairs.

Training texts that were judged good are preferred to texts judged bad.  The
model says that a text wins against another with the logistic probability of
the difference of their scores, and a text's score is a weighted sum of
features of its whole text; fitting it is logistic regression on feature
differences.  All judged texts take part: they are dealt into groups, every
group of one kind meets one of the other, and each of its texts is compared
with each of theirs.  A text is good if its score lies above the quantile of
the training scores that leaves the judged share of bad texts below it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dockpulse.session import shared_work_dir

# About so many different texts of one kind meet as many of the other.
GROUP_TEXTS = 256
STEPS = 50
PENALTY = 1e-3
# The threshold is exact to one text in so many.
THRESHOLD_ACCURACY = 100_000
# The score at which a text counts as good.
GOOD_SCORE = 0.7

_SYMBOLS = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))
_FEATURES = 17


def quality_features(text: str | None) -> np.ndarray:
    """Shape, repetition and make-up of a whole text; a null text is an empty one."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n_words, n_bytes, n_lines = max(1, len(words)), max(1, len(raw)), max(1, len(lines))
    letters = n_bytes - len(raw.translate(None, bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))))
    upper = n_bytes - len(raw.translate(None, bytes(range(0x41, 0x5B))))
    symbols = n_bytes - len(raw.translate(None, _SYMBOLS))
    digits = n_bytes - len(raw.translate(None, b"0123456789"))
    often = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    top = often.most_common(1)[0][1] if often else 0
    shares = np.array(list(often.values()), np.float64) / n_words
    entropy = float(-(shares * np.log(shares)).sum()) if often else 0.0
    length = math.log1p(len(words))
    return np.array([
        length, length * length / 10, math.log1p(n_bytes / n_words), math.log1p(n_words / n_lines), upper / max(1, letters),
        math.sqrt(symbols / n_bytes), symbols / n_bytes, math.sqrt(digits / n_bytes), letters / n_bytes,
        len(often) / n_words, pairs / n_words, top / n_words, entropy / (1 + length), 1 - len(set(lines)) / n_lines,
        math.sqrt(sum(word[-1] == 0x21 for word in words) / n_words), sum(len(word) > 25 for word in words) / n_words,
        min(1.0, sum(line.rstrip()[-1:] in b".!?:;" for line in lines) / n_lines),
    ])


@F.arrow_udf(ArrayType(DoubleType()))
def measure_text(texts: pa.Array) -> pa.Array:
    """A column of texts as their quality features."""
    return pa.array([quality_features(text.as_py()) for text in texts], pa.list_(pa.float64()))


def _matrix(features: pa.Scalar) -> np.ndarray:
    return features.values.flatten().to_numpy(zero_copy_only=False).reshape(-1, _FEATURES)


def _contests(rows: DataFrame) -> DataFrame:
    """Groups of good texts with the groups of bad ones they meet; equal features are held once, with their number.

    The kind with fewer groups meets the other's in turn, so that every text
    of a kind has about as many opponents.
    """
    path = shared_work_dir(rows.sparkSession, "counted-features")
    rows.groupBy("good", "features").agg(F.count("*").cast("double").alias("n")).write.parquet(path)
    counted = rows.sparkSession.read.parquet(path)
    sizes = {row.good: math.ceil(row["count"] / GROUP_TEXTS) for row in counted.groupBy("good").count().collect()}
    few = min(sizes.values())

    def side(good: bool, name: str) -> DataFrame:
        texts = counted.where(F.col("good") == good).withColumn("group", F.pmod(F.xxhash64("features"), F.lit(sizes[good])))
        members = texts.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("features", "n"))).alias("texts"))
        return members.select(F.col("group").alias(f"{name}_group"), (F.col("group") % few).alias("meets"),
                              F.col("texts.features").alias(name), F.col("texts.n").alias(f"n_{name}"))

    path = shared_work_dir(rows.sparkSession, "contests")
    side(True, "good").join(side(False, "bad"), "meets").select("good", "n_good", "bad", "n_bad").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _fit_weights(contests: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Newton's method over all contests; each step adds up one row per task."""

    def slopes(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            met, loss, slope, bend = 0.0, 0.0, np.zeros(_FEATURES), np.zeros((_FEATURES, _FEATURES))
            for batch in batches:
                for good, n_good, bad, n_bad in zip(*batch.columns):
                    good, bad = (_matrix(good) - centre) / scale, (_matrix(bad) - centre) / scale
                    times = np.outer(n_good.values, n_bad.values)
                    lead = np.subtract.outer(good @ weights, bad @ weights)
                    lost = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
                    met += times.sum()
                    loss += (times * np.logaddexp(0, -lead)).sum()
                    unsure, lost = times * lost * (1 - lost), times * lost
                    slope += lost.sum(1) @ good - lost.sum(0) @ bad
                    across = good.T @ unsure @ bad
                    bend += (good.T * unsure.sum(1)) @ good + (bad.T * unsure.sum(0)) @ bad - across - across.T
            yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([[met, loss], slope, bend.ravel()])]})

        sums = np.sum([row.sums for row in contests.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
        sums = sums / sums[0]
        slope, bend = sums[2:2 + _FEATURES], sums[2 + _FEATURES:].reshape(_FEATURES, _FEATURES)
        return sums[1] + PENALTY / 2 * weights @ weights, slope - PENALTY * weights, bend + PENALTY * np.eye(_FEATURES)

    weights = np.zeros(_FEATURES)
    loss, slope, bend = slopes(weights)
    step = np.linalg.solve(bend, slope)
    for _ in range(STEPS):
        if np.abs(step).max() < 1e-7:
            break
        found = slopes(weights + step)
        if found[0] > loss + 1e-12:
            step = step / 2
            continue
        weights, (loss, slope, bend) = weights + step, found
        step = np.linalg.solve(bend, slope)
    return weights


def fit_ranking(judged: DataFrame, *, label_column: str = "quality", text_column: str = "text",
                features_column: str | None = None) -> dict[str, np.ndarray | float]:
    """Learn feature weights from all texts judged good (1) or bad (0).

    Rows with another label are ignored.  Without texts of both kinds no pair
    can be formed, and every text scores one half.  ``features_column`` names
    a column with the texts' features by :func:`measure_text`, if there is one;
    the texts aren't needed then.
    """
    spark = judged.sparkSession
    features = F.col(features_column) if features_column else measure_text(text_column)
    path = shared_work_dir(spark, "judged-features")
    judged.where(F.col(label_column).isin(0, 1)).select((F.col(label_column) == 1).alias("good"), features.alias("features")).write.parquet(path)
    rows = spark.read.parquet(path)
    each = [F.col("features")[at] for at in range(_FEATURES)]
    n_good, n_bad, *moments = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not n_good or not n_bad:
        return {"centre": np.zeros(_FEATURES), "scale": np.ones(_FEATURES), "weights": np.zeros(_FEATURES), "cut": 0.0, "slope": 0.0}
    centre, scale = np.array(moments[:_FEATURES]), np.array(moments[_FEATURES:]) + 1e-6
    model = {"centre": centre, "scale": scale, "weights": _fit_weights(_contests(rows), centre, scale), "cut": 0.0, "slope": 1.0}
    scores = rows.select(_margin(model)("features").alias("score"))
    # Halfway between the best of the lower scores and the next one.
    lower, = scores.agg(F.percentile_approx("score", n_bad / (n_good + n_bad), THRESHOLD_ACCURACY)).first()
    above, = scores.where(F.col("score") > lower).agg(F.min("score")).first()
    return model | {"cut": lower if above is None else (lower + above) / 2}


def _margin(model: dict[str, np.ndarray | float]) -> Callable[[Column], Column]:
    """A column function from features to the score above the threshold."""

    @F.arrow_udf("double")
    def margin(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, _FEATURES)
        return pa.array((((values - model["centre"]) / model["scale"]) * model["weights"]).sum(1) - model["cut"], pa.float64())

    return margin


def rank_features(model: dict[str, np.ndarray | float]) -> Callable[[Column], Column]:
    """A column function from a text's features to its quality from 0 to 1, ``GOOD_SCORE`` or more for good texts.

    The score is the chance of winning against a text at the threshold,
    shifted so that the threshold itself lies at ``GOOD_SCORE``.
    """
    shift = math.log(GOOD_SCORE / (1 - GOOD_SCORE)) if model["slope"] else 0.0
    limited = lambda margin: F.greatest(F.least(model["slope"] * margin + shift, F.lit(30.0)), F.lit(-30.0))
    return lambda features: 1 / (1 + F.exp(-limited(_margin(model)(features))))


def rank_quality(model: dict[str, np.ndarray | float]) -> Callable[[Column], Column]:
    """A column function from text to its quality, as :func:`rank_features` gives it."""
    return lambda text: rank_features(model)(measure_text(text))
