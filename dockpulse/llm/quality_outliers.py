"""Quality rules: fixed limits, and robust outliers per language and source.

Each text becomes a vector of transformed statistics.  For every language and
source, a minimum-covariance-determinant estimate finds centre and covariance
of the ordinary texts: starting from medians, it keeps the share of texts
nearest to the centre and estimates both anew from these, a few times over, so
that junk does not widen the estimate it is judged by.  A text is rejected
when its Mahalanobis distance from its own group's centre is too large.

Everything runs as column expressions and aggregations.  Groups of any size
are summed up before they are shuffled; only the statistics are kept between
steps, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.session import checkpoint_root, shared_work_dir

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Share of a group's texts that an estimate rests on, and how often it is renewed.
CORE_SHARE = 0.75
STEPS = 3
# Makes up for the spread that the texts beyond the core would add, were the statistics to vary normally.
CORE_SPREAD = 1.6
MAX_DISTANCE = 6.0

# The statistics, each with the least spread it is taken to have: many ordinary
# texts have no symbol and no repetition at all, and one is no reason to reject.
SPREADS = {"symbols": 0.05, "same_words": 0.12, "word_length": 0.03}
STATISTICS = list(SPREADS)
# Sampling variance of the log mean word length, times the number of words.
WORD_LENGTH_NOISE = 0.3


def text_statistics(documents: DataFrame, text_column: str, keep: list[Column]) -> DataFrame:
    """The columns ``keep``, then counts over each whole text; a null text has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split("text", SPACE), lambda word: word != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.select(*keep, text.alias("text"))
        .withColumns({"words": words, "lines": lines})
        .withColumn("n_words", F.size("words").cast("long"))
        # One hash for each window of consecutive words.
        .withColumn("windows", F.when(F.col("n_words") >= WINDOW_WORDS, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
            lambda start: F.xxhash64(F.slice("words", start, WINDOW_WORDS)))))
        # Only texts that repeat a window need its places: sorted by hash, equal windows stand side by side.
        .withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
            F.transform("windows", lambda window, place: F.struct(window.alias("window"), place.alias("place"))))))
    )
    same = lambda a, b: F.coalesce(F.get("sorted", a)["window"] == b["window"], F.lit(False))
    repeated = F.filter("sorted", lambda window, at: same(at - 1, window) | same(at + 1, window))
    starts = F.array_sort(F.transform(repeated, lambda window: window["place"]))
    # A repeated window covers its words up to the next repeated one.
    covered = F.transform("starts", lambda start, at: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", at + 1) - start, F.lit(WINDOW_WORDS))))
    return counted.withColumn("starts", starts).select(
        *documents.select(*keep).columns, "n_words",
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, more: total + more), F.lit(0)).cast("long").alias("n_repeat_words"))


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace each group's covariance by its Cholesky factors l00, l10, l11, ..., the last diagonal one squared."""
    last = len(STATISTICS) - 1
    for i, spread in enumerate(SPREADS.values()):
        for j in range(i + 1):
            left = F.col(f"c{i}{j}") + (spread ** 2 if i == j else 0.0)
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                left = F.greatest(left, F.lit(spread ** 2))
                left = left if i == last else F.sqrt(left)
            else:
                left = left / F.col(f"l{j}{j}")
            estimates = estimates.withColumn(f"l{i}{j}", left)
    return estimates.drop(*(f"c{i}{j}" for i in range(last + 1) for j in range(i + 1))).checkpoint()


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each row's squared Mahalanobis distance from its group's centre."""
    joined = rows.join(estimates, rows["lang"].eqNullSafe(estimates["of_lang"]) & rows["source"].eqNullSafe(estimates["of_source"]))
    last = len(STATISTICS) - 1
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        # The mean word length of a short text varies by itself.
        solved.append(rest / (F.sqrt(F.col(f"l{i}{i}") + WORD_LENGTH_NOISE / F.greatest("n_words", F.lit(1))) if i == last else F.col(f"l{i}{i}")))
    return joined.select(*rows.columns, sum((value * value for value in solved), F.lit(0.0)).alias("squared_distance"))


def group_estimates(rows: DataFrame) -> DataFrame:
    """Centre (m0, m1, ...) and factored covariance of each language's and source's ordinary texts."""
    keys = [F.col("lang").alias("of_lang"), F.col("source").alias("of_source")]
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    # To begin with, the medians, and no covariance but the least spreads.
    estimates = _factored(rows.groupBy(*keys).agg(
        *(F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(STATISTICS)),
        *(F.lit(0.0).alias(f"c{i}{j}") for i, j in pairs)))
    for _ in range(STEPS):
        near = _with_distance(rows, estimates)
        limits = near.groupBy(*keys).agg(F.percentile_approx("squared_distance", CORE_SHARE, 1000).alias("limit"))
        core = near.join(limits, near["lang"].eqNullSafe(limits["of_lang"]) & near["source"].eqNullSafe(limits["of_source"]))
        estimates = _factored(core.where("squared_distance <= limit").groupBy("of_lang", "of_source").agg(
            *(F.avg(name).alias(f"m{i}") for i, name in enumerate(STATISTICS)),
            *((CORE_SPREAD * F.covar_pop(STATISTICS[i], STATISTICS[j])).alias(f"c{i}{j}") for i, j in pairs)))
    return estimates


def judge_quality(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Statistics of every text and whether it is kept.

    Returns one row per input row: the id column, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few
    words, or too many of them repeated), ``distance`` from the ordinary texts
    of the same language and source, and ``kept``.  A null text has no words
    and is rejected; rows without a language or source form groups of their
    own.  A group with a single text has no outlier.  Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    work = shared_work_dir(spark, "text-statistics")
    keep = [F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source")]
    text_statistics(documents, text_column, keep).write.parquet(work)
    n_words = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = spark.read.parquet(work).withColumns({
        "base_failed": failed,
        "word_length": F.log(F.greatest(F.col("word_chars") / n_words, F.lit(1.0))),
        "symbols": F.sqrt(F.col("n_symbols") / n_words),
        "same_words": F.col("n_repeat_words") / n_words,
    })
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    passed = rows.where(~F.col("base_failed"))
    judged = _with_distance(passed, group_estimates(passed)).withColumn("distance", F.sqrt("squared_distance"))
    return (
        judged.select(F.col("id").alias(id_column), *counts, "base_failed", "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
        .unionByName(rows.where("base_failed").select(
            F.col("id").alias(id_column), *counts, "base_failed", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
    )
