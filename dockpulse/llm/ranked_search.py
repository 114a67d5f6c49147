"""Ranked lexical search: the best documents for each query of a stated set, by exact scores.

Documents are indexed in blocks, as postings of the queries' terms.  Within a
block a query's short postings lists are summed term by term into accumulators.
These then count as one more list beside the long ones, with the largest sum as
its bound, and all are read together in the order of documents.  Lists whose
bounds cannot add up to a place among the best are not read: only documents
that the others bring forward are looked up in them.

Scores are 64-bit integers.  With N documents that hold any term, L terms in
all, and n terms in a document, a term that occurs tf times adds

    weight * (1000000000 * tf div (1000 * tf + 8 * m)),  m = 10 + 90 * n * N div L

where weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and df is the number of
documents that hold the term.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from dockpulse.llm.words import fold_words, text_bytes
from dockpulse.session import shared_work_dir

# Queries are searched in groups of at most so many terms; each group reads the documents once.
GROUP_TERMS = 200_000

# A query's shortest lists are summed up to so many postings in a block.
SUMMED_POSTINGS = 2_048

# Documents scored between two looks at what the best need.
WINDOW = 4_096


def _index(documents: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Blocks of documents in the order of their ids, with the postings of the given terms."""
    kept = documents.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    fields = ("n_docs", "n_terms"), ("terms", "frequencies", "docs", "counts")
    schema = StructType().add("ids", ArrayType(kept.schema["id"].dataType)).add("lengths", ArrayType(LongType()))
    for name in fields[0]:
        schema = schema.add(name, LongType())
    for name in fields[1]:
        schema = schema.add(name, ArrayType(IntegerType()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.keys()
        for batch in batches:
            order = pc.sort_indices(batch.column(0), null_placement="at_start")
            texts = batch.column(1)
            lengths, terms, docs, counts = np.zeros(len(order), np.int64), [], [], []
            for place, row in enumerate(order.to_pylist()):
                words = fold_words(texts[row].as_py())
                lengths[place] = len(words)
                found = Counter(words)
                held = known & found.keys()
                terms += map(numbers.__getitem__, held)
                counts += map(found.__getitem__, held)
                docs += [place] * len(held)
            by_term = np.argsort(np.array(terms, np.int32), kind="stable")
            distinct, frequencies = np.unique(np.array(terms, np.int32), return_counts=True)
            row = [batch.column(0).take(order), lengths, int((lengths > 0).sum()), int(lengths.sum()), distinct, frequencies,
                   np.array(docs, np.int32)[by_term], np.array(counts, np.int32)[by_term]]
            yield pa.RecordBatch.from_arrays([pa.array([value], to_arrow_type(field.dataType)) for value, field in zip(row, schema)], schema.names)

    return kept.mapInArrow(index, schema)


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top = top
        self.rows: list[tuple[int, object]] = []

    def needed(self) -> int:
        return self.rows[-1][0] if len(self.rows) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray, ids: pa.Array) -> None:
        first = np.lexsort((docs, -scores))[:self.top]
        self.rows += zip(scores[first].tolist(), ids.take(pa.array(docs[first])).to_pylist())
        self.rows = sorted(self.rows, key=lambda row: (-row[0], row[1] is not None, row[1]))[:self.top]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: pa.Array, best: _Best) -> None:
    """Add a block's documents to the best of a query, given its terms' lists (documents, what each adds)."""
    lists = sorted(lists, key=lambda postings: len(postings[0]))
    short = int(np.searchsorted(np.cumsum([len(docs) for docs, _ in lists]), SUMMED_POSTINGS, "right"))
    if short > 1:
        sums = np.zeros(len(ids), np.int64)
        for docs, added in lists[:short]:
            sums[docs] += added
        summed = np.flatnonzero(sums)
        lists = [(summed, sums[summed]), *lists[short:]]
    lists = sorted(((int(added.max(initial=0)), docs, added) for docs, added in lists), key=lambda postings: postings[0])
    reach = np.cumsum([bound for bound, _, _ in lists])
    for start in range(0, len(ids), WINDOW):
        needed = best.needed()
        # These lists alone cannot lift a document high enough.
        passive = int(np.searchsorted(reach, needed, "left"))
        if passive == len(lists):
            return
        scores = np.zeros(WINDOW, np.int64)
        for _, docs, added in lists[passive:]:
            low, high = np.searchsorted(docs, (start, start + WINDOW))
            scores[docs[low:high] - start] += added[low:high]
        found = np.flatnonzero(scores)
        for number in reversed(range(passive)):
            found = found[scores[found] + reach[number] >= needed]
            _, docs, added = lists[number]
            at = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
            scores[found] += np.where(docs[at] == found + start, added[at], 0)
        found = found[scores[found] >= needed]
        if len(found):
            best.add(scores[found], found + start, ids)


def _search(blocks: DataFrame, queries: list[list[int]], weights: np.ndarray, documents: int, terms: int, top: int) -> DataFrame:
    """The best documents of each task's blocks for each query, as rows (query, id, score)."""
    kind = blocks.schema["ids"].dataType.elementType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for batch in batches:
            for row in range(len(batch)):
                values = {name: batch.column(name)[row].values for name in batch.schema.names}
                lengths, distinct, frequencies, docs, counts = (
                    values[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("lengths", "terms", "frequencies", "docs", "counts"))
                norms = 10 + 90 * lengths * documents // max(terms, 1)
                added = np.repeat(weights[distinct], frequencies) * (1_000_000_000 * counts // (1_000 * counts + 8 * norms[docs]))
                ends = np.cumsum(frequencies)
                lists = {term: (docs[end - size:end], added[end - size:end]) for term, size, end in zip(distinct.tolist(), frequencies.tolist(), ends.tolist())}
                for query, own in zip(queries, best):
                    if held := [lists[term] for term in query if term in lists]:
                        search_block(held, values["ids"], own)
        rows = [(number, key, score) for number, own in enumerate(best) for score, key in own.rows]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], to_arrow_type(kind)), pa.array(columns[2], pa.int64())],
                                         ["query", "id", "score"])

    return blocks.select("ids", "lengths", "terms", "frequencies", "docs", "counts").mapInArrow(
        search, StructType().add("query", IntegerType()).add("id", kind).add("score", LongType()))


def _grouped(queries: Iterator[Row]) -> Iterator[list[tuple[object, set[bytes]]]]:
    group, size = [], 0
    for key, text in queries:
        terms = set(fold_words(text))
        if group and size + len(terms) > GROUP_TERMS:
            yield group
            group, size = [], 0
        group.append((key, terms))
        size += len(terms)
    yield group


def rank_documents(documents: DataFrame, queries: DataFrame, *, top: int = 10, id_column: str = "doc_id", query_column: str = "item_id",
                   text_column: str = "text") -> DataFrame:
    """The ``top`` documents of each query, as rows (query id, ``rank``, document id, ``score``).

    A term is a run of ASCII letters, ASCII digits and other characters beyond
    ASCII; A-Z count as a-z.  Every document is scored.  Only scores above 0
    are returned, equal ones by ascending document id, a missing id first.
    Repeated documents each take a place; repeated queries (same id and text)
    count once.  A missing text has no terms.  Other columns are ignored.
    """
    spark = documents.sparkSession
    asked = queries.select(query_column, text_bytes(text_column).alias("text")).distinct()
    results = []
    for number, group in enumerate(_grouped(asked.toLocalIterator())):
        numbers = {term: place for place, term in enumerate(sorted(set().union(*(terms for _, terms in group))))}
        path = shared_work_dir(spark, f"postings-{number}")
        _index(documents, numbers, id_column, text_column).write.parquet(path)
        blocks = spark.read.parquet(path)
        total = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = blocks.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("term")).groupBy("term.terms").agg(F.sum("term.frequencies"))
        weights = np.zeros(len(numbers), np.int64)
        for term, frequency in held.toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * frequency + 1)))
        found = _search(blocks, [[numbers[term] for term in terms] for _, terms in group], weights, *total, top)
        names = spark.createDataFrame([(place, key) for place, (key, _) in enumerate(group)],
                                      StructType().add("query", IntegerType()).add(asked.schema[query_column]))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
        results.append(ranked.join(names, "query").select(query_column, "rank", F.col("id").alias(id_column), "score"))
    whole = results[0]
    for other in results[1:]:
        whole = whole.unionByName(other)
    return whole
