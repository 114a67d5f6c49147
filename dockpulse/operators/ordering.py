"""Ordered look-backs that stay spread out when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in
one task.  A station such as a hub with many terminals can hold a large
share of all rows, so these helpers window over ``(key, bucket)`` instead,
where the bucket is a coarse slice of the ordering (an hour, a day), and
patch the first row of each bucket with the last row of the key's previous
non-empty bucket.  Only one summary row per key and bucket crosses buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last_key(cols: Sequence[str]) -> list[Column]:
    """Sort-key fields that order each column ascending with NULLs last."""
    out = []
    for c in cols:
        out.extend([F.col(c).isNull(), F.col(c)])
    return out


def order_struct(order_cols: Sequence[str]) -> Column:
    """One orderable struct equal to sorting by ``order_cols`` ascending,
    NULLs last."""
    fields = nulls_last_key(order_cols)
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def previous_in_order(df: DataFrame, key: str, bucket: Column, order_cols: Sequence[str],
                      value_cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each value column: its value in the previous
    row of the same ``key`` by ``order_cols`` (ascending, NULLs last).

    The first row of a key gets NULLs.  ``bucket`` must be non-decreasing
    along the order within a key (for instance the hour of a timestamp that
    leads ``order_cols``).
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    data = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    with_lag = data.select(
        "*",
        *(F.lag(c).over(w).alias(f"{prefix}{c}") for c in value_cols),
        (F.row_number().over(w) == 1).alias("_first_in_bucket"),
    )
    last = data.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*(F.col(c) for c in value_cols)), order_struct(order_cols)).alias("_last")
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = with_lag.join(carried, [key, "_bucket"], "left")
    patched = [
        F.when(F.col("_first_in_bucket"), F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
        for c in value_cols
    ]
    keep = [c for c in df.columns]
    return joined.select(*keep, *patched)


def next_in_order(df: DataFrame, key: str, bucket: Column, order_cols: Sequence[str],
                  value_cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Like :func:`previous_in_order`, looking at the following row."""
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    data = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    wr = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).desc_nulls_first() for c in order_cols])
    with_lead = data.select(
        "*",
        *(F.lead(c).over(w).alias(f"{prefix}{c}") for c in value_cols),
    ).select("*", (F.row_number().over(wr) == 1).alias("_last_in_bucket"))
    first = data.groupBy(key, "_bucket").agg(
        F.min_by(F.struct(*(F.col(c) for c in value_cols)), order_struct(order_cols)).alias("_first")
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    carried = first.select(key, "_bucket", F.lead("_first").over(wb).alias("_carry"))
    joined = with_lead.join(carried, [key, "_bucket"], "left")
    patched = [
        F.when(F.col("_last_in_bucket"), F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
        for c in value_cols
    ]
    return joined.select(*df.columns, *patched)
