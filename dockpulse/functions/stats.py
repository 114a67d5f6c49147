"""Aggregates whose results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of_tenths(col: Column) -> Column:
    """Plain mean of values already rounded to one decimal, NULLs skipped.

    Summing whole tenths as a long and dividing once gives the correctly
    rounded mean whatever the order in which partitions are combined.
    """
    tenths = F.sum(F.round(col * 10).cast("long"))
    n = F.count(col)
    return F.when(n > 0, tenths.cast("double") / (n * 10).cast("double"))


def mean_of_wholes(col: Column) -> Column:
    """Plain mean of whole-number doubles, exact in any row order."""
    total = F.sum(col.cast("long"))
    n = F.count(col)
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def sum_of_wholes(col: Column) -> Column:
    """Sum of whole-number doubles as a double; NULL when all are NULL."""
    return F.sum(col.cast("long")).cast("double")
