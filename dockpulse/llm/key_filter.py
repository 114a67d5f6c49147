"""A filter of fixed size that passes every wanted key and few others."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One megabyte, however many keys there are.  With very many of them more
# other rows pass; a join must follow in any case.
FILTER_BITS = 1 << 23


def probably_among(keys: DataFrame) -> Callable[[Column], Column]:
    """A column function that is true for all keys (the only column, 64-bit hashes) and few others.

    Put before a join, it spares the rows that the join would drop from being
    shuffled.
    """
    place = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
    words = keys.select(place.alias("place")).selectExpr(
        "cast(shiftright(place, 6) as int) word", "shiftleft(1L, cast(place & 63 as int)) bit")
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.groupBy("word").agg(F.bit_or("bit")).collect():
        table[word] = bits

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        at = np.mod(hashes.to_numpy(zero_copy_only=False).astype(np.int64), FILTER_BITS)
        return pa.array((table[at >> 6] >> (at & 63)) & 1 == 1, pa.bool_())

    return among
