"""Joining long texts with a list of ids without shuffling the texts that are not on it.

The ids set bits in a map of fixed size that every task gets. Rows whose bit
is not set are certainly not listed and skip the join; the few others go
through it, so the result is exact however many ids there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_BUCKET = 1 << 15  # bits in one value of Spark's bitmap functions


def possibly_in(key: Column, ids: DataFrame) -> Column:
    """True wherever ``key`` is in the only column of ``ids``, and rarely elsewhere; false for null."""

    def bit(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITS)) + 1

    place = bit(F.col(ids.columns[0]))
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for row in maps.collect():  # 2,048 rows of 4 kB at most
        start = (row["bucket"] - 1) * _BUCKET // 8
        table[start : start + _BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for places in batches:
            at = places.to_numpy(np.int64) - 1
            yield pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return key.isNotNull() & is_set(bit(key))
