"""Ranks and running sums over orders too long for one task.

Rows are written in ranges of the order. A running sum is then the sum of
the ranges before, one small row for each, plus a window inside the range, so
neither a large group nor a value that many rows share ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def in_ranges(df: DataFrame, path: str, *order: Column | str) -> DataFrame:
    """``df`` written to ``path`` in ranges of ``order`` and read back, with the number of each row's range."""
    df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_sum(ranged: DataFrame, name: str, value: Column, by: list[str], *order: Column | str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of a group up to and including each one.

    ``order`` must be the order of the ranges within each group, without ties.
    """
    per_range = ranged.groupBy(*by, RANGE).agg(F.sum(value).alias("_in_range"))
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(*by, RANGE, F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn("_within", F.sum(value).over(within)).join(before, [*by, RANGE]).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")
