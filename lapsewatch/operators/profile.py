"""Profiling of a raw table: shape, types, missing values and a preview.

Each profile is one aggregate pass over the table (partial aggregation per
partition, a single-row result) reshaped into one row per column; no data
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _per_column(one_row: DataFrame, items: list) -> DataFrame:
    return one_row.select(F.explode(F.array(*items)).alias("c")).select("c.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Row count, and per column its position, SQL type and non-null count.

    NaN doubles count as non-null here.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    items = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("long").alias("non_null"),
            F.col("_rows").cast("long").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _per_column(counts, items)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN for floating-point columns."""
    fields = df.schema.fields

    def missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    counts = df.agg(*[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    items = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").cast("long").alias("missing"))
        for i, f in enumerate(fields)
    ]
    return _per_column(counts, items)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order (ascending, nulls first).

    Spark has no file order, so the caller names the order. Planned as a
    per-partition top-n merged once, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
