"""Exact-size stratified splits, folds and class weights.

``randomSplit`` and ``sampleBy`` give only approximate sizes. Here each
customer gets a repeatable position inside its label from a seeded hash of
its id, and the labels are cut at exact counts. Positions are computed
without a global sort: customers fall into fixed hash buckets, bucket
sizes per label are counted (a table of at most 2 x 65,536 rows), running
offsets over that small table are broadcast back, and a row number is
taken inside each (label, bucket). Every task handles one bucket, so the
plan holds at any number of customers, and the result does not depend on
the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.schema import LABEL, SEED

HASH_BUCKETS = 1 << 16


def _hash(customer: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), customer.cast("string")))


def stratified_positions(df: DataFrame, label: str = LABEL, seed: int = SEED, key: str = "customer_id") -> DataFrame:
    """Adds ``_pos``: a 0-based position of each row within its label, in seeded hash order."""
    h = _hash(F.col(key), seed)
    with_hash = df.withColumn("_h", h).withColumn("_bucket", F.conv(F.substring(F.col("_h"), 1, 4), 16, 10).cast("int"))
    sizes = with_hash.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_bucket", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    return (
        with_hash.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("_pos", F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_h", "_bucket", "_offset")
    )


def _allocate(counts: DataFrame, total: Column, size: Column, count_col: str, out: str, label: str) -> DataFrame:
    """Spread ``size`` over labels in proportion to ``count_col`` of ``total``:
    floors of the exact shares, plus one for the largest remainders (ties by label)."""
    num = F.col(count_col).cast("long") * size.cast("long")
    base = F.when(total > 0, F.floor(num / total)).otherwise(F.lit(0)).cast("long")
    rem = F.when(total > 0, num - base * total).otherwise(F.lit(0)).cast("long")
    with_base = counts.withColumn(f"{out}_base", base).withColumn(f"{out}_rem", rem)
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col(f"{out}_rem").desc(), F.col(label))
    missing = size.cast("long") - F.sum(f"{out}_base").over(everything)
    extra = F.when(F.row_number().over(order) <= missing, F.lit(1)).otherwise(F.lit(0))
    return with_base.withColumn(out, (F.col(f"{out}_base") + extra).cast("long")).drop(f"{out}_base", f"{out}_rem")


def split_plan(df: DataFrame, test: float = 0.2, val: float = 0.25, label: str = LABEL) -> DataFrame:
    """Per label: its count, and how many of it go to test and validation.

    ``n_test = ceil(test * n)``; ``n_val = ceil(val * (n - n_test))``, so
    ``val`` is a share of the remainder. A handful of rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy(F.lit(0))
    n = F.sum("n_c").over(everything)
    counts = counts.withColumn("_n", n)
    counts = counts.withColumn("_n_test", F.ceil(F.col("_n") * F.lit(test) - F.lit(1e-9)).cast("long"))
    counts = _allocate(counts, F.col("_n"), F.col("_n_test"), "n_c", "t_c", label)
    counts = counts.withColumn("_rest_c", F.col("n_c") - F.col("t_c")).withColumn("_rest", F.col("_n") - F.col("_n_test"))
    counts = counts.withColumn("_n_val", F.ceil(F.col("_rest") * F.lit(val) - F.lit(1e-9)).cast("long"))
    counts = _allocate(counts, F.col("_rest"), F.col("_n_val"), "_rest_c", "v_c", label)
    return counts.select(label, "n_c", "t_c", "v_c")


def stratified_split(df: DataFrame, test: float = 0.2, val: float = 0.25, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Adds ``split`` (train, validation, test) of exact, label-stratified sizes.

    Also keeps ``_train_pos``, the row's position among training rows of
    its label, used to assign folds without another ranking pass.
    """
    plan = split_plan(df, test, val, label)
    pos = stratified_positions(df, label, seed)
    joined = pos.join(F.broadcast(plan.select(label, "t_c", "v_c")), label)
    split = (
        F.when(F.col("_pos") < F.col("t_c"), F.lit("test"))
        .when(F.col("_pos") < F.col("t_c") + F.col("v_c"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return (
        joined.withColumn("split", split)
        .withColumn("_train_pos", F.when(F.col("split") == "train", F.col("_pos") - F.col("t_c") - F.col("v_c")))
        .drop("_pos", "t_c", "v_c")
    )


def stratified_folds(split_df: DataFrame, k: int = 5, label: str = LABEL) -> DataFrame:
    """Training rows with ``fold`` in 0..k-1, dealt round-robin per label.

    Each label continues the deal where the previous label stopped, so fold
    sizes differ by at most one per label and overall.
    """
    train = split_df.where(F.col("split") == "train")
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    start = sizes.select(label, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return train.join(F.broadcast(start), label).withColumn(
        "fold", F.pmod(F.col("_train_pos") + F.col("_start"), F.lit(k)).cast("int")
    ).drop("_start")


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Adds ``weight = n / (2 * n_label)`` so each label weighs n / 2 in total."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    everything = Window.partitionBy(F.lit(0))
    counts = counts.withColumn("_n", F.sum("_n_c").over(everything)).withColumn("_k", F.count(F.lit(1)).over(everything))
    weights = counts.select(label, (F.col("_n").cast("double") / (F.lit(2.0) * F.col("_n_c"))).alias("weight"))
    return train.join(F.broadcast(weights), label)


def positive_class_weight(train: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: retained and churned counts and their ratio (null without churners)."""
    return train.agg(
        F.count_if(F.col(label) == 0).alias("n_negative"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
    ).withColumn("weight", F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive").cast("double")))
