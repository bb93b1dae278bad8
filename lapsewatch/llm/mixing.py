"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus. A document of a source
is repeated a Poisson number of times whose mean is the source's target size
over its present size, so shares are met in expectation without any
coordination between documents. The count inverts the Poisson distribution
at a uniform number hashed from the document and the seed: the same
document always gets the same count, whichever executor computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.store import documents, written

TEMPERATURE = 0.7
SEED = 17


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) hashed from the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / float(1 << 53)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE, epochs: float = 1.0) -> DataFrame:
    """(source, rate, cdf): mean repetitions and the Poisson distribution of each source.

    ``weights`` gives target shares by source, in any unit; a source left out
    gets none. Without them a source's share is its size to the power
    ``temperature``: 1 keeps the present mix, 0 makes all sources equal. The
    mixed corpus has ``epochs`` times the bytes of the input in expectation.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(float(temperature)))
    else:
        pairs = [F.lit(x) for k, v in weights.items() for x in (k, float(v))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce("source", F.lit(""))), F.lit(0.0))
    sizes = written(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rates = sizes.crossJoin(F.broadcast(total)).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("weight") * F.col("all_bytes") * float(epochs), F.col("all_weight") * F.col("bytes")), F.lit(0.0))
    )
    # log p(k) = log p(k - 1) + log(rate / k); past the last step less than 1e-15 is left.
    cdf = F.expr(
        """aggregate(sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 24) AS int)),
             struct(-rate AS lp, array(exp(-rate)) AS c),
             (a, k) -> struct(a.lp + ln(rate / k) AS lp, a.c || array(element_at(a.c, -1) + exp(a.lp + ln(rate / k))) AS c)).c"""
    )
    return written(rates.select("source", "rate", F.when(F.col("rate") > 0, cdf).otherwise(F.array(F.lit(1.0))).alias("cdf")), "source-rates")


def replicate(docs: DataFrame, rates: DataFrame, key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """``docs`` with each row repeated by its Poisson count, in random order.

    Adds ``copy``, counted from 1, replacing a column of that name. Rows
    whose key and text are equal share one count. A null source is a source
    of its own; a null text counts as empty. No rows in, none out.

    The shuffle sends each copy to a partition by a hash of row and copy and
    sorts partitions by that hash, so neighbours are unrelated and a source
    with most of the rows spreads evenly.
    """
    rates = rates.select(F.col("source").alias("_source"), F.col("cdf").alias("_cdf"))
    drawn = uniform(F.col(key), F.xxhash64("text"), F.lit(seed))
    counted = docs.drop("copy").join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_u", drawn)
    copies = counted.withColumn("_n", F.expr("size(filter(_cdf, c -> c < _u))")).where("_n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "_n")))
    mixed = copies.withColumn("_order", F.xxhash64(F.lit(seed), F.col(key), "copy", F.length("text")))
    return mixed.repartition("_order").sortWithinPartitions("_order").drop("_source", "_cdf", "_u", "_n", "_order")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table mixed to tempered source shares, one epoch in size."""
    docs = documents(spark, source_dir)
    return replicate(docs, source_rates(docs))
