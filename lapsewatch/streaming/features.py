"""An incrementally maintained customer feature table.

Each micro-batch:

1. rolls its clean lines up to visits (see ``operators.history``) and adds them to
   the visit store, partitioned by customer bucket and batch id; a replayed batch
   overwrites its own partitions, so every line counts exactly once across
   restarts;
2. merges the visits of the customer buckets it touched into per-customer
   aggregates (counts, sums, modes, distinct counts, gap statistics, first and last
   purchase), and overwrites those buckets of the aggregate store.

Lines are read once, by the batch that brings them. Visits are about as many as
invoices, and never have to be rewritten.

Recency, tenure and the churn label depend on the analysis date (latest
clean purchase plus one day), which any late line can move. They are
attached when the finished table is written, from the aggregate store's latest
purchase, so the table always equals a batch run over all lines seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import features, history
from lapsewatch.operators.cleaning import clean_invoice_lines
from lapsewatch.operators.store import path_exists
from lapsewatch.schema import RAW_LINE_SCHEMA
from lapsewatch.session import table_path
from lapsewatch.streaming.sources import stream_invoice_lines

BUCKETS = 64


def _bucket(col: str = "customer_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _process_batch(spark: SparkSession, visits_path: str, aggregates_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        visits = history.visits(clean_invoice_lines(batch), history.in_months()).withColumn("bucket", _bucket())
        visits.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(visits_path)
        if not path_exists(spark, visits_path):
            return
        stored = spark.read.parquet(visits_path)
        touched = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        if not touched:
            return
        seen = stored.where(F.col("bucket").isin(touched))
        aggregates = history.latest_features(history.stretches(seen)).withColumn("bucket", _bucket())
        aggregates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            aggregates_path
        )

    return run


def streaming_customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over everything that has landed, then write and read the current table."""
    visits_path = table_path(spark, source_dir, "stream_features/visits")
    aggregates_path = table_path(spark, source_dir, "stream_features/aggregates")
    checkpoint = table_path(spark, source_dir, "checkpoints/stream_features")
    query = (
        stream_invoice_lines(spark, source_dir)
        .writeStream.foreachBatch(_process_batch(spark, visits_path, aggregates_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, aggregates_path):
        # Nothing clean has landed yet: an empty table with the feature columns.
        empty = features.customer_features(clean_invoice_lines(spark.createDataFrame([], RAW_LINE_SCHEMA)))
        return empty
    table = table_path(spark, source_dir, "stream_features/table")
    features.with_dated_columns(spark.read.parquet(aggregates_path).drop("bucket")).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
