"""Continuous loading of invoice lines into the typed line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.cleaning import type_lines
from lapsewatch.session import table_path
from lapsewatch.streaming.sources import stream_invoice_lines


def incremental_line_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append typed lines as raw lines land; the file sink's commit log and the
    checkpoint make every input row land exactly once across restarts.

    Late lines are typed and appended like any other: nothing is dropped for
    arriving long after its invoice date.
    """
    out = table_path(spark, source_dir, "streamed_lines")
    checkpoint = table_path(spark, source_dir, "checkpoints/streamed_lines")
    typed = type_lines(stream_invoice_lines(spark, source_dir))
    query = (
        typed.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
