"""Scoring requests as they arrive.

Requests are de-duplicated by ``request_id`` in streaming state, so a
re-delivered request is never processed twice, even across restarts. Each
micro-batch validates its requests, quarantines rejected ones with
reasons, scores the records of accepted ones with the model loaded once
when the stream starts, and writes scores and per-request totals into
partitions named by the batch id; a replayed batch overwrites its own
partitions, so nothing is written twice.

The de-duplication state holds one key per request id ever seen, which is
what "never processed twice" requires. It lives in RocksDB on the executors'
disks, behind membership filters, with its changes saved in the checkpoint. So
memory stays flat however long the stream runs. A stream that was started with
another state store keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.operators import scoring, validation
from lapsewatch.operators.store import path_exists
from lapsewatch.session import table_path
from lapsewatch.streaming.sources import stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def _paths(spark: SparkSession, source_dir: str) -> dict:
    return {
        "scores": table_path(spark, source_dir, "request_stream/scores"),
        "totals": table_path(spark, source_dir, "request_stream/totals"),
        "quarantine": table_path(spark, source_dir, "request_stream/quarantine"),
        "checkpoint": table_path(spark, source_dir, "checkpoints/request_stream"),
    }


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


SCORE_SCHEMA = "request_id bigint, position int, churn_prediction bigint, churn_probability double, risk_level string, confidence double"
TOTAL_SCHEMA = "request_id bigint, total_customers bigint, churn_count bigint, churn_rate double"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An output table; empty while no request has been accepted."""
    return spark.read.schema(schema).parquet(path).drop("batch_id") if path_exists(spark, path) else spark.createDataFrame([], schema)


def _process_batch(model, features: list[str], paths: dict):
    def run(batch: DataFrame, batch_id: int) -> None:
        everything = validation.checked_requests(batch).persist()
        checked = everything.where(F.col("position").isNotNull() | ~F.col("readable"))
        rejected = checked.where(~F.col("request_accepted"))
        _write(
            rejected.select("request_id", "route", "received_at", "position", "reasons").withColumn("batch_id", F.lit(batch_id)),
            paths["quarantine"],
        )
        accepted = checked.where(F.col("request_accepted"))
        scored = scoring.with_tiers(scoring.predict(model, accepted, ["request_id", "position"], features))
        _write(scored.withColumn("batch_id", F.lit(batch_id)), paths["scores"])
        status = validation.request_status_of(everything).where(F.col("accepted")).select("request_id")
        totals = status.join(scoring.batch_totals(scored, ["request_id"]), "request_id", "left").select(
            "request_id",
            F.coalesce(F.col("total_customers"), F.lit(0)).cast("long").alias("total_customers"),
            F.coalesce(F.col("churn_count"), F.lit(0)).cast("long").alias("churn_count"),
            F.coalesce(F.col("churn_rate"), F.lit(0.0)).alias("churn_rate"),
        )
        _write(totals.withColumn("batch_id", F.lit(batch_id)), paths["totals"])
        everything.unpersist()

    return run


def run_request_stream(spark: SparkSession, source_dir: str, model, features: list[str]) -> dict:
    """Process every request that has landed; returns the output locations."""
    paths = _paths(spark, source_dir)
    requests = stream_table(spark, source_dir, "score_requests", REQUEST_SCHEMA).dropDuplicates(["request_id"])
    stream = (
        requests.writeStream.foreachBatch(_process_batch(model, features, paths))
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
    )
    # A stream copies the session's settings when it starts.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = stream.start()
    finally:
        if before:
            spark.conf.set(STATE_STORE, before)
        else:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    return paths


def score_request_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from lapsewatch.plans.training import trained_model

    model, features = trained_model(spark, source_dir)
    paths = run_request_stream(spark, source_dir, model, features)
    return _read(spark, paths["scores"], SCORE_SCHEMA)


def request_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from lapsewatch.plans.training import trained_model

    model, features = trained_model(spark, source_dir)
    paths = run_request_stream(spark, source_dir, model, features)
    return _read(spark, paths["totals"], TOTAL_SCHEMA)
