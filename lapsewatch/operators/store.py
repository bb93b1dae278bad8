"""Saving and loading models and run records.

A saved model is a folder with ``pipeline/`` (the fitted preparation and
classifier as one ``PipelineModel``) and ``features/`` (the ordered input
names, one JSON row). Run records are appended as JSON lines in the
layout the run-record reader understands. All writes go through Spark so
the folder may live on any shared file system.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.schema import MODEL_FEATURES


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def folder_state(spark: SparkSession, path: str) -> str:
    """Number and size of the files below ``path``, which change when files land."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p)
    return f"{found.getFileCount()} files, {found.getLength()} bytes"


def model_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/pipeline")


def save_model(spark: SparkSession, model: PipelineModel, path: str, features: list[str] = MODEL_FEATURES) -> None:
    """Save model, preparation and feature list together, replacing an earlier save."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([(list(features),)], "features array<string>").coalesce(1).write.mode("overwrite").json(
        f"{path}/features"
    )


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Load a saved model; a missing model or preparation is an error, a missing
    feature list falls back to the twelve default inputs."""
    if not model_exists(spark, path):
        raise FileNotFoundError(f"no saved model or preparation under {path}")
    model = PipelineModel.load(f"{path}/pipeline")
    if len(model.stages) < 2:
        raise FileNotFoundError(f"saved model under {path} lacks its preparation")
    features = list(MODEL_FEATURES)
    if path_exists(spark, f"{path}/features"):
        row = spark.read.schema("features array<string>").json(f"{path}/features").first()
        if row is not None and row["features"]:
            features = list(row["features"])
    return model, features


def append_run_record(record: DataFrame, path: str) -> None:
    """Append run records as JSON objects (one per line); earlier ones are kept.

    A record's ``run_id`` is the time of writing in microseconds.
    """
    body = F.to_json(
        F.struct(
            "model_name",
            "model_type",
            "training_date",
            "features_used",
            "target",
            F.struct(
                F.col("accuracy").alias("test_accuracy"),
                F.col("precision").alias("test_precision"),
                F.col("recall").alias("test_recall"),
                F.col("f1").alias("test_f1"),
                F.col("roc_auc").alias("test_roc_auc"),
            ).alias("performance"),
            F.struct("n_customers", "churn_rate", "analysis_date").alias("dataset_info"),
        )
    )
    now = F.current_timestamp()
    record.select(F.unix_micros(now).alias("run_id"), now.cast("timestamp_ntz").alias("written_at"), body.alias("body")).write.mode("append").json(path)


def run_table(spark: SparkSession, path: str) -> DataFrame:
    """Appended run records as the run-record reader takes them."""
    return spark.read.schema("run_id bigint, written_at timestamp_ntz, body string").json(path)


def read_run_records(spark: SparkSession, path: str, latest_only: bool = True) -> DataFrame:
    """Run records appended by ``append_run_record``, flattened; by default only the latest."""
    from lapsewatch.sources.runs import RUN_BODY_SCHEMA

    raw = run_table(spark, path)
    b = F.from_json(F.col("body"), RUN_BODY_SCHEMA)
    flat = raw.select("written_at", b.alias("b")).select(
        "written_at",
        F.col("b.model_name").alias("model_name"),
        F.col("b.model_type").alias("model_type"),
        F.col("b.training_date").alias("training_date"),
        F.col("b.features_used").alias("features_used"),
        F.col("b.target").alias("target"),
        *[F.col(f"b.performance.test_{m}").alias(m) for m in ["accuracy", "precision", "recall", "f1", "roc_auc"]],
        F.col("b.dataset_info.n_customers").alias("n_customers"),
        F.col("b.dataset_info.churn_rate").alias("churn_rate"),
        F.col("b.dataset_info.analysis_date").alias("analysis_date"),
    )
    if latest_only:
        flat = flat.orderBy(F.col("written_at").desc(), F.col("training_date").desc()).limit(1)
    return flat.drop("written_at")
