"""Streaming jobs equal their batch counterparts and survive a restart."""

import pytest
from pyspark.sql import functions as F

from lapsewatch.plans import customers, exploration, lines
from lapsewatch.streaming import features as stream_features
from lapsewatch.streaming import lines as stream_lines
from tests.helpers import rows_match, spark_rows


def test_incremental_load_equals_batch_load_and_reruns_cleanly(spark, small_dir):
    streamed = spark_rows(stream_lines.incremental_line_load(spark, small_dir))
    batch = spark_rows(lines.typed_lines(spark, small_dir))
    ok, why = rows_match(streamed, batch)
    assert ok, why
    again = spark_rows(stream_lines.incremental_line_load(spark, small_dir))
    assert len(again) == len(batch)


def test_streamed_features_equal_batch_features(spark, small_dir):
    streamed = stream_features.streaming_customer_features(spark, small_dir)
    batch = customers.feature_table(spark, small_dir)
    assert streamed.columns == batch.columns
    ok, why = rows_match(spark_rows(streamed), spark_rows(batch))
    assert ok, why
    ok, why = rows_match(spark_rows(stream_features.streaming_customer_features(spark, small_dir)), spark_rows(batch))
    assert ok, why


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    """A table folder with its first half landed, and a function that lands the rest in a subfolder."""
    rows = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    even = F.pmod(F.xxhash64("invoice"), F.lit(2)) == 0
    table = str(tmp_path / "invoice_lines.parquet")
    rows.where(even).coalesce(1).write.parquet(table)
    return str(tmp_path), lambda: rows.where(~even).coalesce(1).write.mode("append").parquet(table)


def test_a_resumed_load_takes_only_the_new_file(spark, landing):
    folder, land = landing
    first = stream_lines.incremental_line_load(spark, folder).count()
    files = set(stream_lines.incremental_line_load(spark, folder).inputFiles())
    land()
    both = stream_lines.incremental_line_load(spark, folder)
    assert files < set(both.inputFiles())
    assert first < both.count() == lines.typed_lines(spark, folder).count()


def test_resumed_features_equal_batch_features(spark, landing):
    folder, land = landing
    stream_features.streaming_customer_features(spark, folder)
    land()
    streamed = stream_features.streaming_customer_features(spark, folder)
    ok, why = rows_match(spark_rows(streamed), spark_rows(customers.feature_table(spark, folder)))
    assert ok, why


def test_churn_rate_follows_new_lines(spark, landing):
    folder, land = landing
    before = exploration.churn_rate(spark, folder).first()["n_customers"]
    land()
    after = exploration.churn_rate(spark, folder).first()["n_customers"]
    assert before < after == customers.feature_table(spark, folder).count()
