"""Results do not depend on how the input is partitioned."""

from lapsewatch.operators import cleaning, features
from lapsewatch.sources.tables import table_location
from lapsewatch.schema import RAW_LINE_SCHEMA


def test_feature_table_is_identical_under_any_partitioning(spark, data_root):
    raw = spark.read.schema(RAW_LINE_SCHEMA).parquet(table_location(f"{data_root}/sf0.01", "invoice_lines"))
    one = features.customer_features(cleaning.clean_invoice_lines(raw.repartition(1)))
    many = features.customer_features(cleaning.clean_invoice_lines(raw.repartition(13)))
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b
