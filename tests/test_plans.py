"""Physical plan shape: pushdown, no Python in hot paths, skew-safe gap path."""

from lapsewatch.operators import features
from lapsewatch.plans import customers, lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_lines_push_filters_into_the_scan(spark, small_dir):
    plan = _plan(lines.clean_lines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "Exchange" not in plan


def test_feature_table_has_no_python_and_no_global_window(spark, small_dir):
    plan = _plan(customers.feature_table(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window [" not in plan


def test_written_aggregates_read_the_lines_once(spark, small_dir):
    clean = lines.clean_lines(spark, small_dir)
    assert _plan(features.per_customer(clean, features.UNDATED_COLUMNS)).count("FileScan parquet") == 1


def test_projection_prunes_scan_columns(spark, small_dir):
    plan = _plan(customers.customer_frequency(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "description" not in text and "loaded_at" not in text
