"""Jobs over raw invoice lines: load, clean, audit and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_invoice_ts
from lapsewatch.operators import cleaning, profile
from lapsewatch.schema import RAW_LINE_COLUMNS
from lapsewatch.session import table_path
from lapsewatch.sources.exports import typed_export_lines
from lapsewatch.sources.tables import read_invoice_lines, read_table

# Typed, filtered lines as DuckDB SQL over the raw table ``invoice_lines``;
# the starting point of every SQL check over lines.
TYPED_LINES_CTE = r"""
WITH typed AS (
  SELECT invoice, stock_code, description, quantity,
         CASE WHEN invoice_date IS NULL THEN NULL
              WHEN regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(invoice_date, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$')
                THEN strptime(invoice_date, '%m/%d/%Y %H:%M')
              ELSE error('unreadable invoice date') END AS invoice_ts,
         price, CAST(trunc(customer_id) AS BIGINT) AS customer_id, country, loaded_at
  FROM invoice_lines
),
clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
         quantity * price AS total_price
  FROM typed
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice, 'C'), false)
    AND quantity > 0 AND price > 0 AND NOT isnan(price)
)
"""

LOAD_INVOICE_LINES_SQL = TYPED_LINES_CTE + "SELECT * FROM typed"
CLEAN_INVOICE_LINES_SQL = TYPED_LINES_CTE + "SELECT * FROM clean"

PARSE_INVOICE_DATES_SQL = r"""
SELECT invoice_date,
       CASE WHEN regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(invoice_date, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$')
              THEN strptime(invoice_date, '%m/%d/%Y %H:%M')
            ELSE error('unreadable invoice date') END AS invoice_ts,
       count(*) AS n_lines
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY invoice_date
"""

CAST_CUSTOMER_IDS_SQL = """
SELECT customer_id AS customer_id_raw, CAST(trunc(customer_id) AS BIGINT) AS customer_id, count(*) AS n_lines
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1
"""

DROP_MISSING_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"
DROP_CANCELLED_SQL = "SELECT * FROM invoice_lines WHERE NOT coalesce(starts_with(invoice, 'C'), false)"
KEEP_POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"
KEEP_POSITIVE_PRICE_SQL = "SELECT * FROM invoice_lines WHERE price > 0 AND NOT isnan(price)"
LINE_TOTALS_SQL = "SELECT *, quantity * price AS total_price FROM invoice_lines"

CLEANING_AUDIT_SQL = """
WITH r AS (
  SELECT CASE WHEN customer_id IS NULL THEN 'no_customer'
              WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
              WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_not_positive'
              WHEN NOT coalesce(price > 0 AND NOT isnan(price), false) THEN 'price_not_positive'
              ELSE 'kept' END AS reason
  FROM invoice_lines
),
reasons AS (SELECT unnest(['no_customer', 'cancelled', 'quantity_not_positive', 'price_not_positive', 'kept']) AS reason)
SELECT reasons.reason, count(r.reason) AS n,
       coalesce(count(r.reason) / nullif((SELECT count(*) FROM invoice_lines), 0), 0.0) AS share
FROM reasons LEFT JOIN r USING (reason) GROUP BY reasons.reason
"""

TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  (0, 'invoice', 'string'), (1, 'stock_code', 'string'), (2, 'description', 'string'),
  (3, 'quantity', 'bigint'), (4, 'invoice_date', 'string'), (5, 'price', 'double'),
  (6, 'customer_id', 'double'), (7, 'country', 'string'), (8, 'loaded_at', 'timestamp_ntz')
) t(position, column_name, data_type)
JOIN (
  SELECT 'invoice' AS column_name, count(invoice) AS non_null FROM invoice_lines
  UNION ALL SELECT 'stock_code', count(stock_code) FROM invoice_lines
  UNION ALL SELECT 'description', count(description) FROM invoice_lines
  UNION ALL SELECT 'quantity', count(quantity) FROM invoice_lines
  UNION ALL SELECT 'invoice_date', count(invoice_date) FROM invoice_lines
  UNION ALL SELECT 'price', count(price) FROM invoice_lines
  UNION ALL SELECT 'customer_id', count(customer_id) FROM invoice_lines
  UNION ALL SELECT 'country', count(country) FROM invoice_lines
  UNION ALL SELECT 'loaded_at', count(loaded_at) FROM invoice_lines
) c USING (column_name)
CROSS JOIN (SELECT count(*) AS row_count FROM invoice_lines)
"""

NULL_COUNTS_SQL = """
SELECT 'invoice' AS column_name, count(*) FILTER (WHERE invoice IS NULL) AS missing FROM invoice_lines
UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
UNION ALL SELECT 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM invoice_lines
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM invoice_lines
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL OR isnan(customer_id)) FROM invoice_lines
UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM invoice_lines
"""

PREVIEW_ORDER = [
    "loaded_at",
    "invoice",
    "stock_code",
    "quantity",
    "price",
    "customer_id",
    "invoice_date",
    "description",
    "country",
]

PREVIEW_LINES_SQL = """
SELECT * FROM invoice_lines
ORDER BY loaded_at NULLS FIRST, invoice NULLS FIRST, stock_code NULLS FIRST, quantity NULLS FIRST,
         price NULLS FIRST, customer_id NULLS FIRST, invoice_date NULLS FIRST, description NULLS FIRST,
         country NULLS FIRST
LIMIT 5
"""


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed invoice lines, lazily (no write)."""
    return cleaning.type_lines(read_invoice_lines(spark, source_dir))


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean typed lines with totals, lazily (no write)."""
    return cleaning.clean_invoice_lines(read_invoice_lines(spark, source_dir))


def load_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw lines with the declared schema, type them and write the line table.

    Fails on date text in neither export format. Rerunning replaces the table
    with the same rows.
    """
    return _write_and_read(spark, typed_lines(spark, source_dir), table_path(spark, source_dir, "typed_lines"))


def load_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the shop's CSV exports and write their typed line table.

    Fails on text that does not fit its column. Rerunning replaces the table.
    """
    lines = typed_export_lines(read_table(spark, source_dir, "invoice_exports"))
    return _write_and_read(spark, lines, table_path(spark, source_dir, "exported_lines"))


def clean_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean line table read by the feature job and return it."""
    return _write_and_read(spark, clean_lines(spark, source_dir), table_path(spark, source_dir, "clean_lines"))


def parse_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct invoice date text with its timestamp and line count.

    Aggregates first so each distinct text is parsed once.
    """
    raw = read_invoice_lines(spark, source_dir)
    counted = raw.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select("invoice_date", parse_invoice_ts(F.col("invoice_date")).alias("invoice_ts"), "n_lines")


def cast_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, source_dir)
    counted = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_id_raw"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return counted.select(
        "customer_id_raw",
        cleaning.customer_id_from_float(F.col("customer_id_raw")).alias("customer_id"),
        "n_lines",
    )


def drop_missing_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(read_invoice_lines(spark, source_dir))


def drop_cancelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_cancelled(read_invoice_lines(spark, source_dir))


def keep_positive_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.keep_positive_quantity(read_invoice_lines(spark, source_dir))


def keep_positive_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.keep_positive_price(read_invoice_lines(spark, source_dir))


def line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.add_line_total(read_invoice_lines(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_invoice_lines(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_profile(read_invoice_lines(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_counts(read_invoice_lines(spark, source_dir))


def preview_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, source_dir)
    return profile.preview(raw, PREVIEW_ORDER, 5).select(*RAW_LINE_COLUMNS)
