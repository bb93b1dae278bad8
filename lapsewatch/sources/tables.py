"""Access to the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Raw
invoice lines are always read with their declared schema so that a drifted
file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schema import RAW_LINE_SCHEMA


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(source_dir, name))


def read_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines with the declared schema (no inference)."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_location(source_dir, "invoice_lines"))


def read_invoice_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw invoice lines from a headered spreadsheet export.

    The export names its columns ``Invoice, StockCode, Description, Quantity,
    InvoiceDate, Price, Customer ID, Country``. Every field is read as text
    (no inference), doubled quotes are honoured, and the columns are renamed
    and cast to the raw line schema; ``loaded_at`` is null for files.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    names = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema(text_schema)
        .csv(path)
    )
    return raw.select(
        F.col("Invoice").alias("invoice"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").cast("long").alias("quantity"),
        F.col("InvoiceDate").alias("invoice_date"),
        F.col("Price").cast("double").alias("price"),
        F.col("Customer ID").cast("double").alias("customer_id"),
        F.col("Country").alias("country"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )
