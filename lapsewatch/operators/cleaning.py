"""Cleaning rules for raw invoice lines.

Every rule is a narrow filter or projection, so the whole chain runs in one
stage with no shuffle and its predicates reach the Parquet scan. Repeated
lines are never de-duplicated: a line delivered twice counts twice, as in
the spreadsheet the rules were written for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_invoice_ts

CANCEL_PREFIX = "C"

# Reasons a raw line is dropped, in the order the rules are applied.
AUDIT_REASONS = ["no_customer", "cancelled", "quantity_not_positive", "price_not_positive", "kept"]


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def is_cancelled(prefix: str = CANCEL_PREFIX) -> Column:
    """Invoice starts with upper-case ``C``; a null invoice is not cancelled."""
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))


def positive_quantity() -> Column:
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


def positive_price() -> Column:
    # NaN > 0 is true in Spark, so NaN is ruled out explicitly.
    return F.coalesce((F.col("price") > 0) & ~F.isnan("price"), F.lit(False))


def drop_missing_customer(raw: DataFrame) -> DataFrame:
    """Keep lines that carry a customer number; other nulls survive."""
    return raw.where(has_customer())


def drop_cancelled(raw: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Drop cancellation lines (case-sensitive prefix test; null invoice kept)."""
    return raw.where(~is_cancelled(prefix))


def keep_positive_quantity(raw: DataFrame) -> DataFrame:
    return raw.where(positive_quantity())


def keep_positive_price(raw: DataFrame) -> DataFrame:
    return raw.where(positive_price())


def customer_id_from_float(col: Column) -> Column:
    """Float-typed customer number to a 64-bit id, truncating toward zero."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col).cast("long")


def add_line_total(df: DataFrame) -> DataFrame:
    """``total_price = quantity * price``; a null operand gives a null total."""
    return df.withColumn("total_price", F.col("quantity").cast("double") * F.col("price"))


def type_lines(raw: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Raw lines to typed lines: parsed timestamp and integer customer id.

    Text columns are copied untouched; one output row per input row.
    """
    return raw.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        parse_invoice_ts(F.col("invoice_date"), strict_dates).alias("invoice_ts"),
        "price",
        customer_id_from_float(F.col("customer_id")).alias("customer_id"),
        "country",
        "loaded_at",
    )


def keep_clean(raw: DataFrame) -> DataFrame:
    """Rows passing all four rules, still in raw form (pushes down to the scan)."""
    return raw.where(has_customer() & ~is_cancelled() & positive_quantity() & positive_price())


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """The clean, typed line table read by the feature job.

    Filters first (so only surviving lines pay for date parsing), then types
    the lines and adds ``total_price``. ``loaded_at`` is dropped.
    """
    typed = type_lines(keep_clean(raw)).drop("loaded_at")
    return add_line_total(typed)


def cleaning_reason() -> Column:
    """The first rule a raw line fails, or ``kept``."""
    return (
        F.when(~has_customer(), "no_customer")
        .when(is_cancelled(), "cancelled")
        .when(~positive_quantity(), "quantity_not_positive")
        .when(~positive_price(), "price_not_positive")
        .otherwise("kept")
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Lines kept and dropped per rule, each dropped line charged once.

    One global aggregate with a conditional count per reason (a single
    partial-aggregated pass, no shuffle of lines), then unpivoted into
    five rows with their share of the input.
    """
    reason = cleaning_reason()
    counts = raw.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(reason == r).alias(r) for r in AUDIT_REASONS],
    )
    long = counts.unpivot("total", AUDIT_REASONS, "reason", "n")
    return long.select(
        "reason",
        F.col("n").cast("long").alias("n"),
        F.coalesce(F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")), F.lit(0.0)).alias("share"),
    )
