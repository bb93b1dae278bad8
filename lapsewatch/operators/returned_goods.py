"""Taking returned goods off the purchases they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators import cleaning

GOODS = ["customer_id", "stock_code"]
MICROS = 1_000_000


def kept_units(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Units of each purchase that were never returned, and returned units that no purchase covers.

    ``purchases`` has customer_id, stock_code, invoice_ts, price and units,
    ``returns`` the same without a price, all dated. A return takes its units
    off the latest purchases before it, the dearest first where times are
    equal. A customer's stock of a product thus works like a stack of units.
    A purchase fills the stack from one height to another, and what it keeps in
    the end lies below the lowest height that the stack has from then on. So
    running sums and minima do the matching, however long the history.

    Returns the columns of ``purchases`` with ``kept`` and ``unmatched``. Rows
    of returns have no price; ``unmatched`` says by how much they went below
    an empty stack.
    """
    bought = purchases.groupBy(*GOODS, "invoice_ts", "price").agg(F.sum("units").alias("units"))
    back = returns.groupBy(*GOODS, "invoice_ts").agg((-F.sum("units")).alias("units")).withColumn("price", F.lit(None).cast("double"))
    # At equal times purchases come before returns, and the dearest purchase is on top.
    returned = F.col("price").isNull()
    so_far = Window.partitionBy(*GOODS).orderBy("invoice_ts", returned, "price").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # The same order backwards, as a frame that grows is cheaper than one that shrinks.
    from_then_on = Window.partitionBy(*GOODS).orderBy(F.desc("invoice_ts"), (~returned), F.desc("price")).rowsBetween(Window.unboundedPreceding, 0)
    stack = (
        bought.unionByName(back)
        .withColumn("balance", F.sum("units").over(so_far))
        .withColumn("missing", F.greatest(-F.min("balance").over(so_far), F.lit(0)))
        .withColumn("missing_before", F.coalesce(F.max("missing").over(before), F.lit(0)))
        .withColumn("height", F.col("balance") + F.col("missing"))
        .withColumn("lowest", F.min("height").over(from_then_on))
    )
    below = F.col("height") - F.col("units")
    kept = F.when(returned, 0).otherwise(F.greatest(F.least(F.col("lowest") - below, "units"), F.lit(0)))
    return stack.select(*GOODS, "invoice_ts", "price", "units", kept.alias("kept"), (F.col("missing") - F.col("missing_before")).alias("unmatched"))


def net_customer_spend(raw: DataFrame) -> DataFrame:
    """Spend and last purchase of each customer after returned goods are taken off.

    Purchases are the clean lines, returns the cancelled lines with a negative
    quantity. Undated purchases are never reduced, and undated returns find no
    purchase. A return's own price plays no part.
    """
    bought = cleaning.clean_invoice_lines(raw).select(*GOODS, "invoice_ts", "price", F.col("quantity").alias("units"))
    cancelled = raw.where(cleaning.has_customer() & cleaning.is_cancelled() & (F.col("quantity") < 0))
    back = cleaning.type_lines(cancelled).select(*GOODS, "invoice_ts", (-F.col("quantity")).alias("units"))
    dated = F.col("invoice_ts").isNotNull()
    undated = bought.where(~dated).select("customer_id", "invoice_ts", "price", "units", F.col("units").alias("kept"), F.lit(0).alias("unmatched"))
    never_bought = back.where(~dated).select(
        "customer_id", "invoice_ts", F.lit(None).cast("double").alias("price"), (-F.col("units")).alias("units"), F.lit(0).alias("kept"), F.col("units").alias("unmatched")
    )
    rows = kept_units(bought.where(dated), back.where(dated)).drop("stock_code").unionByName(undated).unionByName(never_bought)

    def spend(units: str):
        # Whole millionths, so that sums do not depend on the order of rows.
        return F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.round(F.col(units) * F.col("price") * MICROS).cast("decimal(38,0)"))), F.lit(0))

    sums = rows.groupBy("customer_id").agg(
        spend("units").alias("gross"), spend("kept").alias("net"), F.sum("unmatched").alias("unmatched_units"),
        F.max(F.when(F.col("kept") > 0, F.col("invoice_ts"))).alias("last_kept_ts"), F.count("price").alias("purchases"),
    )
    return sums.where(F.col("purchases") > 0).select(
        "customer_id",
        (F.col("gross").cast("double") / MICROS).alias("gross_spend"),
        ((F.col("gross") - F.col("net")).cast("double") / MICROS).alias("returned_spend"),
        (F.col("net").cast("double") / MICROS).alias("net_spend"),
        "unmatched_units",
        "last_kept_ts",
    )
