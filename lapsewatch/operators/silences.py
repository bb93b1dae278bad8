"""How customers' silences end: with another purchase, or not yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import whole_days
from lapsewatch.operators.features import analysis_date


def return_curve(clean: DataFrame) -> DataFrame:
    """For each day of silence, how many customers got that far and how many came back on it.

    A silence starts at each distinct purchase time. It ends at the customer's
    next one, or is still open at the analysis date. ``still_away`` is the
    share expected to be silent for longer than that day (the Kaplan-Meier
    estimate, which counts open silences for as long as they have lasted), and
    ``never_return`` the share of those who will not come back within the
    longest silence seen. Lines without a date are ignored.
    """
    times = clean.where(F.col("invoice_ts").isNotNull()).select("customer_id", "invoice_ts").distinct()
    following = F.lead("invoice_ts").over(Window.partitionBy("customer_id").orderBy("invoice_ts"))
    silences = times.withColumn("next_ts", following).crossJoin(F.broadcast(analysis_date(clean).select("analysis_ts")))
    lengths = silences.groupBy(whole_days(F.col("invoice_ts"), F.coalesce("next_ts", "analysis_ts")).alias("day")).agg(
        F.count("*").alias("n"), F.count("next_ts").alias("n_returned")
    )
    # From here on there is one row for each day of the shop's history.
    days = lengths.agg(F.max("day").alias("longest")).select(F.explode(F.sequence(F.lit(0).cast("long"), "longest")).alias("day"))
    curve = days.join(lengths, "day", "left").fillna(0).withColumn("n_reached", F.sum("n").over(Window.orderBy(F.desc("day"))))
    upto, everything = Window.orderBy("day"), Window.partitionBy()
    left = 1 - F.col("n_returned") / F.col("n_reached")
    still_away = F.when(F.min("left").over(upto) == 0, 0.0).otherwise(F.exp(F.sum(F.log("left")).over(upto)))
    return (
        curve.withColumn("left", left)
        .withColumn("still_away", still_away)
        .withColumn("never_return", F.try_divide(F.min("still_away").over(everything), F.col("still_away")))
        .select(F.col("day").cast("int").alias("day"), "n_reached", "n_returned", "still_away", "never_return")
    )
