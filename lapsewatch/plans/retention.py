"""Jobs for running retention work: whom a campaign reaches, and whether the scored customers have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.operators import features, history, returned_goods, silences, spend_forecast, validation
from lapsewatch.operators.ranges import in_ranges, running_sum
from lapsewatch.plans.customers import CUSTOMER_FEATURES_CTE, CUTOFF, customer_monetary, settled_feature_table
from lapsewatch.plans.evaluation import holdout_scores
from lapsewatch.plans.history import customers_at
from lapsewatch.plans.lines import TYPED_LINES_CTE, clean_lines
from lapsewatch.plans.requests import INVALID_RECORD_SQL, scoring_records
from lapsewatch.schema import CHURN_DAYS, MODEL_FEATURES, NUMERIC_FEATURES
from lapsewatch.session import scratch_path
from lapsewatch.sources.tables import read_invoice_lines

CAMPAIGN_GAINS_SQL = CUSTOMER_FEATURES_CTE + """,
ranked AS (
  SELECT model_name, s.churn, CASE WHEN s.churn = 1 THEN coalesce(monetary, 0) ELSE 0 END AS spend,
         row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, customer_id) AS r,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM holdout_scores s LEFT JOIN features USING (customer_id)
  WHERE split = 'test' AND probability IS NOT NULL
)
SELECT model_name, tenth, count(*) FILTER (WHERE 10 * r <= tenth * n) AS n_contacted,
       count(*) FILTER (WHERE churn = 1 AND 10 * r <= tenth * n) / nullif(count(*) FILTER (WHERE churn = 1), 0) AS churners_reached,
       coalesce(sum(spend) FILTER (WHERE 10 * r <= tenth * n), 0) / nullif(sum(spend), 0) AS spend_reached
FROM ranked CROSS JOIN (SELECT unnest(range(1, 11)) AS tenth) GROUP BY model_name, tenth
"""


def _long_sql(table: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {columns} '{c}' AS feature, round(CAST({c} AS DOUBLE), 6) AS x, NULL AS name FROM {table} WHERE {c} IS NOT NULL" for c in NUMERIC_FEATURES
    ) + f" UNION ALL SELECT {columns} 'country', NULL, country FROM {table} WHERE country IS NOT NULL"


SCORING_DRIFT_SQL = CUSTOMER_FEATURES_CTE + f""",
scored AS (SELECT strftime(snapshot_ts, '%Y-%m') AS month, * FROM scoring_records WHERE NOT ({INVALID_RECORD_SQL})),
s AS ({_long_sql("scored", "month,")}),
r AS ({_long_sql("features", "")}),
cells AS (SELECT month, feature, x, name, 1 AS in_s, 0 AS in_r FROM s
          UNION ALL SELECT month, feature, x, name, 0, 1 FROM r CROSS JOIN (SELECT DISTINCT month FROM scored)),
sums AS (SELECT month, feature, x, name, sum(in_s) AS n_s, sum(in_r) AS n_r FROM cells GROUP BY ALL),
shares AS (SELECT *, n_s / sum(n_s) OVER f AS p_s, n_r / nullif(sum(n_r) OVER f, 0) AS p_r,
                  sum(n_s) OVER o / sum(n_s) OVER f AS c_s, sum(n_r) OVER o / nullif(sum(n_r) OVER f, 0) AS c_r
           FROM sums WINDOW f AS (PARTITION BY month, feature), o AS (PARTITION BY month, feature ORDER BY x))
SELECT month, feature, sum(n_s) AS n_scored, sum(n_r) AS n_reference,
       CASE WHEN feature = 'country' THEN sum(abs(p_s - p_r)) / 2 ELSE max(abs(c_s - c_r)) END AS distance
FROM shares GROUP BY month, feature
"""

RETURN_CURVE_SQL = TYPED_LINES_CTE + """,
times AS (SELECT DISTINCT customer_id, invoice_ts FROM clean WHERE invoice_ts IS NOT NULL),
silences AS (SELECT invoice_ts, lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS next_ts FROM times),
lengths AS (SELECT (epoch_us(coalesce(next_ts, (SELECT max(invoice_ts) + INTERVAL 1 DAY FROM times))) - epoch_us(invoice_ts)) // 86400000000 AS length,
                   next_ts IS NOT NULL AS ended FROM silences),
days AS (SELECT unnest(range(0, max(length) + 1)) AS day FROM lengths),
curve AS (SELECT day, count(*) FILTER (WHERE length >= day) AS n_reached, count(*) FILTER (WHERE length = day AND ended) AS n_returned
          FROM days CROSS JOIN lengths GROUP BY day),
away AS (SELECT *, product(1 - n_returned / n_reached) OVER (ORDER BY day) AS still_away FROM curve)
SELECT CAST(day AS INTEGER) AS day, n_reached, n_returned, still_away, min(still_away) OVER () / nullif(still_away, 0) AS never_return FROM away
"""


def campaign_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of churners, and of their spend, reached by contacting the riskiest tenths of each model's test customers."""
    scores = holdout_scores(spark, source_dir).where((F.col("split") == "test") & F.col("probability").isNotNull())
    churned = F.col("churn") == 1
    # Spend has six decimals, so decimal sums do not depend on the order of rows.
    spend = F.when(churned, F.coalesce(F.col("monetary"), F.lit(0.0))).otherwise(0.0).cast("decimal(38,6)")
    rows = scores.join(customer_monetary(spark, source_dir), "customer_id", "left").select(
        "model_name", "customer_id", (-F.col("probability")).alias("safety"), churned.cast("long").alias("churner"), spend.alias("spend")
    )
    order = ("safety", "customer_id")
    ranked = running_sum(in_ranges(rows, scratch_path(spark, source_dir, "ranked_scores"), "model_name", *order), "rank", F.lit(1), ["model_name"], *order)
    totals = rows.groupBy("model_name").agg(F.count("*").alias("n"), F.sum("churner").alias("churners"), F.sum("spend").alias("all_spend"))
    tenth = F.expr("int((10 * rank + n - 1) div n)")
    reached = ranked.join(F.broadcast(totals.select("model_name", "n")), "model_name").groupBy("model_name", tenth.alias("tenth")).agg(
        F.count("*").alias("contacts"), F.sum("churner").alias("found"), F.sum("spend").alias("found_spend")
    )
    tenths = totals.withColumn("tenth", F.explode(F.sequence(F.lit(1), F.lit(10)))).join(reached, ["model_name", "tenth"], "left")
    upto = Window.partitionBy("model_name").orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0)

    def so_far(name: str) -> Column:
        return F.coalesce(F.sum(name).over(upto), F.lit(0))

    return tenths.select(
        "model_name",
        "tenth",
        so_far("contacts").alias("n_contacted"),
        F.try_divide(so_far("found").cast("double"), F.col("churners").cast("double")).alias("churners_reached"),
        F.try_divide(so_far("found_spend").cast("double"), F.col("all_spend").cast("double")).alias("spend_reached"),
    )


def _values(df: DataFrame, month: Column) -> DataFrame:
    """(month, feature, x, name) for each model input that is not null: x for numbers, name for text."""
    numbers = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("x"), F.lit(None).cast("string").alias("name")) for c in NUMERIC_FEATURES]
    texts = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("x"), F.col(c).alias("name")) for c in MODEL_FEATURES if c not in NUMERIC_FEATURES]
    return df.select(month.alias("month"), F.explode(F.array(*numbers, *texts)).alias("v")).select("month", "v.*").where("x IS NOT NULL OR name IS NOT NULL")


def scoring_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's scored customers lie from the feature table, for every model input.

    Numbers: the largest difference between the two cumulative distributions.
    It is reached at, or just below, a value of the month, so the reference
    values are never repeated for each month. Country: half the summed
    differences between shares.
    """
    valid = validation.validate_records(scoring_records(spark, source_dir)).where("valid")
    scored = _values(valid, F.date_format("snapshot_ts", "yyyy-MM")).withColumn("side", F.lit(0))
    reference = _values(settled_feature_table(spark, source_dir), F.lit(None).cast("string")).withColumn("side", F.lit(1))
    counts = scored.unionByName(reference).groupBy("feature", "x", "name", "month", "side").agg(F.count("*").alias("n"))
    # One row per value, with its count in the reference and in each month that has it.
    in_month = F.collect_list(F.when(F.col("side") == 0, F.struct("month", "n"))).alias("months")
    values = counts.groupBy("feature", "x", "name").agg(F.coalesce(F.sum(F.when(F.col("side") == 1, F.col("n"))), F.lit(0)).alias("n_r"), in_month)
    order = ("x", "name")
    values = in_ranges(values, scratch_path(spark, source_dir, "input_values"), "feature", *order)
    months = running_sum(values, "upto_r", F.col("n_r"), ["feature"], *order).withColumn("m", F.explode("months")).select("*", "m.*").drop("m", "months")
    months = running_sum(months, "upto", F.col("n"), ["month", "feature"], *order)
    totals = months.groupBy("month", "feature").agg(F.sum("n").alias("n_scored"))
    references = values.groupBy("feature").agg(F.sum("n_r").alias("n_reference"))
    sized = months.join(F.broadcast(totals), ["month", "feature"]).join(F.broadcast(references), "feature")

    def apart(n: str, n_r: str) -> Column:
        return F.abs(F.expr(f"({n}) / n_scored - try_divide({n_r}, n_reference)"))

    steps = F.greatest(apart("upto", "upto_r"), apart("upto - n", "upto_r - n_r"))
    # Countries that the month lacks differ by their whole share in the reference.
    shares = (F.sum(apart("n", "n_r")) + 1 - F.sum(F.expr("try_divide(n_r, n_reference)"))) / 2
    text = ~F.col("feature").isin(NUMERIC_FEATURES)
    return sized.groupBy("month", "feature", "n_scored", "n_reference").agg(F.when(text, shares).otherwise(F.max(steps)).alias("distance"))


def return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """After how many days of silence customers stop coming back, to test the rule that calls them churned."""
    return silences.return_curve(clean_lines(spark, source_dir))


def net_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and last purchase of each customer without the goods that went back."""
    return returned_goods.net_customer_spend(read_invoice_lines(spark, source_dir))


def forecast_customer_spend(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF, horizon_days: int = CHURN_DAYS, earlier: int = 4) -> DataFrame:
    """What each customer known at ``cutoff`` will spend in the ``horizon_days`` from then on, next to what it was.

    The forecast is learned from customers as they stood ``earlier`` times
    before, one horizon apart, and what they spent until the next of these
    dates. So it rests on nothing that happened at the cutoff or later.
    """
    at, horizon = dt.datetime.fromisoformat(cutoff), dt.timedelta(days=horizon_days)
    dates = [at - k * horizon for k in range(earlier, -1, -1)]
    lines = clean_lines(spark, source_dir).where(F.col("invoice_ts").between(F.lit(dates[0]).cast("timestamp_ntz"), F.lit(at + horizon).cast("timestamp_ntz")))
    # A line's period starts at the last of the dates that is not after it.
    period = history.between_dates([*dates, at + horizon])
    spent = lines.groupBy("customer_id", period.alias("period")).agg(features.spend(F.sum(features.line_micros())).alias("spent"))
    customers = customers_at(spark, source_dir, dates).withColumn("period", sum((F.col("as_of") >= F.lit(d).cast("timestamp_ntz")).cast("int") for d in dates))
    path = scratch_path(spark, source_dir, "spend_periods")
    customers.join(spent, ["customer_id", "period"], "left").fillna(0.0, ["spent"]).write.parquet(path)
    rows, now = spark.read.parquet(path), F.col("period") == len(dates)
    return spend_forecast.forecast(rows.where(~now), rows.where(now)).select("customer_id", "predicted_spend", F.col("spent").alias("actual_spend"))
