"""Customer features from clean invoice lines.

Everything per customer is one ``groupBy("customer_id").agg(...)``: counts,
sums, means, distinct counts, modes and first/last purchase. Spark combines
these map-side before the shuffle, so a customer who owns a third of all
lines still sends only one partial row per input partition.

Gap features (days between consecutive lines) need time order within a
customer. Sorting a hot customer's raw lines in one task would not survive
a large table, so lines are first collapsed to distinct
``(customer_id, invoice_ts)`` runs with their multiplicity. A customer's
number of distinct purchase minutes is bounded by the time span, not by the
number of lines; the window runs over those runs only. Lines sharing a
timestamp contribute gaps of 0, which is exactly what the multiplicity
restores.

Date-dependent features (recency, tenure, the churn label) share one
analysis date: the latest clean timestamp plus one day. It is a one-row
global aggregate attached with a broadcast cross join, so its size is
fixed whatever the input.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import plus_one_day, whole_days
from lapsewatch.schema import CHURN_DAYS, FEATURE_TABLE_COLUMNS

TS = "invoice_ts"
# Line amounts are summed as whole micro-pounds: each line total is rounded
# once to 1e-6 and summed as an exact integer, so a customer's spend never
# depends on the order in which partitions are added up.
MICROS = 1_000_000


def _ts() -> Column:
    return F.col(TS)


def line_micros() -> Column:
    """A line's total in whole micro-pounds."""
    # A decimal sum cannot overflow, however much one account buys.
    return F.round(F.col("total_price") * F.lit(float(MICROS))).cast("decimal(28,0)")


def spend(micros_sum: Column) -> Column:
    """Pounds from summed micro-pounds."""
    return micros_sum.cast("double") / F.lit(float(MICROS))


# Per-customer aggregates over clean lines, by output name.
_AGGREGATES = {
    "n_lines": lambda: F.count(F.lit(1)),
    "frequency": lambda: F.count_distinct("invoice"),
    "monetary": lambda: spend(F.sum(line_micros())),
    "total_quantity": lambda: F.sum("quantity"),
    # A set, which the catalogue bounds: a second distinct count would make Spark repeat every line.
    "product_variety": lambda: F.size(F.collect_set("stock_code")).cast("long"),
    "country": lambda: F.coalesce(F.mode("country", True), F.lit("Unknown")),
    "avg_basket_size": lambda: spend(F.sum(line_micros())) / F.count("total_price"),
    "avg_quantity_per_order": lambda: F.avg("quantity"),
    "first_ts": lambda: F.min(_ts()),
    "last_ts": lambda: F.max(_ts()),
    "favorite_day": lambda: F.coalesce(F.mode(F.weekday(_ts()), True).cast("long"), F.lit(-1).cast("long")),
    "favorite_hour": lambda: F.coalesce(F.mode(F.hour(_ts()), True).cast("long"), F.lit(-1).cast("long")),
    "has_return_history": lambda: F.coalesce(F.max((F.col("quantity") < 0).cast("long")), F.lit(0).cast("long")),
}

# Features derived after the aggregate, and the aggregates they read.
_DERIVED_INPUTS = {
    "recency": ["last_ts"],
    "customer_tenure": ["first_ts"],
    "churn": ["last_ts"],
    "purchase_regularity": ["n_lines"],
    "avg_days_between_orders": ["n_lines"],
}
_DATED = {"recency", "customer_tenure", "churn"}
_GAPPED = {"purchase_regularity", "avg_days_between_orders"}


def analysis_date(clean: DataFrame) -> DataFrame:
    """One row: ``analysis_ts`` (latest clean ts plus one day), ``latest_ts``, ``n_clean_lines``."""
    latest = F.max(_ts())
    return clean.agg(
        plus_one_day(latest).alias("analysis_ts"),
        latest.alias("latest_ts"),
        F.count(F.lit(1)).alias("n_clean_lines"),
    )


def _ts_runs(clean: DataFrame) -> DataFrame:
    """Distinct non-null purchase times per customer, with multiplicity and the
    whole-day gap from the customer's previous distinct time."""
    runs = (
        clean.where(_ts().isNotNull())
        .groupBy("customer_id", TS)
        .agg(F.count(F.lit(1)).alias("n_at_ts"))
    )
    order = Window.partitionBy("customer_id").orderBy(TS)
    return runs.withColumn("gap_days", whole_days(F.lag(TS).over(order), _ts()))


def purchase_gaps(clean: DataFrame) -> DataFrame:
    """One row per clean line: whole days since the customer's previous line.

    Lines are ordered by time with null times last. The first line of a
    customer and every line with a null time get a null gap; a line sharing
    its time with the line before gets 0.
    """
    # Dealt by customer and time, so that repeating the lines of a very large account is shared.
    runs = _ts_runs(clean).repartition("customer_id", TS)
    timed = runs.select(
        "customer_id",
        TS,
        "gap_days",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_at_ts"))).alias("k"),
    ).select(
        "customer_id",
        TS,
        F.when(F.col("k") == 1, F.col("gap_days")).otherwise(F.lit(0).cast("long")).alias("gap_days"),
    )
    untimed = clean.where(_ts().isNull()).select("customer_id", TS, F.lit(None).cast("long").alias("gap_days"))
    return timed.unionByName(untimed)


def _gap_moments(times: Column) -> Column:
    """struct(gap_sum, gap_sumsq) over the whole-day gaps between a customer's distinct times.

    The distinct purchase minutes of one customer are bounded by the time
    span, not by the number of lines, so they fit one array.
    """
    n = F.size(times)
    gaps = F.zip_with(
        F.slice(times, 1, F.greatest(n - 1, F.lit(0))), F.slice(times, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: whole_days(a, b)
    )
    zero = F.struct(F.lit(0).cast("long").alias("gap_sum"), F.lit(0).cast("long").alias("gap_sumsq"))
    return F.aggregate(
        gaps, zero, lambda s, g: F.struct((s["gap_sum"] + g).alias("gap_sum"), (s["gap_sumsq"] + g * g).alias("gap_sumsq"))
    )


def gap_mean(n_lines: Column) -> Column:
    """Mean of the gaps, from ``gap_sum`` and ``n_gaps``."""
    n = F.col("n_gaps")
    return (
        F.when(n_lines == 1, F.lit(0.0))
        .when(n > 0, F.col("gap_sum").cast("double") / n.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def gap_stddev(n_lines: Column) -> Column:
    """Sample standard deviation of the gaps from exact integer moments."""
    n = F.col("n_gaps").cast("decimal(38,0)")
    s1 = F.col("gap_sum").cast("decimal(38,0)")
    s2 = F.col("gap_sumsq").cast("decimal(38,0)")
    numerator = (n * s2 - s1 * s1).cast("double")
    denominator = (n * (n - F.lit(1))).cast("double")
    return (
        F.when(n_lines == 1, F.lit(0.0))
        .when(F.col("n_gaps") >= 2, F.sqrt(numerator / denominator))
        .otherwise(F.lit(None).cast("double"))
    )


def _as_of_floor(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def per_customer(
    clean: DataFrame,
    names: Iterable[str],
    as_of=None,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """``customer_id`` plus the requested feature columns, one row per customer.

    Only the aggregates the requested features need are computed. With
    ``as_of`` the date-dependent features are measured against that time
    instead of the derived analysis date; later lines are not filtered, so
    days can be negative.
    """
    names = list(names)
    needed: list[str] = []
    for name in names:
        for base in _DERIVED_INPUTS.get(name, [name] if name in _AGGREGATES else []):
            if base not in needed:
                needed.append(base)
    unknown = [n for n in names if n not in _AGGREGATES and n not in _DERIVED_INPUTS]
    if unknown:
        raise ValueError(f"unknown customer features: {unknown}")

    aggregates = [_AGGREGATES[b]().alias(b) for b in needed]
    if _GAPPED.intersection(names):
        aggregates += [F.array_sort(F.collect_set(_ts())).alias("_times"), (F.count(_ts()) - 1).alias("n_gaps")]
    out = clean.groupBy("customer_id").agg(*aggregates)

    if _DATED.intersection(names):
        if as_of is None:
            reference = analysis_date(clean).select(F.col("analysis_ts").alias("_as_of"))
            out = out.crossJoin(F.broadcast(reference))
        else:
            out = out.withColumn("_as_of", _as_of_floor(as_of))
    if _GAPPED.intersection(names):
        out = out.withColumn("_gaps", _gap_moments(F.col("_times"))).select("*", "_gaps.*")

    derived = {
        "recency": lambda: whole_days(F.col("last_ts"), F.col("_as_of")),
        "customer_tenure": lambda: whole_days(F.col("first_ts"), F.col("_as_of")),
        "churn": lambda: churn_flag(whole_days(F.col("last_ts"), F.col("_as_of")), churn_days),
        "purchase_regularity": lambda: gap_stddev(F.col("n_lines")),
        "avg_days_between_orders": lambda: gap_mean(F.col("n_lines")),
    }
    cols = [F.col("customer_id")]
    for name in names:
        expr = derived[name]() if name in derived else F.col(name)
        cols.append(expr.alias(name))
    return out.select(*cols)


def churn_flag(recency: Column, churn_days: int = CHURN_DAYS) -> Column:
    """1 when more than ``churn_days`` whole days have passed, else 0 (null gives 0)."""
    return F.when(recency > churn_days, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))


def customer_features(clean: DataFrame, as_of=None, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The 16-column customer feature table (see ``FEATURE_TABLE_COLUMNS``).

    ``avg_basket_size`` and ``avg_quantity_per_order`` are means per line,
    not per invoice; ``has_return_history`` is always 0 on clean lines. The
    label is ``recency > churn_days``, a threshold on an input: models will
    relearn it. ``cutoff_churn_labels`` gives a leak-free alternative.
    """
    return per_customer(clean, FEATURE_TABLE_COLUMNS[1:], as_of=as_of, churn_days=churn_days)


# What the feature table takes from the lines; the dated columns follow from the first and last purchase.
UNDATED_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS[1:] if c not in _DATED] + ["first_ts", "last_ts"]


def with_dated_columns(undated: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The feature table from a stored table of ``UNDATED_COLUMNS``, without reading lines again."""
    reference = undated.agg(plus_one_day(F.max("last_ts")).alias("_as_of"))
    joined = undated.crossJoin(F.broadcast(reference))
    recency = whole_days(F.col("last_ts"), F.col("_as_of"))
    dated = {"recency": recency, "customer_tenure": whole_days(F.col("first_ts"), F.col("_as_of")), "churn": churn_flag(recency, churn_days)}
    return joined.select(*[dated.get(c, F.col(c)).alias(c) for c in FEATURE_TABLE_COLUMNS])


def return_history(typed_with_customer: DataFrame) -> DataFrame:
    """1 for customers with any negative quantity, judged on lines that only
    had the missing-customer rule applied (cancellations included)."""
    return typed_with_customer.groupBy("customer_id").agg(
        F.coalesce(F.max((F.col("quantity") < 0).cast("long")), F.lit(0).cast("long")).alias("has_return_history")
    )


def cutoff_churn_labels(clean: DataFrame, cutoff, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Leak-free labels: features from lines before ``cutoff``; churn is 1 when
    the customer buys nothing in ``[cutoff, cutoff + horizon_days)``.

    One aggregate with conditional expressions; customers first seen on or
    after the cutoff give no row.
    """
    c = _as_of_floor(cutoff)
    end = c + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    ts = _ts()
    before = ts.isNotNull() & (ts < c)
    after = ts.isNotNull() & (ts >= c) & (ts < end)
    agg = clean.where(ts.isNotNull()).groupBy("customer_id").agg(
        F.count_if(before).alias("_n_before"),
        F.max(F.when(before, ts)).alias("_last_before"),
        F.count_distinct(F.when(before, F.col("invoice"))).alias("frequency"),
        spend(F.sum(F.when(before, line_micros()))).alias("monetary"),
        F.max(after.cast("long")).alias("_bought_after"),
    )
    return agg.where(F.col("_n_before") > 0).select(
        "customer_id",
        whole_days(F.col("_last_before"), c).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        (F.lit(1) - F.col("_bought_after")).cast("long").alias("churn"),
    )
