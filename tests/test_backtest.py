"""Customers at a cutoff: inputs know only the past (lines made up for the test)."""

import datetime as dt

from lapsewatch.operators import sampling
from lapsewatch.plans import backtest

SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz,"
    " price double, customer_id bigint, country string, total_price double"
)
CUTOFF = dt.datetime(2022, 6, 1)


def line(customer, day):
    return (f"{customer}-{day}", "A", "mug", 2, CUTOFF + dt.timedelta(days=day), 1.5, customer, "France", 3.0)


def test_each_month_keeps_its_training_customers_for_the_fit(spark, small_dir, monkeypatch):
    kept, weigh = [], sampling.balanced_weights
    monkeypatch.setattr(sampling, "balanced_weights", lambda train: kept.append(train.is_cached) or weigh(train))
    months = [dt.datetime(2022, 6, 1), dt.datetime(2022, 9, 1)]
    rows = backtest.backtest_monthly_retraining(spark, small_dir, months).orderBy("month").collect()
    assert [r["month"] for r in rows] == [m.date() for m in months]
    assert kept and all(kept)
