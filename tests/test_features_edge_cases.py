"""Customer features on hand-built invoice lines with known answers.

All rows are made up for the test. They pin the 90-day boundary (one
minute short of 91 days stays at 90), ties in the three modes, a repeated
line, a cancellation, zero quantity and price, a lower-case ``c`` invoice
that is kept, an unknown country and late lines after the analysis date
that fail cleaning.
"""

import datetime as dt

import pytest

from lapsewatch.operators import cleaning, features
from lapsewatch.schema import RAW_LINE_SCHEMA

LOADED = dt.datetime(2012, 1, 1)
EDGE_LINES = [
    ("1001", "A", "mug", 2, "2011-12-09 12:00:00", 5.0, 1.0, "France"),
    ("1002", "A", "mug", 1, "2011-09-01 09:00:00", 5.0, 2.0, "Spain"),
    ("1003", "B", 'frame 7", oak', 3, "2011-09-10 12:01:00", 2.5, 2.0, "Germany"),
    ("1004", "A", "mug", 1, "2011-09-10 12:00:00", 5.0, 3.0, None),
    ("1005", "A", "mug", 1, "2011-11-07 23:00:00", 5.0, 4.0, "Norway"),
    ("1005", "B", "frame", 2, "2011-11-07 23:00:00", 2.5, 4.0, "Norway"),
    ("1005", "B", "frame", 2, "2011-11-07 23:00:00", 2.5, 4.0, "Norway"),
    ("1006", "C", None, 4, "11/14/2011 1:00", 1.25, 4.0, "Norway"),
    ("C1007", "A", "mug", -1, "2011-12-20 10:00:00", 5.0, 4.0, "Norway"),
    ("1008", "A", "mug", 1, "2011-12-21 10:00:00", 5.0, None, "France"),
    ("1009", "A", "mug", 0, "2011-10-01 10:00:00", 5.0, 5.0, "France"),
    ("1010", "A", "mug", 1, "2011-10-01 10:00:00", 0.0, 5.0, "France"),
    ("c1011", "A", "mug", 1, "2011-12-04 08:00:00", 5.0, 6.0, "France"),
]

# customer -> (recency, frequency, monetary, total_quantity, product_variety, country,
#              avg_basket_size, avg_quantity_per_order, purchase_regularity, customer_tenure,
#              favorite_day, favorite_hour, churn, has_return_history, avg_days_between_orders)
EXPECTED = {
    1: (1, 1, 10.0, 2, 1, "France", 10.0, 2.0, 0.0, 1, 4, 12, 0, 0, 0.0),
    2: (90, 2, 12.5, 4, 2, "Germany", 6.25, 2.0, None, 100, 3, 9, 0, 0, 9.0),
    3: (91, 1, 5.0, 1, 1, "Unknown", 5.0, 1.0, 0.0, 91, 5, 12, 1, 0, 0.0),
    4: (26, 2, 20.0, 9, 3, "Norway", 5.0, 2.25, 3.4641016151377544, 32, 0, 23, 0, 0, 2.0),
    6: (6, 1, 5.0, 1, 1, "France", 5.0, 1.0, 0.0, 6, 6, 8, 0, 0, 0.0),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(*r, LOADED) for r in EDGE_LINES]
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def test_cleaning_keeps_nine_lines(raw):
    assert cleaning.clean_invoice_lines(raw).count() == 9


def test_audit_charges_each_rule_once(raw):
    got = {r["reason"]: r["n"] for r in cleaning.cleaning_audit(raw).collect()}
    assert got == {"no_customer": 1, "cancelled": 1, "quantity_not_positive": 1, "price_not_positive": 1, "kept": 9}


def test_analysis_date_ignores_dropped_late_lines(raw):
    row = features.analysis_date(cleaning.clean_invoice_lines(raw)).first()
    assert row["analysis_ts"] == dt.datetime(2011, 12, 10, 12, 0)
    assert row["n_clean_lines"] == 9


def test_feature_table(raw):
    table = features.customer_features(cleaning.clean_invoice_lines(raw))
    got = {r["customer_id"]: tuple(r)[1:] for r in table.collect()}
    assert set(got) == set(EXPECTED)
    for cid, want in EXPECTED.items():
        have = got[cid]
        for h, w in zip(have, want):
            if isinstance(w, float):
                assert h == pytest.approx(w, rel=1e-9), (cid, have)
            else:
                assert h == w, (cid, have)


def test_gaps_per_line(raw):
    gaps = features.purchase_gaps(cleaning.clean_invoice_lines(raw)).where("customer_id = 4")
    values = sorted((r["invoice_ts"], r["gap_days"] if r["gap_days"] is not None else -1) for r in gaps.collect())
    assert [g for _, g in values] == [-1, 0, 0, 6]


def test_return_history_before_cleaning(raw):
    with_customer = cleaning.type_lines(cleaning.drop_missing_customer(raw))
    got = {r["customer_id"]: r["has_return_history"] for r in features.return_history(with_customer).collect()}
    assert got[4] == 1 and got[1] == 0


def test_as_of_before_last_purchase_gives_negative_days(raw):
    clean = cleaning.clean_invoice_lines(raw)
    got = {r["customer_id"]: r for r in features.per_customer(clean, ["recency", "churn"], as_of="2011-12-09 00:00:00").collect()}
    assert got[1]["recency"] == -1
    assert got[1]["churn"] == 0


def test_unreadable_date_fails_the_load(spark):
    bad = spark.createDataFrame([("1", "A", "x", 1, "31.12.2011", 1.0, 1.0, "France", LOADED)], RAW_LINE_SCHEMA)
    with pytest.raises(Exception):
        cleaning.type_lines(bad).collect()


def test_null_date_and_null_invoice_survive(spark):
    rows = [
        (None, "A", "x", 1, None, 1.0, 7.0, "France", LOADED),
        ("2", "A", "x", 1, "2011-01-01 10:00:00", 1.0, 7.0, "France", LOADED),
    ]
    clean = cleaning.clean_invoice_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    assert clean.count() == 2
    row = features.customer_features(clean).first()
    assert row["frequency"] == 1
    assert row["avg_days_between_orders"] is None
    assert row["purchase_regularity"] is None


def test_customer_with_only_null_dates(spark):
    rows = [
        ("1", "A", "x", 1, None, 1.0, 8.0, "France", LOADED),
        ("2", "A", "x", 1, None, 1.0, 8.0, "France", LOADED),
        ("3", "A", "x", 1, "2011-01-01 10:00:00", 1.0, 9.0, "France", LOADED),
    ]
    clean = cleaning.clean_invoice_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    got = {r["customer_id"]: r for r in features.customer_features(clean).collect()}
    assert got[8]["recency"] is None and got[8]["customer_tenure"] is None
    assert got[8]["favorite_day"] == -1 and got[8]["favorite_hour"] == -1
    assert got[8]["churn"] == 0
