"""Returned goods, calibration and stacking against plain versions (all rows made up for the test or read from the small tables)."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_invoice_ts
from lapsewatch.operators import cleaning, combine
from lapsewatch.operators.evaluate import roc_auc
from lapsewatch.operators.returned_goods import net_customer_spend
from lapsewatch.plans import evaluation, retention
from lapsewatch.sources.tables import read_invoice_lines


def plain_net_spend(lines):
    """Return by return, each searching the purchases before it."""
    bought, back, out = defaultdict(list), [], {}
    for r in lines:
        if r.customer_id is None:
            continue
        cancelled = (r.invoice or "").startswith("C")
        if cancelled and r.quantity < 0:
            back.append(r)
        elif not cancelled and r.quantity > 0 and r.price > 0:
            bought[r.customer_id].append([r.invoice_ts, r.price, r.quantity, r.stock_code, r.quantity])
    lost = defaultdict(int)
    for r in sorted(back, key=lambda r: (r.invoice_ts is None, r.invoice_ts)):
        units = -r.quantity
        before = [p for p in bought[r.customer_id] if r.invoice_ts and p[0] and p[3] == r.stock_code and p[0] <= r.invoice_ts]
        for p in sorted(before, key=lambda p: p[:2], reverse=True):
            taken = min(units, p[4])
            p[4] -= taken
            units -= taken
        lost[r.customer_id] += units
    for customer, rows in bought.items():
        if rows:
            gross, net = (sum(p[i] * p[1] for p in rows) for i in (2, 4))
            out[customer] = (gross, gross - net, net, lost[customer], max((p[0] for p in rows if p[4] and p[0]), default=None))
    return out


def same_spend(raw):
    want = plain_net_spend(cleaning.type_lines(raw).collect())
    got = {r[0]: tuple(r)[1:] for r in net_customer_spend(raw).collect()}
    assert got.keys() == want.keys()
    for customer, row in want.items():
        assert got[customer][:3] == pytest.approx(row[:3], abs=1e-4), customer
        assert got[customer][3:] == row[3:], customer
    return got


def test_returns_come_off_the_latest_purchases(spark):
    draw, rows = random.Random(5), []
    for _ in range(1500):
        back = draw.random() < 0.4
        when = None if draw.random() < 0.05 else f"2022-03-{draw.randint(1, 9):02d} 10:00:00"
        units = draw.randint(1, 6)
        rows.append((f"{'C' if back else ''}5", draw.choice("ABa"), "x", -units if back else units, when, float(draw.randint(1, 3)), float(draw.randint(1, 12)), "Malta", None))
    names = "invoice string, stock_code string, description string, quantity long, invoice_date string, price double, customer_id double, country string, loaded_at timestamp_ntz"
    raw = spark.createDataFrame(rows + rows[:50], names)
    assert any(r[1] > 0 and r[3] > 0 for r in same_spend(raw).values())
    assert net_customer_spend(raw.limit(0)).count() == 0


def test_returns_in_the_shop_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        same_spend(read_invoice_lines(spark, folder))


def plain_calibration(points):
    """Pools neighbours until no mean falls; returns (probability, value) pairs."""
    sums = defaultdict(lambda: [0.0, 0])
    for p, y in points:
        sums[p][0] += y
        sums[p][1] += 1
    blocks = []
    for p in sorted(sums):
        blocks.append([*sums[p], [p]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, own = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + own]
    return [(p, total / n) for total, n, own in blocks for p in own]


def test_calibration_equals_pooling(spark, small_dir):
    scores = evaluation.holdout_scores(spark, small_dir)
    rows = scores.where("probability IS NOT NULL").collect()
    got = combine.calibrate(scores).collect()
    assert len(got) == sum(r.split == "test" for r in rows)
    for name in {r.model_name for r in rows}:
        line = plain_calibration([(r.probability, r.churn) for r in rows if r.model_name == name and r.split == "validation"])
        for r in (r for r in got if r.model_name == name):
            p = r.churn_probability
            below, above = [x for x in line if x[0] <= p], [x for x in line if x[0] >= p]
            (x0, y0), (x1, y1) = (below or line[:1])[-1], (above or line[-1:])[0]
            want = y0 if x0 >= x1 else y0 + (y1 - y0) * (p - x0) / (x1 - x0)
            assert r.calibrated_probability == pytest.approx(want, abs=1e-9)


def test_models_without_validation_rows_are_not_calibrated(spark):
    scores = spark.createDataFrame([(1, "m", "test", 0, 0.3), (2, "m", "train", 1, 0.4)], "customer_id long, model_name string, split string, churn long, probability double")
    assert [r.calibrated_probability for r in combine.calibrate(scores).collect()] == [None]
    assert [tuple(r) for r in combine.stack(scores).collect()] == [(1, 0, None, None)]


def test_stacking_is_no_worse_than_the_best_model(spark, data_root):
    scores = evaluation.holdout_scores(spark, f"{data_root}/sf0.01").persist()
    best = max(r.roc_auc for r in roc_auc(scores.where("split = 'test'"), ["model_name"]).collect())
    stacked = combine.stack(scores).persist()
    assert stacked.count() == scores.where("split = 'test' AND probability IS NOT NULL").select("customer_id").distinct().count()
    one = stacked.select(F.lit("all").alias("model_name"), "churn", F.col("churn_probability").alias("probability"))
    assert roc_auc(one, ["model_name"]).first().roc_auc >= best - 0.01
    # Labels of test customers are not learned from.
    flipped = combine.stack(scores.withColumn("churn", F.when(F.col("split") == "test", 1 - F.col("churn")).otherwise(F.col("churn"))))
    both = stacked.join(flipped.select("customer_id", F.col("churn_probability").alias("other")), "customer_id")
    assert both.where("abs(churn_probability - other) > 1e-9").count() == 0


def test_spend_forecast_ranks_customers_and_ignores_the_future(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    rows = retention.forecast_customer_spend(spark, folder).toPandas()
    clean = cleaning.clean_invoice_lines(read_invoice_lines(spark, folder)).where("invoice_ts IS NOT NULL").toPandas()
    before = clean["invoice_ts"] < "2022-09-01"
    after = clean[~before & (clean["invoice_ts"] < "2022-11-30")].groupby("customer_id")["total_price"].sum()
    assert set(rows["customer_id"]) == set(clean[before]["customer_id"]) and rows["customer_id"].is_unique
    assert rows["actual_spend"].tolist() == pytest.approx(after.reindex(rows["customer_id"]).fillna(0).tolist(), abs=1e-4)
    assert rows["predicted_spend"].min() >= 0
    assert rows["predicted_spend"].rank().corr(rows["actual_spend"].rank()) >= 0.4
    read_invoice_lines(spark, folder).where(parse_invoice_ts(F.col("invoice_date")) < "2022-09-01").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    past = retention.forecast_customer_spend(spark, str(tmp_path)).toPandas().set_index("customer_id")["predicted_spend"]
    assert past.reindex(rows["customer_id"]).tolist() == pytest.approx(rows["predicted_spend"].tolist(), abs=0.011)
