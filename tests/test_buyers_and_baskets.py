"""Baskets, cohorts, reconciliation, review words, borrowed locations, lanes and forecasts, worked out by hand.

All rows are made up for the test.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets, forecast, geo, reconciliation, reports, reviews, sales
from marketlens.plans import jobs
from marketlens.schemas import SCHEMAS
from marketlens.sources.tables import load_tables
from tests.conftest import data_root, duck

TS = datetime(2018, 1, 1)


def frame(spark, table, rows, fields):
    """Rows of ``table`` with the given fields; all others NULL."""
    schema = SCHEMAS[table]
    full = [tuple(dict(zip(fields, r)).get(f.name) for f in schema.fields) for r in rows]
    for f in schema.fields:
        f.nullable = True
    return spark.createDataFrame(full, schema)


def lines(spark, rows):
    return frame(spark, "items", rows, ["order_id", "order_item_id", "product_id", "price", "freight_value"])


def money(text):
    return Decimal(text)


def test_pairs_of_products(spark):
    rows = [("o1", "1", "b"), ("o1", "2", "a"), ("o1", "3", "a"), ("o2", "1", "a"), ("o2", "2", "b"), ("o2", "3", "c"),
            ("o3", "1", "a"), ("o4", "1", "d")]
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(
        baskets.baskets(lines(spark, rows + rows))).collect()}
    # Four baskets: a in three, b in two, c in one.
    assert got == {("a", "b"): (2, 3, 2, pytest.approx(4 / 3)), ("a", "c"): (1, 3, 1, pytest.approx(4 / 3)),
                   ("b", "c"): (1, 2, 1, pytest.approx(2.0))}
    assert baskets.products_bought_together(baskets.baskets(lines(spark, []))).count() == 0


def test_cohorts_follow_buyers(spark):
    orders = frame(spark, "orders", [
        ("o1", "c1", "delivered", datetime(2018, 1, 31, 23)), ("o2", "c2", "canceled", datetime(2018, 3, 1)),
        ("o3", "c3", "delivered", datetime(2018, 1, 1)), ("o4", "c3", "delivered", datetime(2018, 1, 2)),
        ("o5", "nobody", "delivered", TS), ("o6", "c4", "delivered", TS)],  # o6 has no lines
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp"])
    customers = frame(spark, "customers", [("c1", "ann"), ("c2", "ann"), ("c2", "zoe"), ("c3", "bob"), ("c4", "cid")],
                      ["customer_id", "customer_unique_id"])
    items = lines(spark, [(f"o{k}", "1", "p", money("10.00"), money("1.00")) for k in range(1, 6)]
                  + [("o1", "2", "p", money("5.50"), money("0.00"))])
    got = sorted(tuple(r) for r in reports.cohort_retention(orders, customers, items).collect())
    assert got == [(date(2018, 1, 1), 0, 2, 2, 3, money("35.50"), 1.0), (date(2018, 1, 1), 2, 2, 1, 1, money("10.00"), 0.5)]


def test_reconciliation_outcomes(spark):
    orders = frame(spark, "orders", [(o, "delivered") for o in ("even", "over", "under", "unpaid", "bare")],
                   ["order_id", "order_status"])
    items = lines(spark, [(o, "1", "p", money("10.00"), money("2.50")) for o in ("even", "over", "under", "unpaid", "lost")])
    payments = [("even", 1, "credit_card", 1, money("12.00")), ("even", 2, "voucher", 1, money("0.50")),
                ("even", 2, "voucher", 1, money("0.50")),  # sent twice
                ("over", 1, "boleto", 1, money("13.00")), ("under", 1, "boleto", 1, money("12.49")),
                ("bare", 1, "boleto", 1, money("1.00")), ("stray", 1, "boleto", 1, money("3.00"))]
    payments = spark.createDataFrame(payments, SCHEMAS["payments"])
    got = {r.order_id: (r.outcome, r.difference) for r in reconciliation.reconcile_payments(orders, items, payments).collect()}
    assert got == {"even": ("balanced", money("0.00")), "over": ("overpaid", money("0.50")),
                   "under": ("underpaid", money("-0.01")), "unpaid": ("unpaid", money("-12.50")),
                   "bare": ("no_lines", money("1.00")), "lost": ("unknown_order", money("-12.50")),
                   "stray": ("unknown_order", money("3.00"))}


def test_unbalanced_orders_have_their_own_dataset(spark, sf0001, tmp_path):
    matched = jobs.payment_reconciliation(spark, sf0001, output=str(tmp_path))
    rejects = spark.read.parquet(str(tmp_path / "unbalanced"))
    assert 0 < rejects.count() == matched.where("outcome <> 'balanced'").count() < matched.count()
    charged = load_tables(spark, sf0001).typed("items").agg(F.sum(F.col("price") + F.col("freight_value"))).head()[0]
    assert matched.agg(F.sum("charged")).head()[0] == charged


def test_words_of_reviews(spark):
    fields = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message"]
    table = frame(spark, "reviews", [
        ("r1", "o1", 5.0, "Ótimo", "ÓTIMO produto, produto-bom 10x!"), ("r2", "o2", 1.0, None, "produto ruim"),
        ("r3", "o1", None, "produto", None), ("r4", "o3", 3.0, "produto", None), ("r5", "o1", 4.0, "नमस्ते é", "")], fields)
    items = lines(spark, [("o1", "1", "p1"), ("o1", "2", "p1"), ("o1", "3", "p2"), ("o2", "1", "p1"), ("o3", "1", "gone")])
    products = frame(spark, "products", [("p1", "toys"), ("p2", None)], ["product_id", "product_category_name"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in reviews.category_review_words(table, items, products).collect()}
    both = {"ótimo": (1, 5.0), "bom": (1, 5.0), "x": (1, 5.0), "नमस्ते": (1, 4.0), "é": (1, 4.0)}
    assert got == {**{(c, w): v for w, v in both.items() for c in ("toys", None)},
                   ("toys", "produto"): (2, 3.0), (None, "produto"): (1, 5.0), ("toys", "ruim"): (1, 1.0)}


def test_zips_borrow_the_nearest_location(spark):
    points = frame(spark, "geolocation", [("01037", 1.0, 10.0), ("1037", 3.0, 30.0), ("01037", 3.0, 30.0), ("01041", 5.0, 50.0),
                                          ("x", 9.0, 9.0)],
                   ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"])
    zips = spark.createDataFrame([(z,) for z in ("1037", " 01037 ", "01039", "01040", "99999", "0", "", "12a", "123456", "1037")],
                                 "zip_code_prefix string")
    got = {r[0]: tuple(r)[1:] for r in geo.nearest_zip_locations(zips, points).collect()}
    low, high = (pytest.approx(7 / 3), pytest.approx(70 / 3), "01037"), (5.0, 50.0, "01041")
    none = (None, None, None)
    assert got == {"1037": low, " 01037 ": low, "01039": low, "0": low, "01040": high, "99999": high,
                   "": none, "12a": none, "123456": none}
    assert {r[1:] for r in map(tuple, geo.nearest_zip_locations(zips, points.limit(0)).collect())} == {none}


def test_lanes(spark):
    rows = [("sp", " RJ", "delivered", TS, TS + timedelta(3), money("10.00"), 500, 100.0),
            ("SP", "rj ", "shipped", TS, TS + timedelta(9), money("5.00"), None, None), ("SP", "SP", "shipped", TS, None, money("1.00"), None, None)]
    table = spark.createDataFrame(rows, "seller_state string, customer_state string, order_status string, order_purchase_timestamp timestamp,"
                                  "order_delivered_customer_date timestamp, freight_value decimal(18,2), product_weight_g int, distance_km double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.shipping_lanes(table).collect()}
    assert got == {("SP", "RJ"): (2, money("15.00"), 0.5, 30.0, 100.0, 3.0), ("SP", "SP"): (1, money("1.00"), 0.0, None, None, None)}


def test_sales_share_out_the_payments(spark):
    items = lines(spark, [("o1", k, "p", money("1.00"), money("0.00")) for k in ("1", "2", "3")]
                  + [("free", k, "p", money("0.00"), money("0.00")) for k in ("1", "2")] + [("lost", "1", "q", money("5.00"), money("1.00"))])
    orders = frame(spark, "orders", [("o1", "c", "delivered", TS), ("free", "c", "shipped", datetime(2018, 2, 3))],
                   ["order_id", "customer_id", "order_status", "order_purchase_timestamp"])
    customers = frame(spark, "customers", [("c", "zoe", "sp "), ("c", "ann", "SP")], ["customer_id", "customer_unique_id", "customer_state"])
    payments = spark.createDataFrame([("o1", 1, "boleto", 1, money("10.00"))] * 2 + [("free", 1, "boleto", 1, money("0.01"))], SCHEMAS["payments"])
    reviews_ = frame(spark, "reviews", [("r1", "o1", 5.0), ("r2", "o1", 2.0), ("r3", "free", None)], ["review_id", "order_id", "review_score"])
    none = {t: frame(spark, t, [], []) for t in ("sellers",)}
    products = frame(spark, "products", [("p", "toys")], ["product_id", "product_category_name"])
    fact = sales.sales_fact(items, orders, customers, none["sellers"], products, payments, reviews_)
    got = {(r.order_id, r.order_item_id): (r.paid, r.review_score, r.customer_unique_id, r.customer_state) for r in fact.collect()}
    # 10.00 in three: running shares 3.33, 6.67 and 10.00.
    assert got == {("o1", "1"): (money("3.33"), 3.5, "ann", "SP"), ("o1", "2"): (money("3.34"), 3.5, "ann", "SP"),
                   ("o1", "3"): (money("3.33"), 3.5, "ann", "SP"), ("free", "1"): (money("0.01"), None, "ann", "SP"),
                   ("free", "2"): (money("0.00"), None, "ann", "SP"), ("lost", "1"): (money("0.00"), None, None, None)}
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in sales.sales_cube(fact).collect()}
    assert cube[(False, False, False, None, None, None)] == (6, 3, 1, money("8.00"), money("10.01"))
    assert cube[(False, True, False, None, "toys", None)] == (5, 2, 1, money("3.00"), money("10.01"))
    assert cube[(False, True, True, None, None, None)] == (1, 1, 0, money("5.00"), money("0.00"))
    assert cube[(True, False, False, date(2018, 2, 1), None, None)] == (2, 1, 1, money("0.00"), money("0.01"))
    assert sales.sales_cube(fact.limit(0)).count() == 0


def planted(spark, table_orders, noise=0):
    """Orders of 2018 whose delivery takes 2 days and one more per 100 km."""
    orders, items = [], []
    for k in range(table_orders):
        bought = datetime(2018, 1, 1) + timedelta(hours=6 * k)
        days = 2 + k % 20
        orders.append((f"o{k}", f"c{k}", "delivered", bought, bought + timedelta(days), datetime(2018, 12, 1)))
        items.append((f"o{k}", 100.0 * (k % 20) + noise * (k % 3), money("5.00"), 100))
    orders = frame(spark, "orders", orders, ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                             "order_delivered_customer_date", "order_estimated_delivery_date"])
    return orders, spark.createDataFrame(items, "order_id string, distance_km double, freight_value decimal(18,2), product_weight_g int")


def test_forecast_learns_from_the_past_only(spark):
    orders, items = planted(spark, 1000)
    cutoff = "2018-07-01 00:00:00"
    got = {r.order_id: r for r in forecast.forecast_delivery_days(orders, items, cutoff).collect()}
    assert len(got) == 1000 - 181 * 4
    for r in got.values():
        assert r.actual_days == pytest.approx(r.predicted_days, abs=0.3)
    # What happens after the purchase changes no prediction; an order without lines gets one too.
    late = F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    changed = orders.withColumns({"order_status": F.when(late, "canceled").otherwise(F.col("order_status")),
                                  "order_delivered_customer_date": F.when(~late, F.col("order_delivered_customer_date"))})
    again = {r.order_id: r for r in forecast.forecast_delivery_days(changed.repartition(5), items, cutoff).collect()}
    assert {k: r.predicted_days for k, r in got.items()} == {k: r.predicted_days for k, r in again.items()}
    assert all(r.actual_days is None for r in again.values())
    bare = forecast.forecast_delivery_days(orders, items.where("order_id <> 'o999'"), cutoff).where("order_id = 'o999'").head()
    assert 5 < bare.predicted_days < 18
    nothing = forecast.forecast_delivery_days(orders, items, "2017-01-01 00:00:00")
    assert nothing.count() == 1000 and nothing.where("predicted_days is not null").count() == 0


def test_forecast_is_no_worse_than_the_mean(spark, sf001):
    got = jobs.delivery_days_forecast(spark, sf001).where("actual_days is not null").toPandas()
    orders = load_tables(spark, sf001).typed("orders").where("order_status = 'delivered'").where(
        "order_purchase_timestamp < '2018-07-01' and order_delivered_customer_date < '2018-07-01'")
    mean = orders.agg(F.avg(F.datediff("order_delivered_customer_date", "order_purchase_timestamp"))).head()[0]
    error = ((got.actual_days - got.predicted_days) ** 2).mean() ** 0.5
    assert error <= 1.05 * ((got.actual_days - mean) ** 2).mean() ** 0.5


def test_demand_follows_lines_and_means(spark):
    monday = datetime(2018, 7, 2)
    sold = []
    for back in range(1, 61):
        week = monday - timedelta(weeks=back)
        sold += [("growing", week + timedelta(hours=k)) for k in range(2 * (61 - back))]  # 2 more each week, 120 in the last
        sold += [(None, week + timedelta(days=6, hours=23))] * 5
    sold += [("new", monday - timedelta(days=3)), ("later", monday), (None, monday + timedelta(days=13))]
    table = spark.createDataFrame(sold, "product_category_name string, sold_at timestamp_ntz")
    got = {(r[0], r[1]): (r[2], r[3]) for r in forecast.forecast_demand(table, "2018-07-02").collect()}
    weeks = [date(2018, 7, 2) + timedelta(weeks=k) for k in range(8)]
    assert {c for c, _ in got} == {"growing", None, "new"} and len(got) == 24
    assert [got["growing", w][1] for w in weeks] == pytest.approx([122 + 2 * k for k in range(8)])
    assert [got[None, w] for w in weeks] == [(int(k == 1), 5.0) for k in range(8)]
    earlier = forecast.forecast_demand(table.where(F.col("sold_at") < F.lit(monday)), "2018-07-02")
    assert {(r[0], r[1]): r[3] for r in earlier.collect()} == {k: v[1] for k, v in got.items()}


def test_demand_is_hardly_worse_than_recent_means(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = jobs.category_demand_forecast(spark, folder).toPandas()
    assert (rows.predicted_units >= 0).all() and rows.groupby("product_category_name", dropna=False).size().eq(8).all()
    means = duck(folder).sql("""SELECT product_category_name, count(*) / 8 AS mean
        FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN shop_products USING (product_id)
        WHERE order_purchase_timestamp >= '2018-05-07' AND order_purchase_timestamp < '2018-07-02' GROUP BY 1""").df()
    rows = rows.merge(means, on="product_category_name", how="left").fillna({"mean": 0})
    error = lambda predicted: (rows.actual_units - rows[predicted]).abs().sum()
    assert error("predicted_units") <= 1.2 * error("mean")
