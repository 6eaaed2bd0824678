"""A hand-worked four-order export: every figure below was computed by hand.

The rows are made up for the test.  Order ids are MD5 hex strings so they
pass the 32-character key check; review rows include a NULL order id, a
short one and one with a space.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import facts, jobs
from marketlens.schemas import EXPORT_NAMES, STORED_SCHEMAS
from marketlens.sources.tables import load_tables


def oid(name: str) -> str:
    return hashlib.md5(name.encode()).hexdigest()


O1, O2, O3, O4 = (oid(f"O{i}") for i in range(1, 5))
TS = datetime(2018, 1, 1)


def _tables():
    d = Decimal
    orders = [
        (O1, "cust1", "delivered", datetime(2018, 1, 6, 23), TS, TS, datetime(2018, 1, 7, 1), TS),
        (O2, "cust2", "delivered", datetime(2017, 1, 10, 10), TS, TS, datetime(2017, 2, 10, 9), TS),
        (O3, "cust3", "shipped", datetime(2018, 2, 4, 12), TS, TS, None, TS),
        (O4, "cust3", "canceled", datetime(2018, 3, 1, 8), TS, TS, None, TS),
    ]
    customers = [("cust1", "u1", "01001", "sao paulo", "SP"), ("cust2", "u2", "99999", "rio", "RJ"),
                 ("cust3", "u3", "02002", "curitiba", "PR")]
    sellers = [("sell1", "02002", "curitiba", "PR"), ("sell2", "88888", "recife", "PE")]
    geo = [("01001", -23.5, -46.5, "sao paulo", "SP"), ("01001", -23.75, -46.75, "sao paulo", "SP"),
           ("01001", -23.25, -46.25, "sao paulo", "RJ"), ("02002", -22.5, -46.5, "curitiba", "PR")]
    products = [("prod1", "toys", 5, 50, 1, 100, 10, 10, 10), ("prod2", None, 5, 50, 1, None, None, None, None),
                ("prod3", "toys", 5, 50, 1, 100, 10, 10, 10), ("prod4", "home", 5, 50, 1, 402, 10, 10, 10)]
    items = [(O1, "1", "prod1", "sell1", TS, d("10.00"), d("1.00")), (O1, "2", "prod2", "sell1", TS, d("20.00"), d("1.00")),
             (O2, "1", "prod1", "sell2", TS, d("50.00"), d("1.00")), (O3, "1", "prod3", "sell1", TS, d("20.00"), d("1.00"))]
    payments = [(O1, 1, "credit_card", 1, d("25.00")), (O1, 2, "voucher", 1, d("5.00")),
                (O2, 1, "boleto", 1, d("50.00")), (O4, 1, "credit_card", 1, d("7.00"))]
    spaced = O1[:15] + " " + O1[16:]
    reviews = [("rev1", O1, "5", None, None, TS, TS), ("rev1", O1, "5", None, None, TS, TS),
               ("rev2", O1, "3", None, None, TS, TS), ("rev3", O2, "4", None, None, TS, TS),
               ("rev4", None, "1", None, None, TS, TS), ("rev5", "short", "1", None, None, TS, TS),
               ("rev6", spaced, "1", None, None, TS, TS)]
    translations = [("toys", "toys"), ("home", "home")]
    return {"orders": orders, "customers": customers, "sellers": sellers, "geolocation": geo,
            "products": products, "items": items, "payments": payments, "reviews": reviews,
            "translations": translations}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small-export")
    for name, rows in _tables().items():
        spark.createDataFrame(rows, STORED_SCHEMAS[name]).write.parquet(str(root / f"{EXPORT_NAMES[name]}.parquet"))
    return str(root)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))


def test_clean_reviews_keep_three(spark, folder):
    assert _rows(jobs.clean_reviews(spark, folder), "review_id") == [("rev1",), ("rev2",), ("rev3",)]


def test_review_rejects_and_reasons(spark, folder):
    got = _rows(jobs.review_key_rejects(spark, folder, output=folder + "/_rejects"), "review_id", "reason")
    assert got == [("rev4", "null_order_id"), ("rev5", "bad_length"), ("rev6", "contains_space")]


def test_imputation(spark, folder):
    mode = {r.product_id: r.product_weight_g for r in jobs.impute_products_mode(spark, folder).collect()}
    mean = {r.product_id: r.product_weight_g for r in jobs.impute_products_mean(spark, folder).collect()}
    assert mode["prod2"] == 100 and mean["prod2"] == 200 and mode["prod4"] == 402


def test_centroids(spark, folder):
    c = {r[0]: r for r in jobs.zip_centroids(spark, folder).collect()}
    assert len(c) == 2 and (c["01001"].geo_lat_mean, c["01001"].geo_lng_mean) == (-23.5, -46.5)
    assert c["01001"].geolocation_state == "SP"
    assert _rows(jobs.zip_state_centroids(spark, folder), "geolocation_zip_code_prefix", "geolocation_state") == [
        ("01001", "RJ"), ("01001", "SP"), ("02002", "PR")]


def test_row_counts_of_wide_tables(spark, folder):
    t = load_tables(spark, folder)
    assert facts.lines_of(t).count() == 4
    assert facts.order_fact(t).count() == 10
    assert facts.analysis_fact(t).count() == 26
    # 3 reviews x 2 payments x 2 states of the customer's zip for both lines of the first order.
    weights = _rows(facts.reporting_lines(t), "order_id", "order_item_id", "n_rows")
    assert weights == sorted([(O1, "1", 12), (O1, "2", 12), (O2, "1", 1), (O3, "1", 1)])
    assert facts.order_fact(t).where(F.col("order_id") == O4).count() == 0


def test_seller_revenue_grain(spark, folder):
    t = load_tables(spark, folder)
    from marketlens.operators import reports
    on_fact = dict(_rows(reports.seller_revenue(facts.order_fact(t)), "seller_id", "total_revenue"))
    on_lines = dict(_rows(reports.seller_revenue(facts.lines_of(t)), "seller_id", "total_revenue"))
    assert on_fact == {"sell1": Decimal("140.00"), "sell2": Decimal("50.00")}
    assert on_lines == {"sell1": Decimal("50.00"), "sell2": Decimal("50.00")}
    perf = _rows(reports.seller_performance(facts.order_fact(t)), "seller_id", "total_revenue", "avg_review_score",
                 "orders_count")
    assert perf == [("sell1", Decimal("140.00"), 4.0, 9), ("sell2", Decimal("50.00"), 4.0, 1)]


def test_categories(spark, folder):
    units = dict(_rows(jobs.category_units(spark, folder), "product_category_name", "total_sales"))
    assert units == {None: 0, "toys": 3}
    rev = dict(_rows(jobs.category_revenue(spark, folder), "product_category_name", "total_sales"))
    assert rev == {None: Decimal("20.00"), "toys": Decimal("80.00")}


def test_order_detail_totals_and_outliers(spark, folder):
    assert jobs.order_detail(spark, folder).count() == 7
    totals = dict(_rows(jobs.order_totals(spark, folder), "order_id", "total_order_value"))
    assert totals == {O1: Decimal("60.00"), O2: Decimal("50.00"), O3: None, O4: Decimal("7.00")}
    assert {r[0] for r in _rows(jobs.outlier_orders(spark, folder), "order_id")} == {O1, O4}
    kept = facts.clean_order_detail(load_tables(spark, folder))
    assert {r[0] for r in _rows(kept, "order_id")} == {O2, O3}


def test_months_and_rankings(spark, folder):
    from marketlens.operators import ranking, reports
    fact = facts.order_fact(load_tables(spark, folder))
    months = _rows(reports.monthly_running_totals(fact), "month", "total_orders", "total_revenue",
                   "cummulative_orders", "cummulative_revenue")
    assert months == [(1, 9, 170.0, 9, 170.0), (2, 1, 20.0, 10, 190.0)]
    ranks = {(r.product_id, r.rank) for r in ranking.seller_price_ranking(fact).collect() if r.seller_id == "sell1"}
    assert ranks == {("prod2", 1), ("prod3", 1), ("prod1", 6)}
    dense = _rows(ranking.seller_product_ranking(fact).where("seller_id = 'sell1'"), "rank", "product_id",
                  "total_revenue_product")
    assert dense == [(1, "prod2", Decimal("80.00")), (2, "prod1", Decimal("40.00")), (3, "prod3", Decimal("20.00"))]


def test_delivery_weekend_zips_distance(spark, folder):
    days = dict(_rows(jobs.delivered_order_days(spark, folder), "order_id", "day_to_deliver"))
    assert days == {O1: 1, O2: 31}
    weekend = {r.order_id for r in jobs.weekend_orders(spark, folder).collect() if r.weekday == "weekend"}
    assert weekend == {O1, O3}
    zips = _rows(jobs.unmatched_zips(spark, folder), "zip_code_prefix", "n_unmatched")
    assert zips == [("88888", 2), ("99999", 2)]
    dist = {r.order_id: (r.distance_km, r.distance_mi) for r in jobs.shipping_distance(spark, folder).collect()}
    assert dist[O1][0] == pytest.approx(111.1949, abs=1e-4) and dist[O1][1] == pytest.approx(69.0941, abs=1e-4)
    assert dist[O2] == (None, None) and dist[O3] == (0.0, 0.0)


def test_retention_filter_and_english_names(spark, folder):
    from marketlens.operators import reports
    fact = facts.analysis_fact(load_tables(spark, folder))
    persons = reports.customer_retention(fact, keys=("customer_unique_id",))
    assert [r.total_orders for r in reports.retention_over(persons).collect()] == [24]
    names = _rows(jobs.category_revenue_english(spark, folder), "product_category_name",
                  "product_category_name_english")
    assert names == [(None, None), ("toys", "toys")]
