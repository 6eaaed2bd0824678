"""Reports over a few made-up rows with figures worked out by hand, for repeated rows and for rows with a weight."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import reports

JANUARY_17, JANUARY_18, FEBRUARY_18 = datetime(2017, 1, 5, 23), datetime(2018, 1, 31, 1), datetime(2018, 2, 1)
ROWS = [("c1", "ann", "o1", "p", "s1", "10.00", JANUARY_17, "01", 1.0, 2.0)] * 2 + [
    ("c1", "ann", "o1", "q", "s2", "25.50", JANUARY_17, "02", 3.0, 4.0),
    ("c2", "ann", "o2", "p", "s2", "12.00", JANUARY_18, "02", 3.0, 4.0),
    ("c3", "bob", "o3", "p", "s1", "4.49", FEBRUARY_18, "01", 1.0, 2.0)]


@pytest.fixture(params=["repeated", "weighted"])
def fact(spark, request):
    table = spark.createDataFrame(ROWS, "customer_id string, customer_unique_id string, order_id string, product_id string, seller_id string,"
                                  "price string, order_purchase_timestamp timestamp_ntz, seller_zip_code_prefix string,"
                                  "seller_geo_lat_mean double, seller_geo_lng_mean double")
    table = table.withColumn("price", F.col("price").cast("decimal(18,2)"))
    return table if request.param == "repeated" else table.groupBy(table.columns).agg(F.count(F.lit(1)).alias("n_rows"))


def rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_customers(fact):
    # 45.50 rounds up to 46; a mean row price is 45.50 / 3.
    assert rows(reports.customer_spending(fact)) == [("c1", 3, 46.0, 15.17), ("c2", 1, 12.0, 12.0), ("c3", 1, 4.0, 4.49)]
    assert rows(reports.top_customers(fact, 2)) == [("c1", 45.5), ("c2", 12.0)]
    # Ann has two customer ids; 57.50 / 4 rows is 14.375, and 391 midnights lie between the purchases.
    assert rows(reports.repeat_customers(fact)) == [("ann", JANUARY_17, JANUARY_18, 2, 14.0, 391)]


def test_products(fact):
    assert rows(reports.product_metrics(fact)) == [("p", 4, 36.49, 9.0, ["s1", "s2"]), ("q", 1, 25.5, 26.0, ["s2"])]


def test_months(fact):
    near = lambda x: pytest.approx(x, abs=1e-4)
    assert rows(reports.monthly_sales(fact, by_year=True)) == [
        (2017, 1, 3, 45.5, 15.17, near(8.9489), 10.0, 25.5), (2018, 1, 1, 12.0, 12.0, None, 12.0, 12.0),
        (2018, 2, 1, 4.49, 4.49, None, 4.49, 4.49)]
    assert rows(reports.monthly_sales(fact)) == [(1, 4, 57.5, 14.38, near(7.4764), 10.0, 25.5), (2, 1, 4.49, 4.49, None, 4.49, 4.49)]
    assert rows(reports.monthly_running_totals(fact)) == [(1, 57.5, 4, 57.5, 4), (2, 4.49, 1, 61.99, 5)]


def test_seller_zips(fact):
    revenue = reports.seller_zip_revenue(fact)
    assert sorted(rows(revenue)) == [("01", 1.0, 2.0, 24.49), ("02", 3.0, 4.0, 37.5)]
    # The 95th percentile lies at 24.49 + 0.95 * 13.01.
    assert sorted(rows(reports.revenue_intensity(revenue))) == [("01", 1.0, 2.0, 24.49, 0.1), ("02", 3.0, 4.0, pytest.approx(36.8495), 1.0)]
