"""Edge cases on small built rows: ties, all-NULL and constant columns, empty input."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import calendar_days, fold_accents, haversine, parse_number, weekend_label
from marketlens.operators import cleaning, distributions, geo, ranking, reports


def test_mode_ties_take_smallest_and_all_null_stays(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 3, None), (3, 5, None), (4, 3, None), (5, None, None)],
                               "id int, w int, h int")
    for high_cardinality in (False, True):
        got = {r.id: (r.w, r.h) for r in cleaning.impute_mode(df, ["w", "h"], high_cardinality).collect()}
        assert got[5] == (3, None) and got[1] == (5, None)


def test_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -1), (2, -2), (3, None)], "id int, w int")
    assert {r.id: r.w for r in cleaning.impute_mean(df, ["w"]).collect()}[3] == -1


def test_imputation_is_idempotent(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 5), (4, 7)], "id int, w int")
    once = cleaning.impute_mode(df, ["w"])
    assert sorted(cleaning.impute_mode(once, ["w"]).collect()) == sorted(once.collect())


def test_fold_is_idempotent_and_keeps_capitals(spark):
    # Spellings made up for the test, with the broken '£' of the export.
    df = spark.createDataFrame([("são paulo",), ("SÃO PAULO",), ("sa£o  paulo",), ("açaí",), (None,)], "c string")
    once = df.select(fold_accents("c").alias("c"))
    assert [r.c for r in once.collect()] == ["sao paulo", "SÃO PAULO", "sao  paulo", "asai", None]
    assert once.select(fold_accents("c").alias("c")).collect() == once.collect()


def test_scores_dates_and_weekends(spark):
    df = spark.createDataFrame([(" 4 ", datetime(2018, 1, 6, 23), datetime(2018, 1, 7, 1)),
                                ("5.0", datetime(2018, 1, 8, 1), datetime(2018, 1, 7, 23)),
                                ("n/a", None, datetime(2018, 1, 7)), ("2018-03-01", None, None), ("", None, None)],
                               "s string, a timestamp_ntz, b timestamp_ntz")
    got = df.select(parse_number("s").alias("n"), calendar_days("a", "b").alias("d"),
                    weekend_label("a").alias("w")).collect()
    assert [r.n for r in got] == [4.0, 5.0, None, None, None]
    assert [r.d for r in got] == [1, -1, None, None, None]
    assert [r.w for r in got] == ["weekend", "weekday", "weekday", "weekday", "weekday"]


def test_haversine_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0), (None, 1.0, 2.0, 3.0),
                                (-23.5, -46.5, -22.5, -46.5)], "a double, b double, c double, d double")
    km = [r.k for r in df.select(haversine("a", "b", "c", "d").alias("k")).collect()]
    assert km[0] == pytest.approx(math.pi * 6371.0) and km[1] == 0.0 and km[2] is None
    back = df.select(haversine("c", "d", "a", "b").alias("k")).collect()
    assert [r.k for r in back] == km
    with pytest.raises(ValueError):
        haversine("a", "b", "c", "d", unit="ft")


def test_constant_and_edge_histograms(spark):
    const = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    assert [tuple(r) for r in distributions.equal_width_histogram(const, "v", 10).collect()] == [(1, 2.0, 2.0, 2)]
    spread = spark.createDataFrame([(float(x),) for x in range(11)], "v double")
    rows = distributions.equal_width_histogram(spread, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 3] and rows[-1].upper == 10.0


def test_top_k_tie_at_cut_goes_to_smaller_id(spark):
    fact = spark.createDataFrame([(f"p{i}", "o", Decimal("1.00")) for i in (3, 1, 2, 2, 3, 1)] + [("p0", "o", Decimal("1.00"))],
                                 "product_id string, order_id string, price decimal(18,2)")
    got = [(r.product_id, r.total_units_sold) for r in reports.top_products(fact, k=2).collect()]
    assert got == [("p1", 2), ("p2", 2)]


def test_rank_gaps_and_dense_rank(spark):
    fact = spark.createDataFrame([("s", "a", "o1", Decimal("5.00")), ("s", "b", "o2", Decimal("5.00")),
                                  ("s", "c", "o3", Decimal("3.00")), ("t", "a", "o4", Decimal("1.00"))],
                                 "seller_id string, product_id string, order_id string, price decimal(18,2)")
    ranks = sorted((r.seller_id, r.product_id, r.rank) for r in ranking.line_price_rank(fact).collect())
    assert ranks == [("s", "a", 1), ("s", "b", 1), ("s", "c", 3), ("t", "a", 1)]
    dense = sorted((r.product_id, r.rank) for r in ranking.seller_product_ranking(fact).where("seller_id='s'").collect())
    assert dense == [("a", 1), ("b", 1), ("c", 2)]


def test_reports_on_empty_fact(spark):
    fact = spark.createDataFrame([], "seller_id string, customer_id string, product_id string, order_id string, "
                                     "price decimal(18,2), review_score double, "
                                     "order_purchase_timestamp timestamp_ntz")
    assert reports.seller_performance(fact).collect() == []
    assert reports.monthly_sales(fact, by_year=True).collect() == []
    assert reports.spend_levels(reports.customer_spending(fact)).collect() == []


def test_zip_state_centroids_keep_null_state_and_drop_null_zip(spark):
    pts = spark.createDataFrame([("1", 1.0, 2.0, "x", "A"), ("1", 3.0, 4.0, "y", None), (None, 0.0, 0.0, "z", "B")],
                                "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
                                "geolocation_city string, geolocation_state string")
    rows = sorted(((r.geolocation_state or ""), r.geo_lat_mean, r.geolocation_city)
                  for r in geo.zip_state_centroids(pts).collect())
    assert rows == [("", 2.0, "x"), ("A", 2.0, "x")]
    assert geo.zip_centroids(pts).where(F.col("geolocation_zip_code_prefix").isNull()).count() == 1
