"""Suggestions, score forecasts, city names and delivery hubs: worked out by hand, or against all possibilities.

All rows are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets, cities, forecast, hubs
from marketlens.plans import jobs
from tests.test_buyers_and_baskets import frame, lines, money


def test_suggestions_by_hand(spark):
    orders = frame(spark, "orders", [("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4"), ("o5", "nobody"), ("o6", "c1b")],
                   ["order_id", "customer_id"])
    people = [("c1", "ann"), ("c1b", "ann"), ("c2", "bob"), ("c2", "zoe"), ("c3", "cid"), ("c4", "dan")]
    customers = frame(spark, "customers", people + people, ["customer_id", "customer_unique_id"])
    items = [("o1", "1", "a"), ("o6", "1", "b"), ("o2", "1", "a"), ("o2", "2", "c"), ("o3", "1", "a"), ("o3", "2", "b"), ("o3", "3", "c"),
             ("o3", "4", "d"), ("o4", "1", "x"), ("o5", "1", "a"), ("o5", "2", "x")]
    owned = baskets.owned_products(orders, customers, lines(spark, items + items[:3]))
    got = sorted(tuple(r) for r in baskets.product_suggestions(owned).collect())
    # Ann owns a and b: c shares two buyers with a and one with b, d one with each.  Bob owns a and c.  Dan shares nothing.
    assert got == [("ann", 1, "c", 3, 2), ("ann", 2, "d", 2, 1), ("bob", 1, "b", 3, 2), ("bob", 2, "d", 2, 1)]
    assert [tuple(r)[1:3] for r in baskets.product_suggestions(owned, 1).where("customer_unique_id = 'ann'").collect()] == [(1, "c")]
    assert baskets.product_suggestions(owned.limit(0)).count() == 0


@pytest.mark.parametrize("listed", [0, 100])
def test_suggestions_lose_no_candidate(spark, monkeypatch, listed):
    """Half of the buyers own one popular product; whatever is looked at first, the best are the best of all."""
    monkeypatch.setattr(baskets, "LISTED", listed)
    draw = random.Random(5)
    owned = {f"u{k:03}": sorted({f"p{int(draw.paretovariate(0.7)) % 60:02}" for _ in range(draw.choice((1, 1, 2, 3, 8)))})
             for k in range(300)}
    popular, shared = Counter(p for o in owned.values() for p in o), Counter()
    for o in owned.values():
        shared.update((a, b) for a in o for b in o if a != b)
    expected = set()
    for buyer, o in owned.items():
        scores = {p: sum(shared[q, p] for q in o) for p in popular if p not in o}
        best = sorted((-s, popular[p], p) for p, s in scores.items() if s)[:3]
        expected |= {(buyer, k + 1, p, -s, n) for k, (s, n, p) in enumerate(best)}
    table = spark.createDataFrame(list(owned.items()), "customer_unique_id string, owned array<string>")
    assert {tuple(r) for r in baskets.product_suggestions(table, 3).collect()} == expected


def test_partners_of_a_popular_product_are_not_tried_for_each_of_its_buyers(spark):
    """300 buyers own one popular product and one of their own: all partners of the popular one share one buyer with it."""
    table = spark.createDataFrame([(f"u{k:03}", ["hit", f"p{k:03}"]) for k in range(300)], "customer_unique_id string, owned array<string>")
    sets = table.select(F.array(F.substring(F.col("owned")[1], 2, 3).cast("long"), F.lit(999).cast("long")).alias("owned"),
                        F.lit(1).cast("long").alias("n"))
    candidates = baskets.suggestion_candidates(sets, baskets.product_partners(sets), 10)
    assert candidates.count() <= 300 * 11
    got = {(r.customer_unique_id, r["rank"], r.product_id, r.score, r.n_buyers) for r in baskets.product_suggestions(table).collect()}
    assert got == {(f"u{k:03}", at + 1, f"p{p:03}", 1, 1) for k in range(300)
                   for at, p in enumerate([p for p in range(11) if p != k][:10])}


def arrivals(spark):
    """Orders of which every third arrives late; late ones get a 2, others mostly a 5."""
    start = datetime(2018, 1, 1)
    orders, reviews = [], []
    for k in range(900):
        bought = start + timedelta(hours=8 * k)
        due, late = bought + timedelta(10), k % 3 == 0
        arrived = due + timedelta(5 if late else -3)
        orders.append((f"o{k}", f"c{k}", "delivered", bought, arrived, due))
        reviews.append((f"r{k}", f"o{k}", 2.0 if late else 5.0 - k % 2, arrived + timedelta(1)))
    return (frame(spark, "orders", orders, ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                            "order_delivered_customer_date", "order_estimated_delivery_date"]),
            frame(spark, "reviews", reviews, ["review_id", "order_id", "review_score", "review_creation_date"]))


def test_scores_are_learned_from_the_past(spark):
    orders, reviews = arrivals(spark)
    items = lines(spark, [(f"o{k}", "1", "p", money("5.00"), money("1.00")) for k in range(900)]).withColumns(
        {"product_weight_g": F.lit(100), "same_state": F.lit(True)})
    payments = frame(spark, "payments", [], [])
    cutoff = "2018-07-01 00:00:00"
    predict = lambda o, r, at=cutoff: {x.order_id: x for x in forecast.forecast_review_scores(o, items, payments, r, at).collect()}
    got = predict(orders, reviews)
    assert set(got) == {r.order_id for r in orders.where(f"order_delivered_customer_date >= '{cutoff}'").collect()}
    for k, r in got.items():
        late = int(k[1:]) % 3 == 0
        assert r.predicted_score == pytest.approx(2 if late else 4.5, abs=0.1)
        assert r.actual_score == (2 if late else 5 - int(k[1:]) % 2)
    # Reviews created later, of any order, change no prediction; an order has its mean score.
    later = F.col("review_creation_date") >= F.lit(cutoff).cast("timestamp_ntz")
    changed = reviews.withColumn("review_score", F.when(later, F.lit(1.0)).otherwise(F.col("review_score"))).unionByName(
        reviews.where("order_id = 'o899' or order_id = 'o1'").withColumns({"review_creation_date": F.lit(datetime(2018, 12, 1)),
                                                                        "review_score": F.lit(2.0)}))
    again = predict(orders.repartition(3), changed)
    assert {k: r.predicted_score for k, r in got.items()} == {k: r.predicted_score for k, r in again.items()}
    assert again["o899"].actual_score == 1.5
    assert {r.predicted_score for r in predict(orders, reviews, "2017-01-01 00:00:00").values()} == {None}
    assert {r.actual_score for r in predict(orders, reviews.limit(0)).values()} == {None}


def test_score_forecast_is_no_worse_than_the_mean(spark, sf001):
    got = jobs.review_score_forecast(spark, sf001).where("actual_score is not null").toPandas()
    error = ((got.actual_score - got.predicted_score) ** 2).mean() ** 0.5
    assert error <= 1.05 * got.actual_score.std(ddof=0)


def test_city_names(spark):
    rows = ([(" sp", "São Paulo", "01")] * 3 + [("SP", "SAO  PAULO ", "02"), ("SP", "sao pualo", "01"), ("SP", "sao paul", "01"),
            ("SP", "sao paulx", "02"), ("SP", "sao palx", "02"), ("SP", "s£ao paulo", None), ("SP", "sao paula", None), ("RJ", "sao paul", "01"),
            ("RJ", "", "09"), ("RJ", "b", "09"), ("RJ", "c", "09"), ("RJ", None, "09"), ("MG", "ab", "1"), ("MG", "ba", "1")])
    table = spark.createDataFrame(rows, "state string, city string, zip string")
    got = {(r.state, r.city): (r.n_rows, r.unified_city) for r in cities.unified_cities([table.limit(0), table]).collect()}
    one = "sao paulo"
    assert got == {
        ("SP", "São Paulo"): (3, one), ("SP", "SAO  PAULO "): (1, one), ("SP", "sao paul"): (1, one), ("SP", "s£ao paulo"): (1, one),
        ("SP", "sao paulx"): (1, one), ("SP", "sao palx"): (1, one),  # linked to one another, and so to the rest
        ("SP", "sao pualo"): (1, "sao pualo"),  # two characters apart
        ("SP", "sao paula"): (1, "sao paula"),  # no zip in common
        ("RJ", "sao paul"): (1, "sao paul"), ("RJ", ""): (1, ""), ("RJ", "b"): (1, ""), ("RJ", "c"): (1, ""),
        ("MG", "ab"): (1, "ab"), ("MG", "ba"): (1, "ba")}
    assert cities.unified_cities([table.limit(0)]).count() == 0


def test_long_chains_of_names_are_one_group(spark):
    chain = [("SP", "x" * k, "x" * (k + 1)) for k in range(1, 40)]
    links = spark.createDataFrame(chain + [("RJ", "xx", "y")], "state string, plain string, other string")
    got = {(r.state, r.plain): r["first"] for r in cities.linked_groups(links).collect()}
    assert got == {**{("SP", "x" * k): "x" for k in range(1, 41)}, ("RJ", "xx"): "xx", ("RJ", "y"): "xx"}


def kilometres(a, b):
    (y1, x1), (y2, x2) = [[radians(v) for v in p] for p in (a, b)]
    return 2 * 6371.0 * asin(sqrt(sin((y2 - y1) / 2) ** 2 + cos(y1) * cos(y2) * sin((x2 - x1) / 2) ** 2))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hubs_are_near_the_best_of_all_choices(spark, seed):
    draw = random.Random(seed)
    places = {f"{k:05}": (draw.uniform(-30, 0), draw.uniform(-60, -35)) for k in range(14)}
    orders = {z: int(draw.paretovariate(0.8)) for z in places}
    cost = lambda chosen: sum(n * min(kilometres(places[z], places[h]) for h in chosen) for z, n in orders.items())
    table = spark.createDataFrame([(z, orders[z], *places[z]) for z in places] + [("lost", 5, None, None)],
                                  "zip_code_prefix string, n_orders long, geo_lat_mean double, geo_lng_mean double")
    rows = hubs.delivery_hubs(table, 3).collect()
    chosen = {r.hub_zip for r in rows}
    assert {r.zip_code_prefix for r in rows} == set(places) and len(chosen) == 3
    for r in rows:
        apart = {h: kilometres(places[r.zip_code_prefix], places[h]) for h in chosen}
        assert r.distance_km == pytest.approx(min(apart.values()), abs=1e-6) and r.hub_zip == min(apart, key=apart.get)
    assert sum(r.n_orders * r.distance_km for r in rows) <= 1.1 * min(map(cost, combinations(places, 3)))
    assert {tuple(r) for r in hubs.delivery_hubs(table.repartition(4), 3).collect()} == {tuple(r) for r in rows}


def test_few_places_are_all_hubs(spark):
    kind = "zip_code_prefix string, n_orders long, geo_lat_mean double, geo_lng_mean double"
    table = spark.createDataFrame([("1037", 2, -23.5, -46.6), ("01037", 1, -23.5, -46.6), ("2", 1, -20.0, -40.0)], kind)
    assert {tuple(r) for r in hubs.delivery_hubs(table).collect()} == {("1037", 2, "01037", 0.0), ("01037", 1, "01037", 0.0), ("2", 1, "2", 0.0)}
    assert hubs.delivery_hubs(table.limit(0)).count() == 0
