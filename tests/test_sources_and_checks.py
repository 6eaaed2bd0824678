"""Sources, sinks, validation and sampling: round trips, brute force and bounds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.schemas import CUSTOMERS, EXPORT_NAMES, REVIEWS
from marketlens.sources import read_csv_inferred, read_csv_typed
from marketlens.sources.tables import bind_schema


def _duck_scalar(folder, sql):
    con = duckdb.connect()
    return con.sql(sql.format(f=folder)).fetchall()


def test_load_typed_tables_reports_and_lands(spark, odd, tmp_path):
    out = str(tmp_path / "typed")
    report = {r.table_name: (r.rows_read, r.values_nulled) for r in jobs.load_typed_tables(spark, odd, out).collect()}
    assert set(report) == set(EXPORT_NAMES.values())
    for name, (rows, _) in report.items():
        assert spark.read.parquet(f"{out}/{name}").count() == rows
    bad = _duck_scalar(odd, "SELECT count(*) FROM '{f}/order_reviews.parquet' "
                            "WHERE review_score IS NOT NULL AND TRY_CAST(trim(review_score) AS DOUBLE) IS NULL")
    assert report["order_reviews"][1] == bad[0][0]
    assert all(v == 0 for name, (_, v) in report.items() if name != "order_reviews")


def test_validation_partitions_rules(spark, odd, tmp_path):
    rows = jobs.typed_table_validation(spark, odd, str(tmp_path / "q")).collect()
    null_orders = _duck_scalar(odd, "SELECT count(*) FROM '{f}/shop_orders.parquet' WHERE order_id IS NULL")[0][0]
    bad_scores = _duck_scalar(odd, "SELECT count(*) FROM '{f}/order_reviews.parquet' WHERE review_score IS NOT NULL "
                                   "AND TRY_CAST(trim(review_score) AS DOUBLE) IS NULL")[0][0]
    got = {}
    for r in rows:
        got[(r.table_name, r.rule, r.column_name)] = got.get((r.table_name, r.rule, r.column_name), 0) + 1
    assert got.get(("order_reviews", "bad_value", "review_score"), 0) == bad_scores
    assert got.get(("shop_orders", "null_required", "order_id"), 0) == null_orders


def test_review_rejects_partition_input(spark, odd, tmp_path):
    rejects = jobs.review_key_rejects(spark, odd, str(tmp_path / "rej")).count()
    total = spark.read.parquet(f"{odd}/order_reviews.parquet").count()
    kept = (spark.read.parquet(f"{odd}/order_reviews.parquet")
            .where("order_id IS NOT NULL AND length(order_id) = 32 AND NOT contains(order_id, ' ')").count())
    assert rejects + kept == total


def test_discover_schemas_lists_every_column(spark, odd):
    got = jobs.discover_schemas(spark, odd).collect()
    reviews = [(r.position, r.column_name, r.inferred_type) for r in got if r.table_name == "order_reviews"]
    assert reviews[0] == (1, "review_id", "string") and (3, "review_score", "string") in reviews
    assert len(got) == 52
    assert {r.inferred_type for r in got} >= {"string", "int", "double", "decimal(18,2)", "timestamp_ntz"}


def test_customer_table_roundtrip_keeps_whole_rows(spark, odd):
    back = jobs.customer_table_roundtrip(spark, odd, table_name="test_customers")
    raw = spark.read.parquet(f"{odd}/shop_customers.parquet")
    assert back.count() == raw.select("customer_id").distinct().count()
    assert back.exceptAll(raw.select(*back.columns)).count() == 0
    first_ids = sorted(back.select("customer_id").collect())
    again = jobs.customer_table_roundtrip(spark, odd, table_name="test_customers")
    assert sorted(again.select("customer_id").collect()) == first_ids


def test_dedupe_survivor_is_first(spark, odd):
    got = jobs.dedupe_customers(spark, odd)
    raw = spark.read.parquet(f"{odd}/shop_customers.parquet")
    first = raw.orderBy("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                        "customer_state").dropDuplicates(["customer_id"])
    assert got.drop("rows_before", "rows_after").exceptAll(first.select(*got.columns[:5])).count() == 0
    r = got.first()
    assert (r.rows_before, r.rows_after) == (raw.count(), raw.select("customer_id").distinct().count())


def test_sample_order_totals_are_whole_and_sized(spark, sf001):
    sample = jobs.sample_order_totals(spark, sf001)
    full = jobs.order_totals_from_payments(spark, sf001)
    n = full.count()
    k = sample.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    joined = sample.join(full, "order_id")
    assert joined.where(F.col("total") != F.col("total_paid")).count() == 0
    assert sample.exceptAll(jobs.sample_order_totals(spark, sf001)).count() == 0


def test_sampled_histogram_tracks_full_shares(spark, sf001):
    days = jobs.delivered_order_days(spark, sf001).where("day_to_deliver IS NOT NULL")
    sample = jobs.sampled_delivery_histogram(spark, sf001).collect()
    assert sum(r["count"] for r in sample) > 0
    values = [r.day_to_deliver for r in days.collect()]
    m = sum(r["count"] for r in sample)
    for r in sample:
        share = sum(1 for v in values if r.lower <= v <= r.upper) / len(values)
        se = math.sqrt(max(share * (1 - share), 1e-9) / m)
        assert abs(r["count"] / m - share) <= 4 * se + 1.0 / m


def test_csv_readers_bind_by_position(spark, tmp_path):
    path = str(tmp_path / "customers.csv")
    with open(path, "w") as f:
        # A header that disagrees with the schema: binding is by position.
        f.write("a,b,c,d,e\nc1,u1,01037,são paulo,SP\nc2,u2,2037,rio,RJ\n")
    typed = read_csv_typed(spark, path, CUSTOMERS).collect()
    assert typed[0].customer_zip_code_prefix == "01037" and typed[1].customer_city == "rio"
    inferred = read_csv_inferred(spark, path).schema
    assert inferred["c"].dataType.simpleString() == "int"


def test_multiline_review_comments(spark, tmp_path):
    path = str(tmp_path / "reviews.csv")
    with open(path, "w") as f:
        # A comment with a line break and doubled quotes, as review exports have.
        f.write('id,order,score,title,message,created,answered\n'
                'r1,o1,5,,"line one\nline ""two""",2018-01-01 00:00:00,2018-01-02 00:00:00\n'
                'r2,o2,n/a,,plain,2018-01-01 00:00:00,2018-01-02 00:00:00\n')
    rows = read_csv_typed(spark, path, REVIEWS, multiline=True).collect()
    assert len(rows) == 2 and rows[0].review_comment_message == 'line one\nline "two"'
    assert rows[1].review_score is None


def test_bind_schema_rejects_missing_columns(spark):
    with pytest.raises(ValueError):
        bind_schema(spark.createDataFrame([("x",)], "a string"), CUSTOMERS)


def test_parquet_tables_found_by_export_name(odd):
    for name in EXPORT_NAMES.values():
        assert os.path.exists(os.path.join(odd, f"{name}.parquet"))


def test_rerun_replaces_never_appends(spark, sf0001, tmp_path):
    out = str(tmp_path / "order_fact")
    first = jobs.order_fact(spark, sf0001, output=out).count()
    again = jobs.order_fact(spark, sf0001, output=out).count()
    assert first == again > 0
    codecs = {f.name.split(".")[-2] for f in (tmp_path / "order_fact").iterdir() if f.name.endswith(".parquet")}
    assert codecs == {"gz"}
