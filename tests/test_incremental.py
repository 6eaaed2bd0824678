"""The stored wide table equals the batch table after crashes, removed rows and rows that arrive in any order."""

from __future__ import annotations

import os
import shutil
from glob import glob

import pytest

from marketlens.operators.reports import monthly_sales
from marketlens.plans.facts import analysis_fact, lines_of, order_fact
from marketlens.schemas import EXPORT_NAMES
from marketlens.sources.tables import load_tables
from marketlens.streaming import arrivals, monthly
from marketlens.streaming.incremental import run_incremental_order_fact
from marketlens.streaming.monthly import run_stream_monthly_sales
from marketlens.streaming.upsert import order_bucket, read_wide_table, upsert_order_fact
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark):
    """A few orders of the export, with everything that belongs to them."""
    every = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    ids = every.items.select("order_id").distinct().orderBy("order_id").limit(12)
    few = {name: every.raw(name).join(ids, "order_id", "left_semi").select(*every.raw(name).columns).cache()
           for name in ("orders", "items", "reviews", "payments")}
    return every.with_tables(**few)


def test_merges_survive_a_lost_partition_and_removed_lines(spark, tables, tmp_path):
    path = str(tmp_path / "table")
    assert_same_rows(upsert_order_fact(tables, path, [tables.orders], 2).collect(), order_fact(tables).collect())

    # As after a crash between deleting a partition and putting its new files in place.
    shutil.rmtree(sorted(glob(f"{path}/*/order_bucket=*"))[0])
    nothing = tables.orders.limit(0)
    assert_same_rows(upsert_order_fact(tables, path, [nothing], 2).collect(), order_fact(tables).collect())

    gone = tables.items.select("order_id").orderBy("order_id").limit(1)
    left = tables.with_tables(items=tables.items.join(gone, "order_id", "left_anti").select(*tables.items.columns))
    merged = upsert_order_fact(left, path, [gone], 2)
    assert merged.join(gone, "order_id", "left_semi").isEmpty()
    assert_same_rows(merged.collect(), order_fact(left).collect())


def test_lines_before_orders_and_customers_last(spark, tables, tmp_path):
    landing, table, months = (str(tmp_path / name) for name in ("landing", "table", "months"))

    def arrive(names):
        for name in names:
            tables.raw(name).write.mode("append").parquet(os.path.join(landing, EXPORT_NAMES[name]))
        return (run_incremental_order_fact(spark, landing, table, f"{table}-progress", buckets=2),
                run_stream_monthly_sales(spark, landing, months, f"{months}-progress", buckets=2))

    for name in EXPORT_NAMES:
        tables.raw(name).limit(0).write.parquet(os.path.join(landing, EXPORT_NAMES[name]))
    for names in (["items", "reviews", "payments"], ["orders", "sellers", "products", "geolocation"]):
        rows, figures = arrive(names)
        assert rows.isEmpty() and figures.isEmpty()
    rows, figures = arrive(["customers", "translations"])
    assert_same_rows(rows.collect(), order_fact(tables).collect())
    assert_same_rows(figures.collect(), monthly_sales(analysis_fact(tables), by_year=True).collect())


def test_a_late_review_reads_only_the_buckets_of_its_order(spark, tables, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    late = tables.reviews.join(tables.orders, "order_id", "left_semi").select(*tables.reviews.columns).orderBy("order_id").limit(1).cache()
    first = tables.with_tables(reviews=tables.reviews.exceptAll(late))
    for name in EXPORT_NAMES:
        first.raw(name).write.parquet(os.path.join(landing, EXPORT_NAMES[name]))
    run_incremental_order_fact(spark, landing, table, f"{table}-progress", buckets=8)

    bucket = late.select(order_bucket("order_id", 8)).head()[0]
    others = [f for root in (table, f"{table}__rows") for f in glob(f"{root}/**/*.parquet", recursive=True)
              if "order_bucket=" in f and f"order_bucket={bucket}/" not in f]
    assert others
    contents = {f: open(f, "rb").read() for f in others}
    for f in others:  # deliberately broken for the test: reading any of them would fail
        os.remove(os.path.join(os.path.dirname(f), f".{os.path.basename(f)}.crc"))
        with open(f, "wb") as file:
            file.write(b"unreadable")
    late.write.mode("append").parquet(os.path.join(landing, EXPORT_NAMES["reviews"]))
    run_incremental_order_fact(spark, landing, table, f"{table}-progress", buckets=8)
    for f, data in contents.items():
        with open(f, "wb") as file:
            file.write(data)
    assert_same_rows(read_wide_table(spark, table).collect(), order_fact(tables).collect())


def test_month_figures_are_summed_over_lines_not_over_their_repeats(spark, tables, tmp_path, monkeypatch):
    landing, output = str(tmp_path / "landing"), str(tmp_path / "months")
    twice = tables.with_tables(payments=tables.payments.unionAll(tables.payments))
    for name in EXPORT_NAMES:
        twice.raw(name).write.parquet(os.path.join(landing, EXPORT_NAMES[name]))
    summed = []

    def counted(rows, **options):
        summed.append(rows.count())
        return monthly_sales(rows, **options)

    monkeypatch.setattr(monthly, "monthly_sales", counted)
    figures = run_stream_monthly_sales(spark, landing, output, f"{output}-progress", buckets=2)
    assert summed == [lines_of(twice).count()]
    assert_same_rows(figures.collect(), monthly_sales(analysis_fact(twice), by_year=True).collect())


def test_a_batch_lists_each_new_file_once_and_reads_it_whatever_its_name(spark, tables, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    for name in EXPORT_NAMES:
        tables.raw(name).coalesce(1).write.parquet(os.path.join(landing, EXPORT_NAMES[name]))
    lines = os.path.join(landing, EXPORT_NAMES["items"])
    os.rename(glob(f"{lines}/*.parquet")[0], f"{lines}/lines [1] {{a}} 50%25.parquet")
    listed = []
    (arrivals._arriving(spark, landing, None).writeStream.foreachBatch(lambda batch, _: listed.extend(batch.collect()))
     .option("checkpointLocation", str(tmp_path / "listing")).trigger(availableNow=True).start().awaitTermination())
    assert sorted(row[0] for row in listed) == sorted(EXPORT_NAMES)
    rows = run_incremental_order_fact(spark, landing, table, f"{table}-progress", buckets=2)
    assert_same_rows(rows.collect(), order_fact(tables).collect())
