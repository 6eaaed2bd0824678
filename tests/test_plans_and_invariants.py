"""Plan checks over every lazy job, and invariants that must hold on any data."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from marketlens.plans import facts, jobs
from marketlens.operators import reports
from marketlens.sources.tables import load_tables
from tests.conftest import assert_same_rows

# Jobs that land datasets or start streams are checked through their plans elsewhere.
WRITING = {"load_typed_tables", "typed_table_validation", "order_fact", "enriched_fact", "clean_order_detail",
           "review_key_rejects", "customer_table_roundtrip"}
LAZY_JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and n not in WRITING
                   and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_rows_or_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan, f"{name} plan has {node}"


def test_wide_table_plans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.seller_performance(facts.analysis_fact(load_tables(spark, sf0001))))
    assert "review_comment_message" not in plan and "product_width_cm" not in plan


@pytest.mark.parametrize("build", [facts.analysis_fact, facts.reporting_lines])
def test_order_lines_are_never_shuffled_by_zip(spark, sf0001, build):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps = _plan(build(load_tables(spark, sf0001))).split("\n\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_zip = [s for s in steps if "hashpartitioning(customer_zip" in s or "hashpartitioning(seller_zip" in s]
    assert len(by_zip) == 2 and not [s for s in by_zip if "order_id" in s]


def test_histogram_counts_add_up(spark, sf001):
    hist = jobs.histograms(spark, sf001)
    counts = {r.series: r.n for r in hist.groupBy("series").agg(F.sum("count").alias("n")).collect()}
    payments = spark.read.parquet(f"{sf001}/order_payments.parquet").where("payment_value IS NOT NULL").count()
    days = jobs.delivered_order_days(spark, sf001).where("day_to_deliver IS NOT NULL").count()
    assert counts["payment_value"] == payments and counts["delivery_days"] == days
    totals = facts.detail_order_totals(facts.keyed_order_detail(load_tables(spark, sf001), clean=False))
    known = totals.where("total_order_value IS NOT NULL").count()
    assert counts["order_total"] == known
    assert counts["order_total_trimmed"] == known - facts.outlier_orders(totals).count()


def test_outliers_and_kept_orders_partition_totals(spark, sf001):
    t = load_tables(spark, sf001)
    totals = facts.detail_order_totals(facts.keyed_order_detail(t, clean=False))
    outliers = facts.outlier_orders(totals)
    kept = totals.join(outliers.select("order_id"), "order_id", "left_anti")
    assert outliers.count() + kept.count() == totals.count()
    assert outliers.join(kept, "order_id").count() == 0


def test_repartitioning_changes_no_result(spark, sf001):
    t = load_tables(spark, sf001)
    shuffled = t.with_tables(**{n: t.raw(n).repartition(7) for n in ("orders", "items", "reviews", "payments")})
    for build in (reports.seller_performance, reports.product_metrics, reports.customer_spending):
        assert_same_rows(build(facts.analysis_fact(shuffled)).collect(), build(facts.analysis_fact(t)).collect())
