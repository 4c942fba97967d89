"""Physical plans: built-in expressions only, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from mercado.operators import kpis
from mercado.plans import jobs
from mercado.sources.tables import read_table

REPORTS = ["headline_kpis", "late_rate_by_state", "seller_scorecard", "delivery_delay_stats",
           "delay_histogram", "line_delay_box_by_score", "seller_history", "data_quality_audit",
           "customer_locations", "monthly_payment_revenue", "approx_delay_quantiles"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_state_filter_and_columns_reach_the_scan(spark, small_dir):
    out = tempfile.mkdtemp(prefix="features-")
    jobs.build_order_features(spark, small_dir, out)
    rows = read_table(spark, os.path.join(out, "features"))
    text = plan_text(kpis.state_dashboard(rows, "SP")["headline_kpis"])
    assert "EqualTo(customer_state,SP)" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("review_comment_message" not in line for line in read_schema)


def test_unused_tables_are_not_scanned(spark, small_dir):
    text = plan_text(jobs.monthly_order_volume(spark, small_dir))
    assert "shop_orders.parquet" in text
    assert "order_items.parquet" not in text


def test_small_lookups_are_broadcast_by_size(spark, small_dir):
    text = plan_text(jobs.customer_locations(spark, small_dir))
    assert "BroadcastHashJoin" in text


def test_large_lookups_fall_back_to_a_shuffle(spark, small_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan_text(jobs.customer_locations(spark, small_dir))
        assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
