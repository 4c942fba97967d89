"""Orders still under way: which they are, what is known of them, and their risk of lateness."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mercado.operators import features, prepare
from mercado.plans import jobs
from tests.builders import order, tables


def test_open_orders_have_their_sellers_record(spark):
    item = {"order_item_id": 1, "seller_id": "s1", "price": 10, "freight_value": 1}
    under_way = order("open", status="shipped", purchase="2018-02-01 10:00:00", delivered=None)
    rows = tables(
        spark,
        shop_orders=[
            order("late", delivered="2018-01-20 10:00:00"), order("in time"),
            order("too new", delivered="2018-02-01 10:00:00"),  # delivered at the very purchase: not before it
            under_way, under_way,
            order("bare", status="created", purchase=None, approved=None, carrier=None, delivered=None, estimated=None),
            order("arrived", status="shipped"), order("other", status="Shipped", delivered=None),
            order("gone", status="canceled", delivered=None)],
        order_items=[{**item, "order_id": o} for o in ("late", "in time", "too new", "open")],
        order_reviews=[{"review_id": r, "order_id": "open", "review_score": 1} for r in ("r1", "r2")])
    found = {r.order_id: r for r in features.open_order_features(rows, prepare.order_master(rows)).collect()}
    assert set(found) == {"open", "bare"}
    assert (found["open"].seller_prior_orders, found["open"].seller_late_rate) == (2, 0.5)
    assert found["open"].approval_minutes < 0 and found["open"].purchase_hour == 10
    assert found["bare"].seller_id is None and found["bare"].seller_prior_orders == 0


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_short_promises_are_riskier(spark, source):
    out = tempfile.mkdtemp(prefix="risk-")
    found = jobs.open_order_late_risk(spark, source, out_dir=out).cache()
    assert found.count() == found.select("order_id").distinct().count() > 0
    assert found.where("late_probability is null or late_probability not between 0 and 1").isEmpty()
    promised = spark.read.parquet(f"{source}/shop_orders.parquet").select(
        "order_id", F.date_diff("order_estimated_delivery_date", "order_purchase_timestamp").alias("days")).distinct()
    short, long = (found.join(promised, "order_id").where(w).agg(F.avg("late_probability")).first()[0]
                   for w in ("days < 15", "days > 30"))
    assert short > long
    again = jobs.open_order_late_risk(spark, source, model_path=f"{out}/late_risk_forest")
    assert again.exceptAll(found).isEmpty()
