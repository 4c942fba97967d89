"""Properties that hold on any input, checked on the tables with deliberate oddities."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from mercado.operators import delivery, geography, prepare, reviews
from mercado.plans import jobs


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_first_values_survive_repartitioning(spark, odd_dir):
    items = jobs._tables(spark, odd_dir, ["order_items"])["order_items"]
    a = sorted(map(tuple, prepare.order_item_totals(items).collect()))
    b = sorted(map(tuple, prepare.order_item_totals(items.repartition(7, "seller_id")).collect()))
    assert a == b


def test_item_totals_conserve_money(spark, odd_dir):
    items = jobs._tables(spark, odd_dir, ["order_items"])["order_items"]
    totals = prepare.order_item_totals(items).agg(F.sum("total_price")).first()[0]
    raw = items.where("order_id IS NOT NULL").agg(F.sum("price")).first()[0]
    assert totals == pytest.approx(float(raw))


def test_histogram_counts_every_known_delay(spark, odd_dir):
    lines = jobs.delivery_lines(spark, odd_dir)
    hist = delivery.delay_histogram(lines)
    assert hist.agg(F.sum("n")).first()[0] == lines.where("delivery_delay_days IS NOT NULL").count()


def test_master_has_one_row_per_review_of_each_cleaned_row(spark, odd_dir):
    t = jobs._tables(spark, odd_dir)
    cleaned = prepare.delivered_orders(t["shop_orders"])
    per_order = (t["order_reviews"].groupBy("order_id").agg(F.count(F.lit(1)).alias("r")))
    expected = (cleaned.join(per_order, "order_id", "left")
                .agg(F.sum(F.greatest(F.coalesce("r", F.lit(0)), F.lit(1)))).first()[0])
    assert prepare.order_master(t).count() == expected


def test_approximate_quantiles_within_rank_error(spark, odd_dir):
    lines = jobs.delivery_lines(spark, odd_dir)
    approx = {r.customer_state: r for r in delivery.approx_delay_quantiles(lines).collect()}
    values = {}
    for r in lines.where("customer_state IS NOT NULL AND delivery_delay_days IS NOT NULL") \
            .select("customer_state", "delivery_delay_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[state].n == n
        for q, got in ((0.5, approx[state].p50), (0.9, approx[state].p90),
                       (0.99, approx[state].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_buyers_within_five_percent(spark, odd_dir):
    customers = jobs._tables(spark, odd_dir, ["shop_customers"])["shop_customers"]
    approx = geography.approx_distinct_buyers_by_state(customers)
    exact = (customers.where("customer_state IS NOT NULL").groupBy("customer_state")
             .agg(F.count_distinct("customer_unique_id").alias("exact")))
    for r in approx.join(exact, "customer_state").collect():
        assert abs(r.distinct_buyers - r.exact) <= 0.05 * r.exact


def test_comment_sample_is_reproducible_and_drawn_from_candidates(spark, odd_dir):
    t = jobs._tables(spark, odd_dir, ["order_reviews"])["order_reviews"]
    first = reviews.bad_comment_sample(t).collect()
    assert first == reviews.bad_comment_sample(t).collect()
    candidates = {(r.order_id, r.review_comment_message) for r in
                  t.where("review_score <= 2 AND review_comment_message IS NOT NULL").collect()}
    assert len(first) == min(5, len(candidates)) or len(first) == 5
    assert all((r.order_id, r.review_comment_message) in candidates for r in first)
    other = reviews.bad_comment_sample(t, seed=7).collect()
    assert len(other) == len(first)
