"""Semantic rules, each on a few rows built for the case (odd rows included)."""

from __future__ import annotations

import pytest

from mercado.functions.expressions import round_half_even
from mercado.functions.stats import box_stats, histogram, summary_stats
from mercado.operators import delivery, kpis, orders, payments, prepare, quality
from tests.builders import order, table, tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_days_are_floored(spark):
    est = "2018-01-10 00:00:00"
    delivered = ["2018-01-08 23:00:00", "2018-01-09 23:00:00", "2018-01-10 00:00:00",
                 "2018-01-10 23:00:00", "2018-01-11 00:00:00"]
    t = table(spark, "shop_orders", [order(f"o{i}", delivered=d, estimated=est)
                                     for i, d in enumerate(delivered)])
    out = prepare.with_delivery_delay(t).orderBy("order_id")
    assert [r.delivery_delay_days for r in out.collect()] == [-2, -1, 0, 0, 1]
    assert [r.is_late for r in out.collect()] == [False, False, False, False, True]


def test_unknown_delay_is_on_time_and_counted(spark):
    t = tables(spark, shop_orders=[
        order("late", delivered="2018-01-13 00:00:00", estimated="2018-01-12 00:00:00"),
        order("unknown", delivered=None),
        order("early", delivered="2018-01-10 00:00:00", estimated="2018-01-12 00:00:00"),
    ])
    lines = prepare.delivery_lines(t)
    assert lines.count() == 3
    assert delivery.late_delivery_rate(lines).first()[0] == pytest.approx(1 / 3)


def test_unreviewed_orders_leave_the_bad_review_rate(spark):
    t = tables(spark, shop_orders=[order("bad"), order("good"), order("silent")],
               order_reviews=[
                   {"review_id": "r1", "order_id": "bad", "review_score": 1},
                   {"review_id": "r2", "order_id": "good", "review_score": 5}])
    rows = prepare.with_delivery_delay(prepare.order_master(t))
    k = kpis.headline_kpis(rows).first()
    assert k.total_orders == 3
    assert k.bad_review_rate == pytest.approx(0.5)


def test_null_score_review_is_not_bad(spark):
    t = tables(spark, shop_orders=[order("o")],
               order_reviews=[{"review_id": "r", "order_id": "o", "review_score": None}])
    row = prepare.order_master(t).first()
    assert row.is_bad_review is False


def test_first_payment_type_follows_input_order(spark):
    p = table(spark, "order_payments", [
        {"order_id": "o", "payment_sequential": 3, "payment_type": None, "payment_value": 0},
        {"order_id": "o", "payment_sequential": 2, "payment_type": "voucher",
         "payment_value": 5.00},
        {"order_id": "o", "payment_sequential": 1, "payment_type": "credit_card",
         "payment_value": 90.00},
    ])
    row = prepare.order_payment_totals(p.repartition(3)).first()
    assert (row.payment_value, row.payment_type, row.n_payment_types) == (95.0, "voucher", 2)


def test_sum_of_nulls_is_zero_and_null_keys_vanish(spark):
    p = table(spark, "order_payments", [
        {"order_id": "a", "payment_value": None},
        {"order_id": "a", "payment_value": 2},
        {"order_id": "b", "payment_value": None},
        {"order_id": None, "payment_value": 5},
    ])
    out = dict((r.order_id, r.payment_value) for r in prepare.order_payment_totals(p).collect())
    assert out == {"a": 2.0, "b": 0.0}


def test_summary_is_exact(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,), (None,)], "v int")
    s = summary_stats(df, "v").first()
    assert s["count"] == 4
    assert s["mean"] == pytest.approx(4.25)
    assert s["std"] == pytest.approx(4.031129, abs=1e-6)
    assert (s["p25"], s["p50"], s["p75"]) == (1.75, 3.0, 5.5)
    assert (s["min"], s["max"]) == (1.0, 10.0)


def test_rankings_break_ties_by_id_and_put_nulls_last(spark):
    card = spark.createDataFrame(
        [("a", 1.0, 0.0, 20, 1.0), ("b", 3.0, 0.0, 20, 1.0), ("c", 3.0, 0.0, 20, 1.0),
         ("d", None, 0.0, 20, 1.0)],
        "seller_id string, avg_score double, late_rate double, order_count long, revenue double")
    assert [r.seller_id for r in kpis.best_rated_sellers(card).collect()] == ["b", "c", "a", "d"]
    assert [r.seller_id for r in kpis.worst_rated_sellers(card).collect()] == ["a", "b", "c", "d"]


def test_histogram_drops_nulls_before_clipping(spark):
    df = spark.createDataFrame([(-40,), (None,), (70,)], "d long")
    out = histogram(df, "d", 90, (-30, 60)).collect()
    assert sum(r.n for r in out) == 2
    assert out[0].lower == -30.0 and out[-1].upper == 60.0
    assert out[0].n == 1 and out[-1].n == 1


def test_histogram_bins_span_the_range(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (4,)], "d long")
    assert [r.n for r in histogram(df, "d", 4).orderBy("bin").collect()] == [1, 1, 1, 1]
    const = spark.createDataFrame([(3,), (3,)], "d long")
    out = histogram(const, "d", 4).orderBy("bin").collect()
    assert [r.n for r in out] == [0, 0, 2, 0]
    assert (out[0].lower, out[-1].upper) == (2.5, 3.5)


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,)], "d long")
    assert histogram(df, "d", 90, (-30, 60)).count() == 0


def test_duplicates_are_surplus_rows_with_null_as_one_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("a",)], "k string")
    assert quality.duplicate_count(df, "k").first()[0] == 3


def test_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01]


def test_wall_clock_hour_ignores_zones(spark):
    # 00:30 on a day whose midnight is skipped by daylight saving in Sao Paulo.
    t = table(spark, "shop_orders", [order("o", purchase="2017-10-15 00:30:00")])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert _rows(orders.orders_by_hour(t)) == [(0, 1)]
        assert _rows(orders.monthly_order_volume(t)) == [("2017-10", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_weekdays_always_seven_rows(spark):
    t = table(spark, "shop_orders", [order("o", purchase="2018-01-01 10:00:00")])  # a Monday
    out = _rows(orders.orders_by_weekday(t))
    assert [r[1] for r in out] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                   "Saturday", "Sunday"]
    assert out[0][2] == 1 and all(r[2] is None for r in out[1:])


def test_item_grain_and_order_grain_differ(spark):
    late = dict(delivered="2018-01-13 00:00:00", estimated="2018-01-12 00:00:00")
    t = tables(
        spark,
        shop_orders=[order("late", "c1", **late), order("ontime", "c2")],
        shop_customers=[{"customer_id": "c1", "customer_state": "SP"},
                        {"customer_id": "c2", "customer_state": "SP"}],
        order_items=[{"order_id": "late", "order_item_id": i, "seller_id": "s",
                      "product_id": "p", "price": 1, "freight_value": 0} for i in (1, 2, 3)]
        + [{"order_id": "ontime", "order_item_id": 1, "seller_id": "s", "product_id": "p",
            "price": 1, "freight_value": 0}])
    lines = prepare.delivery_lines(t)
    assert _rows(delivery.line_late_rate_by_state(lines)) == [("SP", 0.75, 4)]
    rows = prepare.with_delivery_delay(prepare.order_master(t))
    assert _rows(kpis.late_rate_by_state(rows)) == [("SP", 0.5, 2, 0.5)]


def test_review_fan_out_counts_revenue_twice_only_in_the_master(spark):
    t = tables(spark, shop_orders=[order("o", purchase="2018-03-05 10:00:00")],
               order_payments=[{"order_id": "o", "payment_sequential": 1,
                                "payment_type": "boleto", "payment_value": 100.00}],
               order_reviews=[{"review_id": "r1", "order_id": "o", "review_score": 5},
                              {"review_id": "r2", "order_id": "o", "review_score": 4}])
    rows = prepare.with_delivery_delay(prepare.order_master(t))
    assert rows.count() == 2
    assert _rows(kpis.monthly_kpis(rows)) == [("2018-03", 200.0, 2)]
    assert _rows(payments.monthly_payment_revenue(t["order_payments"], t["shop_orders"])) == \
        [("2018-03", 100.0)]


def test_minimum_volume_is_inclusive(spark):
    orders_ = [order(f"x{i}") for i in range(19)] + [order(f"y{i}") for i in range(20)]
    items = ([{"order_id": f"x{i}", "order_item_id": 1, "seller_id": "s19", "product_id": "p",
               "price": 1, "freight_value": 0} for i in range(19)]
             + [{"order_id": f"y{i}", "order_item_id": 1, "seller_id": "s20", "product_id": "p",
                 "price": 1, "freight_value": 0} for i in range(20)])
    t = tables(spark, shop_orders=orders_, order_items=items)
    lines = prepare.delivery_lines(t)
    assert [r.seller_id for r in delivery.most_late_sellers(lines).collect()] == ["s20"]
    rows = prepare.with_delivery_delay(prepare.order_master(t))
    assert [r.seller_id for r in kpis.seller_scorecard(rows).collect()] == ["s20"]


def test_category_labels(spark):
    t = tables(
        spark,
        shop_orders=[order("a"), order("b"), order("c")],
        order_items=[
            {"order_id": "a", "order_item_id": 1, "seller_id": "s", "product_id": "p_null",
             "price": 1, "freight_value": 0},
            {"order_id": "b", "order_item_id": 1, "seller_id": "s", "product_id": "p_new",
             "price": 1, "freight_value": 0},
            {"order_id": "c", "order_item_id": 1, "seller_id": "s", "product_id": "p_gone",
             "price": 1, "freight_value": 0}],
        products=[{"product_id": "p_null", "product_category_name": None},
                  {"product_id": "p_new", "product_category_name": "sem_traducao"}],
        category_translation=[{"product_category_name": "casa",
                               "product_category_name_english": "home"}])
    out = dict((r.order_id, r.product_category_name_english)
               for r in prepare.order_master(t).collect())
    assert out == {"a": "unknown", "b": "unknown", "c": None}


def test_null_keys_match_nothing(spark):
    t = tables(spark, shop_orders=[order("o")],
               sellers=[{"seller_id": None, "seller_state": "SP", "seller_zip_code_prefix": 1}])
    row = prepare.order_master(t).first()
    assert row.seller_id is None and row.seller_state is None


def test_empty_state_gives_zero_count_and_null_rates(spark):
    t = tables(spark, shop_orders=[order("o", "c")],
               shop_customers=[{"customer_id": "c", "customer_state": "SP"}])
    rows = prepare.with_delivery_delay(prepare.order_master(t))
    panels = kpis.state_dashboard(rows, "XX")
    k = panels["headline_kpis"].first()
    assert k.total_orders == 0
    assert k.otif_rate is None and k.bad_review_rate is None and k.avg_review_score is None
    assert panels["late_rate_by_state"].count() == 0


def test_box_whiskers_stop_at_the_fences(spark):
    df = spark.createDataFrame([(5, v) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]] + [(None, 3)],
                               "review_score int, delivery_delay_days long")
    row = box_stats(df, "review_score", "delivery_delay_days").first()
    assert (row.n, row.q1, row.median, row.q3) == (9, 3.0, 5.0, 7.0)
    assert (row.whisker_low, row.whisker_high, row.n_outliers) == (1.0, 8.0, 1)
