"""Reports on five orders whose results were worked out by hand.

Ana (u1) buys in January and February, Bia (u3) in February and April, and u4's order is
canceled. The first order is two days early, the second three days late and the third on time.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercado.operators import delivery, geography, kpis, orders, payments, prepare, quality, reviews
from tests.builders import order, tables
from tests.compare import same_rows

NO_DATES = {"approved": None, "carrier": None, "delivered": None, "estimated": None}


@pytest.fixture(scope="module")
def t(spark):
    item = {"order_item_id": 1, "shipping_limit_date": "2018-01-02 00:00:00"}
    return tables(
        spark,
        shop_orders=[
            order("o1", "c1", purchase="2018-01-01 00:00:00", approved="2018-01-01 12:00:00", carrier="2018-01-03 00:00:00",
                  delivered="2018-01-05 00:00:00", estimated="2018-01-07 00:00:00"),
            order("o2", "c2", purchase="2018-02-01 00:00:00", approved="2018-02-01 06:00:00", carrier="2018-02-02 06:00:00",
                  delivered="2018-02-07 06:00:00", estimated="2018-02-04 06:00:00"),
            order("o3", "c3", purchase="2018-02-10 00:00:00", approved="2018-02-09 23:00:00", carrier="2018-02-11 23:00:00",
                  delivered="2018-02-12 23:00:00", estimated="2018-02-12 23:00:00"),
            order("o4", "c4", status="canceled", purchase="2018-03-01 00:00:00", **NO_DATES),
            order("o5", "c5", purchase="2018-04-01 00:00:00", approved="2018-04-01 01:00:00", carrier="2018-04-02 01:00:00",
                  delivered=None, estimated="2018-04-10 00:00:00")],
        shop_customers=[{"customer_id": c, "customer_unique_id": u, "customer_state": s, "customer_zip_code_prefix": z}
                        for c, u, s, z in [("c1", "u1", "SP", 100), ("c2", "u1", "SP", 100), ("c3", "u3", "RJ", 200),
                                           ("c4", "u4", None, 300), ("c5", "u3", "RJ", None)]],
        order_items=[{**item, "order_id": "o1", "seller_id": "s1", "product_id": "p1", "price": 10, "freight_value": 1},
                     {**item, "order_id": "o1", "order_item_id": 2, "seller_id": "s2", "product_id": "p2", "price": 20,
                      "freight_value": 2},
                     {**item, "order_id": "o2", "seller_id": "s1", "product_id": "p1", "price": 30, "freight_value": 3},
                     {**item, "order_id": "o3", "seller_id": "s2", "product_id": "p2", "price": 5, "freight_value": 0}],
        order_payments=[{"order_id": o, "payment_sequential": k, "payment_type": kind, "payment_installments": n, "payment_value": v}
                        for o, k, kind, n, v in [("o1", 1, "credit_card", 2, 33), ("o2", 1, "voucher", 1, 10),
                                                 ("o2", 2, "credit_card", 4, 23), ("o3", 1, "boleto", 1, 5),
                                                 ("o4", 1, "credit_card", 2, 7)]],
        # Made-up comments.
        order_reviews=[{"review_id": f"r{o}", "order_id": o, "review_score": s, "review_comment_message": m,
                        "review_creation_date": f"{day} 00:00:00"}
                       for o, s, m, day in [("o1", 5, "Muito bom", "2018-01-06"), ("o2", 1, "Não chegou, não", "2018-02-07"),
                                            ("o3", 2, None, "2018-02-15"), ("o4", None, "ok", "2018-03-05")]],
        products=[{"product_id": "p1", "product_category_name": "casa"}, {"product_id": "p2"}],
        sellers=[{"seller_id": "s1", "seller_state": "SP"}, {"seller_id": "s2", "seller_state": "MG"}],
        geolocation=[{"geolocation_zip_code_prefix": z, "geolocation_lat": lat, "geolocation_lng": lng, "geolocation_state": s}
                     for z, lat, lng, s in [(100, -23.0, -46.0, None), (100, -24.0, -47.0, "SP"), (200, 10.0, 20.0, None)]],
        category_translation=[{"product_category_name": "casa", "product_category_name_english": "home"}])


def _master(t):
    return prepare.with_delivery_delay(prepare.order_master(t))


def _locations(t):
    return geography.customer_locations(t["shop_customers"], t["geolocation"])


EXAMPLES = {
    "table_profile": (lambda t: quality.table_profile({"sellers": t["sellers"]}), [
        ("sellers", 2, 4, "seller_id", "string"), ("sellers", 2, 4, "seller_zip_code_prefix", "int"),
        ("sellers", 2, 4, "seller_city", "string"), ("sellers", 2, 4, "seller_state", "string")]),
    "null_audit": (lambda t: quality.null_audit({"shop_orders": t["shop_orders"]}), [
        ("shop_orders", "order_approved_at", 1, 20.0), ("shop_orders", "order_delivered_carrier_date", 1, 20.0),
        ("shop_orders", "order_delivered_customer_date", 2, 40.0), ("shop_orders", "order_estimated_delivery_date", 1, 20.0)]),
    "cleaning_diagnostics": (lambda t: quality.cleaning_diagnostics(t["shop_orders"]), [(1, 1)]),
    "validate_stages": (lambda t: quality.validate_stages(
        t["shop_orders"].union(t["shop_orders"].where("order_id in ('o1', 'o4')")),
        prepare.order_payment_totals(t["order_payments"]), t["order_items"]), [
            ("delivered_date_present", 0, True), ("estimated_date_present", 0, True), ("orders_unique", 1, False),
            ("payments_unique", 0, True), ("items_unique", 1, False)]),
    "master_null_profile": (lambda t: quality.master_null_profile(_master(t).select(
        "order_id", "review_comment_message", "product_weight_g")), [
            ("product_weight_g", 100.0), ("review_comment_message", 33.33)]),
    "zip_centroids": (lambda t: prepare.zip_centroids(t["geolocation"]), [(100, -23.5, -46.5, "SP"), (200, 10.0, 20.0, None)]),
    "approval_time_stats": (lambda t: orders.approval_time_stats(t["shop_orders"]), [
        (4, 270.0, 348.13790371058417, -60.0, 30.0, 210.0, 450.0, 720.0, 1)]),
    "delivery_delay_stats": (lambda t: delivery.delivery_delay_stats(prepare.delivery_lines(t)), [
        (4, -0.25, 2.362907813, -2.0, -2.0, -1.0, 0.75, 3.0)]),
    "review_score_counts": (lambda t: reviews.review_score_counts(t["order_reviews"]), [(1, 1), (2, 1), (5, 1)]),
    "line_score_by_lateness": (lambda t: reviews.line_score_by_lateness(t["order_reviews"], prepare.delivery_lines(t)), [
        (False, 4.0), (True, 1.0)]),
    "line_delay_box_by_score": (lambda t: reviews.line_delay_box_by_score(t["order_reviews"], prepare.delivery_lines(t)), [
        (1, 1, 3.0, 3.0, 3.0, 3.0, 3.0, 0), (2, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0), (5, 2, -2.0, -2.0, -2.0, -2.0, -2.0, 0)]),
    "review_lag_stats": (lambda t: reviews.review_lag_stats(t["order_reviews"], t["shop_orders"]), [
        (3, 0.6666666667, 1.5275252317, -1.0, 0.0, 1.0, 1.5, 2.0)]),
    "bad_comment_stats": (lambda t: reviews.bad_comment_stats(t["order_reviews"]), [(1, 7.5)]),
    "bad_review_words": (lambda t: reviews.bad_review_words(t["order_reviews"]), [
        ("muito", 0, 1, 0.0, 1 / 3), ("bom", 0, 1, 0.0, 1 / 3), ("não", 1, 0, 1.0, 1 / 3), ("chegou", 1, 0, 1.0, 1 / 3),
        ("ok", 0, 1, 0.0, 1 / 3)]),
    "payment_type_counts": (lambda t: payments.payment_type_counts(t["order_payments"]), [
        ("credit_card", 3), ("boleto", 1), ("voucher", 1)]),
    "installment_counts": (lambda t: payments.installment_counts(t["order_payments"]), [(2, 2), (4, 1)]),
    "average_installments": (lambda t: payments.average_installments(t["order_payments"]), [(8 / 3,)]),
    "zip_prefix_count": (lambda t: geography.zip_prefix_count(t["geolocation"]), [(2,)]),
    "customers_by_state": (lambda t: geography.customers_by_state(t["shop_customers"]), [("SP", 2, 0.4), ("RJ", 2, 0.4)]),
    "customer_locations": (lambda t: _locations(t).select("customer_id", "zip_prefix", "lat", "lng", "state"), [
        ("c1", 100, -23.5, -46.5, "SP"), ("c2", 100, -23.5, -46.5, "SP"), ("c3", 200, 10.0, 20.0, None),
        ("c4", None, None, None, None), ("c5", None, None, None, None)]),
    "customer_density_grid": (lambda t: geography.customer_density_grid(_locations(t)), [(-47, -93, 2), (20, 40, 1)]),
    "repeat_buyer_share": (lambda t: geography.repeat_buyer_share(
        t["shop_orders"], t["shop_customers"], prepare.order_payment_totals(t["order_payments"])), [
            ("SP", 1, 1, 1.0, 1.0), ("RJ", 1, 0, 0.0, 0.0)]),
    "buyer_cohort_retention": (lambda t: geography.buyer_cohort_retention(t["shop_orders"], t["shop_customers"]), [
        ("2018-01", 0, 1, 1, 1.0), ("2018-01", 1, 1, 1, 1.0), ("2018-02", 0, 1, 1, 1.0), ("2018-02", 2, 1, 1, 1.0),
        ("2018-03", 0, 1, 1, 1.0)]),
    "delivered_score_counts": (lambda t: kpis.delivered_score_counts(_master(t)), [(1, 1), (2, 1), (5, 1)]),
    "score_by_lateness": (lambda t: kpis.score_by_lateness(_master(t)), [(False, 3.5), (True, 1.0)]),
    "delivered_monthly_volume": (lambda t: kpis.delivered_monthly_volume(_master(t)), [("2018-01", 1), ("2018-02", 2)]),
    "seller_complaint_ranking": (lambda t: kpis.seller_complaint_ranking(_master(t), min_orders=1), [
        ("s2", 1.0, 1), ("s1", 0.5, 2)]),
    "category_performance": (lambda t: kpis.category_performance(_master(t)), [
        ("home", 2, 66.0, 0.5, 0.5, 3.0), ("unknown", 1, 5.0, 0.0, 1.0, 2.0)]),
    "seller_customer_state_matrix": (lambda t: kpis.seller_customer_state_matrix(_master(t)), [
        ("SP", "SP", 2, 0.5, 0.5), ("MG", "RJ", 1, 0.0, 0.0)]),
    "monthly_late_rate_by_state": (lambda t: kpis.monthly_late_rate_by_state(_master(t)), [
        ("SP", "2018-01", 1, 0.0), ("SP", "2018-02", 1, 1.0), ("RJ", "2018-02", 1, 0.0)]),
    "missing_keys": (lambda t: quality.missing_keys(t), [("shop_customers", "customer_zip_code_prefix", "geolocation", "300", 1)]),
    "broken_links": (lambda t: quality.broken_links(
        {**t, "sellers": t["sellers"].where("false")}, quality.missing_keys({**t, "sellers": t["sellers"].where("false")})), [
            ("shop_orders", "customer_id", "shop_customers", 5, 0, 0), ("order_items", "order_id", "shop_orders", 4, 0, 0),
            ("order_payments", "order_id", "shop_orders", 5, 0, 0), ("order_reviews", "order_id", "shop_orders", 4, 0, 0),
            ("order_items", "product_id", "products", 4, 0, 0), ("order_items", "seller_id", "sellers", 4, 4, 2),
            ("products", "product_category_name", "category_translation", 1, 0, 0),
            ("shop_customers", "customer_zip_code_prefix", "geolocation", 4, 1, 1),
            ("sellers", "seller_zip_code_prefix", "geolocation", 0, 0, 0)]),
    "late_handoffs_by_seller": (lambda t: delivery.late_handoffs_by_seller(prepare.delivery_lines(
        t, ["seller_id", "shipping_limit_date", "order_delivered_carrier_date", "is_late"])), [
            ("s1", 2, 2, 1, 1, 0, 0), ("s2", 2, 2, 0, 0, 0, 0)]),
    "delivery_by_distance": (lambda t: delivery.delivery_by_distance(
        prepare.delivery_lines(t, ["seller_id", "customer_id", "order_delivered_carrier_date", "order_delivered_customer_date",
                                   "freight_value", "is_late"]),
        t["sellers"].withColumn("seller_zip_code_prefix", F.expr("if(seller_id = 's1', 100, 200)")), t["shop_customers"],
        t["geolocation"]), [
            # s1 sends both orders within prefix 100; 200 lies some 8,100 km away.
            (0, 3, 1 / 3, 8 / 3, 4 / 3), (8000, 1, 0.0, 2.0, 2.0)]),
    "return_after_first_delivery": (lambda t: geography.return_after_first_delivery(
        t["shop_orders"], t["shop_customers"], t["order_reviews"], days=40), [
            # The first order came back within 40 days of 5 January; that of u3 did not until 24 March.
            (False, False, 1, 1, 1.0), (False, True, 1, 0, 0.0)]),
    "delivery_leg_stats": (lambda t: delivery.delivery_leg_stats(t["shop_orders"], t["shop_customers"]), [
        ("SP", 2, 0.375, 1.25, 3.5, 4.625, 0.5), ("RJ", 1, -1 / 24, 2.0, 1.0, 71 / 24, 0.0)]),
    "delivery_leg_quantiles": (lambda t: delivery.delivery_leg_quantiles(t["shop_orders"], t["shop_customers"]), [
        ("SP", "approval", 2, 0.3125, 0.375, 0.4375), ("SP", "handoff", 2, 1.125, 1.25, 1.375),
        ("SP", "transit", 2, 2.75, 3.5, 4.25), ("SP", "promised", 2, 3.9375, 4.625, 5.3125),
        ("SP", "delay", 2, -0.75, 0.5, 1.75), ("RJ", "approval", 1, *[-1 / 24] * 3), ("RJ", "handoff", 1, *[2.0] * 3),
        ("RJ", "transit", 1, *[1.0] * 3), ("RJ", "promised", 1, *[71 / 24] * 3), ("RJ", "delay", 1, *[0.0] * 3)]),
}


@pytest.mark.parametrize("report", EXAMPLES)
def test_report(t, report):
    run, expected = EXAMPLES[report]
    ok, why = same_rows([tuple(r) for r in run(t).collect()], expected)
    assert ok, why
