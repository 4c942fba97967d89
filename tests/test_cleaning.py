"""Which orders count as delivered, and how items and payments are summed up per order."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mercado.operators import kpis, models, prepare
from mercado.plans import jobs
from mercado.sources.tables import read_csv_tables
from tests.builders import order, table


def test_delivered_orders_need_the_exact_status_and_both_dates(spark):
    orders = table(spark, "shop_orders", [
        order("late", delivered="2018-01-20 08:00:00"), order("late", delivered="2018-01-20 08:00:00"),
        order("shipped", status="shipped"), order("spaced", status="delivered "), order("capital", status="Delivered"),
        order("lost", delivered=None), order("no promise", estimated=None), order("unapproved", approved=None)])
    kept = [r.order_id for r in prepare.delivered_orders(orders).collect()]
    assert sorted(kept) == ["late", "late", "unapproved"]  # copies are not merged here


def test_payment_totals_follow_input_order_not_amounts(spark):
    paid = table(spark, "order_payments", [
        {"order_id": "x", "payment_sequential": 2, "payment_type": "boleto", "payment_value": "0.10",
         "payment_installments": 1},
        {"order_id": "x", "payment_sequential": 1, "payment_type": "voucher", "payment_value": "7.20",
         "payment_installments": 8},
        {"order_id": "x", "payment_sequential": 3, "payment_type": "voucher", "payment_value": "0.20",
         "payment_installments": 0},
        {"order_id": "free", "payment_sequential": 1, "payment_type": None, "payment_value": 0,
         "payment_installments": 1}])
    found = {r.order_id: r for r in prepare.order_payment_totals(paid.repartition(3)).collect()}
    assert found["x"].asDict() == {"order_id": "x", "payment_value": 7.5, "payment_installments": 8,
                                   "payment_type": "boleto", "n_payment_types": 2}
    assert (found["free"].payment_value, found["free"].payment_type, found["free"].n_payment_types) == (0.0, None, 0)


def test_first_values_are_chosen_per_column(spark):
    items = table(spark, "order_items", [
        {"order_id": "o", "order_item_id": 1, "seller_id": None, "product_id": "p1",
         "price": 1, "freight_value": 0},
        {"order_id": "o", "order_item_id": 2, "seller_id": "s2", "product_id": None,
         "price": 1, "freight_value": 0},
        {"order_id": "o", "order_item_id": 3, "seller_id": "s3", "product_id": "p3",
         "price": 1, "freight_value": 0},
    ])
    row = prepare.order_item_totals(items.repartition(3)).first()
    assert (row.seller_id, row.product_id) == ("s2", "p1")


def test_equal_revenues_rank_by_seller(spark):
    rows = spark.createDataFrame([("b", 0.6), ("c", 0.1), ("c", 0.2), ("c", 0.3), ("a", 0.6)],
                                 "seller_id string, payment_value double")
    assert [r.seller_id for r in kpis.top_revenue_sellers(rows).collect()] == ["a", "b", "c"]


def test_reports_see_files_that_arrive_later(spark, tmp_path):
    path = str(tmp_path / "shop_orders.parquet")
    table(spark, "shop_orders", [order("a")]).drop("source_ordinal").write.parquet(path)
    first = [r.asDict() for r in jobs.order_status_counts(spark, str(tmp_path)).collect()]
    table(spark, "shop_orders", [order("b")]).drop("source_ordinal").write.mode("append").parquet(path)
    second = [r.asDict() for r in jobs.order_status_counts(spark, str(tmp_path)).collect()]
    assert 1 in first[0].values() and 2 in second[0].values()


@pytest.mark.parametrize("row", ["o,1,credit_card,3.7,10.00", "o,1,credit_card,3,12.345", "o,1,credit,card,3,10.00"])
def test_values_that_do_not_fit_fail_the_load(spark, tmp_path, row):
    path = tmp_path / "payments.csv"
    path.write_text("order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
                    "p,1,voucher,1,10.50\n" + row + "\n")
    with pytest.raises(Exception, match="(?i)fit|malformed|cast"):
        read_csv_tables(spark, {"order_payments": str(path)})["order_payments"].collect()


def test_fitting_values_are_loaded(spark, tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text("order_id,payment_sequential,payment_type,payment_installments,payment_value\np,1,voucher,1,10.5\n")
    row = read_csv_tables(spark, {"order_payments": str(path)})["order_payments"].first()
    assert (row.payment_installments, row.payment_value) == (1, Decimal("10.50"))


def test_late_drivers_take_any_number_of_states(spark, medium_dir, tmp_path):
    features = jobs.build_order_features(spark, medium_dir, str(tmp_path / "tables"))
    many = features.selectExpr("*", "concat('S', pmod(hash(order_id), 70)) as state").drop(
        "customer_state").withColumnRenamed("state", "customer_state")
    ranked = models.late_delivery_drivers(spark, many, str(tmp_path / "forest")).collect()
    assert sum(r.importance for r in ranked) == pytest.approx(1)
