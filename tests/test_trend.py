"""Late rates over time and unreconciled orders, with results worked out by hand."""

from mercado.operators import delivery, payments
from tests.builders import order, table


def test_late_rates_stand_beside_the_earlier_record(spark):
    months = {"2018-01-05": (1, 4), "2018-03-05": (3, 6), "2018-04-05": (10, 10)}
    rows = [("s", f"{day} 10:00:00", k < late) for day, (late, n) in months.items() for k in range(n)]
    rows += [("few", "2018-01-01 10:00:00", True)] * 19 + [(None, "2018-01-01 10:00:00", True)] * 30
    lines = spark.createDataFrame(rows, "seller_id string, at string, is_late boolean").selectExpr(
        "seller_id", "cast(at as timestamp_ntz) as order_purchase_timestamp", "is_late")
    found = delivery.seller_late_rate_trend(lines).orderBy("month").collect()
    assert [tuple(r) for r in found] == [("s", "2018-01", 4, 0.25, None), ("s", "2018-03", 6, 0.5, 0.25),
                                         ("s", "2018-04", 10, 1.0, 0.4)]


def test_a_cent_makes_an_order_unreconciled(spark):
    def item(name, price, freight=0):
        return {"order_id": name, "order_item_id": 1, "price": price, "freight_value": freight}

    def paid(name, *values):
        return [{"order_id": name, "payment_sequential": i, "payment_value": v} for i, v in enumerate(values)]
    items = table(spark, "order_items", [item("even", "10.10", "0.20"), item("cent", "5.00"), item("unpaid", "1.00")])
    payed = table(spark, "order_payments", [*paid("even", "10.00", "0.30"), *paid("cent", "4.99"),
                                            *paid("no items", "50.00")])
    orders = table(spark, "shop_orders", [order("no items", status="canceled")] * 2 + [order("cent")])
    found = {r.order_id: tuple(r)[1:] for r in payments.unreconciled_orders(items, payed, orders).collect()}
    assert found == {"cent": ("delivered", 5.0, 4.99, -0.01), "unpaid": (None, 1.0, None, -1.0),
                     "no items": ("canceled", None, 50.0, 50.0)}
