"""Payment reports over the raw payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions.expressions import money, month_key, sum_or_zero
from mercado.functions.stats import value_counts

CARD = "credit_card"


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per non-null type, most common first: ``payment_type, n``."""
    return value_counts(payments, "payment_type").orderBy(F.col("n").desc(), "payment_type")


def monthly_payment_revenue(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid value per purchase month, any order status: ``month, revenue``.

    Payments meet orders by ``order_id`` (inner); a repeated order row counts
    its payments again.
    """
    pairs = (payments.select("order_id", "payment_value")
             .join(orders.select("order_id", month_key("order_purchase_timestamp").alias("month")),
                   "order_id"))
    return (pairs.where(F.col("month").isNotNull()).groupBy("month")
            .agg(money(sum_or_zero("payment_value")).alias("revenue")))


def installment_counts(payments: DataFrame, payment_type: str = CARD) -> DataFrame:
    """Payments of one type per instalment count, ascending: ``payment_installments, n``."""
    return (value_counts(payments.where(F.col("payment_type") == payment_type),
                         "payment_installments")
            .orderBy("payment_installments"))


def average_installments(payments: DataFrame, payment_type: str = CARD) -> DataFrame:
    """One row, ``avg_installments``: mean instalments of one payment type."""
    return (payments.where(F.col("payment_type") == payment_type)
            .agg(F.avg("payment_installments").alias("avg_installments")))


def unreconciled_orders(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items' price and freight, by a cent or more.

    An order without items or without payments is listed too, with a null total. Sums are
    exact and orders of every status count.
    """
    due = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    difference = F.coalesce("paid_total", F.lit(0)) - F.coalesce("items_total", F.lit(0))
    status = orders.groupBy("order_id").agg(F.min("order_status").alias("order_status"))  # copies are equal
    return (due.join(paid, "order_id", "full").withColumn("difference", difference)
            .where("difference <> 0 or items_total is null or paid_total is null")
            .join(status, "order_id", "left")
            .select("order_id", "order_status", *(F.col(c).cast("double").alias(c)
                                                  for c in ("items_total", "paid_total", "difference"))))
