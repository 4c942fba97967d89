"""Cleaning, collapsing and joining the raw tables.

The order master has one row per delivered order and review: cleaned orders
are joined to their customer, per-order item and payment totals, every review
of the order, the first item's seller and product, and the customer's zip
centroid. All joins are left outer and null keys match nothing.

Plan notes. The three ``order_id`` joins are written next to each other so
they share one hash partitioning on ``order_id``. Item and payment totals are
aggregated before the join, with map-side partial aggregation, so a hot order
or seller never reaches a reducer as raw rows. No broadcast is forced: each
lookup (customers, sellers, products, categories, zip centroids) is broadcast
by Spark only when its measured size is under the broadcast threshold, checked
when planning and again at run time by adaptive execution; larger lookups are
shuffled, and adaptive execution splits the partition of a hot seller or zip
prefix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions.expressions import (
    first_in_order,
    floored_days,
    known_true,
    money,
    sum_or_zero,
)
from mercado.sources.schemas import ORDER_TIMES, ORDINAL

DELIVERED = "delivered"

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIMES]

MASTER_COLUMNS = [
    *ORDER_COLUMNS,
    "customer_state", "customer_city", "customer_zip_code_prefix",
    "n_items", "total_price", "total_freight", "seller_id", "product_id",
    "payment_value", "payment_installments", "payment_type", "n_payment_types",
    "review_score", "review_comment_message", "is_bad_review",
    "seller_state", "seller_zip_code_prefix",
    "product_category_name_english", "product_weight_g",
    "customer_lat", "customer_lng",
]

DELIVERY_LINE_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "seller_id", "shipping_limit_date", "seller_state",
    "customer_state", "delivery_delay_days", "is_late",
]


def delivered_status(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered`` (case and spaces count)."""
    return orders.where(F.col("order_status") == F.lit(DELIVERED))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with both the actual and the estimated delivery date.

    Repeated rows are kept; this step filters and does not deduplicate.
    """
    return (delivered_status(orders)
            .where(F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_estimated_delivery_date").isNotNull()))


def translated_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with their English category; a null or untranslated category is ``unknown``.

    Output: ``product_id, product_category_name, product_category_name_english,
    product_weight_g``. Matching is exact. The translation table has one row per
    category; Spark broadcasts it when its measured size allows.
    """
    names = category_translation.select("product_category_name", "product_category_name_english")
    return (products.select(
                "product_id",
                F.coalesce(F.col("product_category_name"), F.lit("unknown"))
                .alias("product_category_name"),
                "product_weight_g")
            .join(names, "product_category_name", "left")
            .select("product_id", "product_category_name",
                    F.coalesce(F.col("product_category_name_english"), F.lit("unknown"))
                    .alias("product_category_name_english"),
                    "product_weight_g"))


def zip_centroids(geolocation: DataFrame, order_by: str = ORDINAL) -> DataFrame:
    """Mean coordinate and first non-null state per zip prefix.

    Output: ``zip_prefix, lat, lng, state``. Every sample counts, exact copies
    and far-off points included. Partial aggregation collapses a hot prefix on
    the map side.
    """
    return (geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"),
                 F.avg("geolocation_lng").alias("lng"),
                 first_in_order("geolocation_state", order_by).alias("state")))


def order_payment_totals(payments: DataFrame, order_by: str = ORDINAL) -> DataFrame:
    """One row per order: summed value, most instalments, first type, distinct types.

    Output: ``order_id, payment_value, payment_installments, payment_type,
    n_payment_types``. The first type follows input order, not the payment
    sequence number.
    """
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(money(sum_or_zero("payment_value")).alias("payment_value"),
                 F.max("payment_installments").alias("payment_installments"),
                 first_in_order("payment_type", order_by).alias("payment_type"),
                 F.size(F.collect_set("payment_type")).cast("bigint").alias("n_payment_types")))


def order_item_totals(items: DataFrame, order_by: str = ORDINAL) -> DataFrame:
    """One row per order: item count, price and freight totals, first seller and product.

    Output: ``order_id, n_items, total_price, total_freight, seller_id,
    product_id``. Seller and product are each the first non-null value in input
    order, chosen independently.
    """
    return (items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count("order_item_id").alias("n_items"),
                 money(sum_or_zero("price")).alias("total_price"),
                 money(sum_or_zero("freight_value")).alias("total_freight"),
                 first_in_order("seller_id", order_by).alias("seller_id"),
                 first_in_order("product_id", order_by).alias("product_id")))


def label_reviews(reviews: DataFrame, max_bad: int = 2) -> DataFrame:
    """Add ``is_bad_review``: score at most ``max_bad``; a null score is not bad."""
    return reviews.withColumn("is_bad_review", known_true(F.col("review_score") <= max_bad))


def with_delivery_delay(df: DataFrame) -> DataFrame:
    """Add ``delivery_delay_days`` (floored days late) and ``is_late`` (delay above 0)."""
    delay = floored_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return (df.withColumn("delivery_delay_days", delay)
            .withColumn("is_late", known_true(F.col("delivery_delay_days") > 0)))


def order_master(tables: dict[str, DataFrame], item_totals: DataFrame | None = None,
                 payment_totals: DataFrame | None = None,
                 columns: Iterable[str] = MASTER_COLUMNS, orders: DataFrame | None = None) -> DataFrame:
    """The order-level analysis table, of 29 columns (``MASTER_COLUMNS``) or those asked for.

    One row per cleaned order and review; an order without reviews appears
    once. The whole order's money and review go with the seller and product of
    its first item. Lookup keys are unique, so a table that gives none of
    ``columns`` is not joined. Per-order totals already computed (and perhaps
    persisted) by the caller can be passed in instead of being aggregated again,
    and so can other ``orders`` than the cleaned delivered ones.
    """
    columns = list(columns)
    needed = set(columns)

    def lookup(name: str, key: str, *given: str) -> DataFrame | None:
        return tables[name].select(key, *given) if needed & set(given) else None

    def products() -> DataFrame | None:
        given = ["product_category_name_english", "product_weight_g"]
        if not needed & set(given):
            return None
        return translated_products(tables["products"], tables["category_translation"]).select("product_id", *given)

    def centroids() -> DataFrame | None:
        if not needed & {"customer_lat", "customer_lng"}:
            return None
        return zip_centroids(tables["geolocation"]).select(
            F.col("zip_prefix").alias("customer_zip_code_prefix"),
            F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))

    joins = [("product_id", products()), ("customer_zip_code_prefix", centroids()),
             ("seller_id", lookup("sellers", "seller_id", "seller_state", "seller_zip_code_prefix"))]
    needed |= {key for key, table in joins if table is not None}
    joins.insert(0, ("customer_id", lookup("shop_customers", "customer_id", "customer_state", "customer_city",
                                           "customer_zip_code_prefix")))
    master = (delivered_orders(tables["shop_orders"]) if orders is None else orders).select(*ORDER_COLUMNS)
    if needed & {"n_items", "total_price", "total_freight", "seller_id", "product_id"}:
        items = item_totals if item_totals is not None else order_item_totals(tables["order_items"])
        master = master.join(items, "order_id", "left")
    if needed & {"payment_value", "payment_installments", "payment_type", "n_payment_types"}:
        payments = payment_totals if payment_totals is not None else \
            order_payment_totals(tables["order_payments"])
        master = master.join(payments, "order_id", "left")
    reviews = (label_reviews(tables["order_reviews"])
               .select("order_id", "review_score", "review_comment_message", "is_bad_review"))
    master = master.join(reviews, "order_id", "left")
    for key, table in joins:
        if table is not None:
            master = master.join(table, key, "left")
    return master.select(*columns)


def delivery_lines(tables: dict[str, DataFrame],
                   columns: Iterable[str] = DELIVERY_LINE_COLUMNS) -> DataFrame:
    """Delivered-status orders at item grain with the delivery delay and the columns asked for.

    Besides ``DELIVERY_LINE_COLUMNS`` there are ``order_delivered_carrier_date`` and ``freight_value``.

    Null dates are kept (their delay is null and they count as not late) and
    an order without items gives one row with null item columns. Sellers and
    customers are joined only for their states.
    """
    columns = list(columns)
    orders = delivered_status(tables["shop_orders"]).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    lines = orders.join(tables["order_items"].select("order_id", "seller_id", "shipping_limit_date", "freight_value"),
                        "order_id", "left")
    if "seller_state" in columns:
        lines = lines.join(tables["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
    if "customer_state" in columns:
        lines = lines.join(tables["shop_customers"].select("customer_id", "customer_state"), "customer_id", "left")
    return with_delivery_delay(lines).select(*columns)
