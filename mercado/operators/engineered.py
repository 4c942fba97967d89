"""The wide engineered feature table for the bad-review models.

Starts from the feature table (master columns, delivery, timing, seller
history) and adds money ratios, payment-type indicators, time spans of each
delivery leg, calendar flags, seller location and customer-seller distance,
the buyer's repeat history and product dimensions: 38 numeric features per
row, next to ``order_id`` and the labels ``is_bad_review`` and
``review_score``.

Lookups are joined on unique keys (zip centroids, products, customers) and
broadcast by Spark only when their measured size allows; the earliest
shipping limit is aggregated per order before its join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.operators.features import prior_event_totals
from mercado.operators.prepare import zip_centroids

MICROS_PER_DAY = 86_400_000_000.0
EARTH_RADIUS_KM = 6371.0

# Payment types given an indicator column, as written in the payments table.
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]

ENGINEERED_FEATURES = [
    "n_items", "total_price", "total_freight", "freight_ratio",
    "payment_value", "payment_installments", "n_payment_types",
    "pay_credit_card", "pay_boleto", "pay_voucher", "pay_debit_card",
    "product_weight_g", "delivery_delay_days", "is_late_flag", "approval_minutes",
    "carrier_handoff_days", "carrier_to_customer_days", "delivery_days", "estimated_days",
    "shipping_limit_days", "purchase_month_of_year", "purchase_weekday", "purchase_hour",
    "is_weekend_purchase", "same_state", "customer_lat", "customer_lng", "seller_lat",
    "seller_lng", "distance_km", "seller_prior_orders", "seller_avg_score",
    "seller_late_rate", "customer_prior_orders", "product_photos_qty",
    "product_description_lenght", "product_name_lenght", "product_volume_cm3",
]


def _days(later: str, earlier: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(MICROS_PER_DAY)


def _haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2))
    # Clamp rounding overshoot above 1 while keeping nulls null.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def _customer_history(features: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_prior_orders`` for each ``buyer`` (a customer_id) and purchase time ``ts`` of the features.

    Only keys and times are joined and shuffled here, so that the wide feature rows need
    one join for it.
    """
    keys = features.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("buyer"), "order_id", F.col("order_purchase_timestamp").alias("ts"))
    persons = customers.select(F.col("customer_id").alias("buyer"), "customer_unique_id")
    orders = (keys.join(persons, "buyer").select("customer_unique_id", "order_id", "ts").distinct()
              .select("customer_unique_id", "ts", F.lit(1).alias("customer_prior_orders")))
    # One row for each time and row of the customer table, as a join of that table gives.
    asked = keys.select("buyer", "ts").repartition("buyer").distinct().join(persons, "buyer")
    totals = prior_event_totals(orders, orders, "customer_unique_id", ["customer_prior_orders"])
    return asked.join(totals, ["customer_unique_id", "ts"], "left").select("buyer", "ts", "customer_prior_orders")


def engineered_feature_table(features: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``order_id, is_bad_review, review_score`` and the 38 ``ENGINEERED_FEATURES``.

    ``features`` is the output of :func:`mercado.operators.features.order_features`.
    ``customer_prior_orders`` counts the same person's distinct cleaned orders
    purchased strictly before this one.
    """
    centroids = zip_centroids(tables["geolocation"]).select(
        F.col("zip_prefix").alias("seller_zip_code_prefix"),
        F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    products = tables["products"].select(
        "product_id", "product_photos_qty", "product_description_lenght", "product_name_lenght",
        (F.col("product_length_cm").cast("double") * F.col("product_height_cm")
         * F.col("product_width_cm")).alias("product_volume_cm3"))
    limits = (tables["order_items"].groupBy("order_id")
              .agg(F.min("shipping_limit_date").alias("first_shipping_limit")))
    history = _customer_history(features, tables["shop_customers"])

    rows = (features.join(limits, "order_id", "left")
            .join(history, (F.col("customer_id") == F.col("buyer"))
                  & F.col("order_purchase_timestamp").eqNullSafe(F.col("ts")), "left")
            .join(products, "product_id", "left")
            .join(centroids, "seller_zip_code_prefix", "left"))

    purchase = F.col("order_purchase_timestamp")
    gross = F.col("total_price") + F.col("total_freight")
    derived = {
        "freight_ratio": F.when(gross > 0, F.col("total_freight") / gross),
        **{f"pay_{t}": (F.col("payment_type") == t).cast("double") for t in PAYMENT_TYPES},
        "is_late_flag": F.col("is_late").cast("double"),
        "carrier_handoff_days": _days("order_delivered_carrier_date", "order_approved_at"),
        "carrier_to_customer_days": _days("order_delivered_customer_date",
                                          "order_delivered_carrier_date"),
        "delivery_days": _days("order_delivered_customer_date", "order_purchase_timestamp"),
        "estimated_days": _days("order_estimated_delivery_date", "order_purchase_timestamp"),
        "shipping_limit_days": _days("first_shipping_limit", "order_purchase_timestamp"),
        "purchase_month_of_year": F.month(purchase),
        "is_weekend_purchase": (F.col("purchase_weekday") >= 5).cast("double"),
        "same_state": (F.col("customer_state") == F.col("seller_state")).cast("double"),
        "distance_km": _haversine_km(F.col("customer_lat"), F.col("customer_lng"),
                                     F.col("seller_lat"), F.col("seller_lng")),
        "customer_prior_orders": F.coalesce(F.col("customer_prior_orders"), F.lit(0)),
    }
    out = rows.withColumns(derived)
    return out.select("order_id", "is_bad_review", "review_score",
                      *[F.col(c).cast("double").alias(c) for c in ENGINEERED_FEATURES])
