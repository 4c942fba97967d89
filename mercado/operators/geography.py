"""Reports on where customers live and on who buys again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.operators.prepare import delivered_orders, label_reviews, with_delivery_delay, zip_centroids

CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    "customer_city", "customer_state"]


def zip_prefix_count(geolocation: DataFrame) -> DataFrame:
    """One row, ``n_prefixes``: distinct non-null zip prefixes with samples."""
    return geolocation.agg(
        F.count_distinct("geolocation_zip_code_prefix").alias("n_prefixes"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customers per state with their share of all customers (null states in the total)."""
    per_state = customers.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"))
    # One row per state plus the null state: a tiny table for the global total.
    total = F.sum("n").over(Window.partitionBy())
    return (per_state.withColumn("share", F.col("n") / total)
            .where(F.col("customer_state").isNotNull())
            .select("customer_state", "n", "share")
            .orderBy(F.col("n").desc(), "customer_state"))


def customer_locations(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every customer with the centroid of its zip prefix (nulls when none).

    Output: the five customer columns, then ``zip_prefix, lat, lng, state``.
    The centroid table has one row per prefix; Spark broadcasts it when its
    measured size is under the broadcast threshold (a hot prefix then causes no
    skew) and otherwise shuffles, with adaptive execution splitting the hot
    prefix's partition.
    """
    centroids = zip_centroids(geolocation)
    return (customers.select(*CUSTOMER_COLUMNS)
            .join(centroids,
                  F.col("customer_zip_code_prefix") == centroids["zip_prefix"], "left")
            .select(*CUSTOMER_COLUMNS, "zip_prefix", "lat", "lng", "state"))


def customer_density_grid(locations: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Customers per grid cell of their centroid: ``lat_cell, lng_cell, n``."""
    cell = F.lit(float(cell_deg))
    return (locations.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .groupBy(F.floor(F.col("lat") / cell).cast("bigint").alias("lat_cell"),
                     F.floor(F.col("lng") / cell).cast("bigint").alias("lng_cell"))
            .agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per state, with the exact customer-id count.

    HyperLogLog++ keeps a fixed-size sketch per state, so a state holding most
    customers costs no more memory than a small one. With ``rsd = 0.01`` the
    standard error is 1%, so a 5% error is a five-sigma event.
    """
    return (customers.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("distinct_buyers"),
                 F.count(F.lit(1)).alias("n_customer_ids")))


def repeat_buyer_share(orders: DataFrame, customers: DataFrame, payment_totals: DataFrame
                       ) -> DataFrame:
    """How much of each state's delivered business comes from returning buyers.

    Over cleaned delivered orders (each order id once), grouped by the
    customer state of the order: ``n_buyers`` (distinct persons),
    ``repeat_buyers`` (persons with two or more orders there),
    ``repeat_share`` of buyers, and ``repeat_revenue_share``, the share of paid
    value from repeat buyers' orders (null when the state has no paid value).
    Persons are grouped by (state, person) first, so a frequent buyer is one
    small group, never a hot key.
    """
    per_order = (delivered_orders(orders).select("order_id", "customer_id").distinct()
                 .join(customers.select("customer_id", "customer_unique_id", "customer_state"),
                       "customer_id")
                 .where(F.col("customer_state").isNotNull()
                        & F.col("customer_unique_id").isNotNull())
                 .join(payment_totals.select("order_id", "payment_value"), "order_id", "left"))
    per_person = (per_order.groupBy("customer_state", "customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("orders"),
                       F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("value")))
    repeat = F.col("orders") >= 2
    return (per_person.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_buyers"),
                 F.count_if(repeat).alias("repeat_buyers"),
                 F.sum("value").alias("value"),
                 F.sum(F.when(repeat, F.col("value")).otherwise(0.0)).alias("repeat_value"))
            .select("customer_state", "n_buyers", "repeat_buyers",
                    (F.col("repeat_buyers") / F.col("n_buyers")).alias("repeat_share"),
                    F.when(F.col("value") > 0, F.col("repeat_value") / F.col("value"))
                    .alias("repeat_revenue_share"))
            .orderBy("customer_state"))


def buyer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """What share of each month's new buyers orders again in later months.

    A buyer is a person (``customer_unique_id``) in whatever state, and belongs to the month
    of the first order, whatever its status. One row per ``cohort_month`` and
    ``months_since_first`` with orders: ``buyers``, ``cohort_size`` and ``retention``. Only
    the distinct months of each buyer are compared, however many orders there are.
    """
    at = F.col("order_purchase_timestamp")
    months = (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .where(F.col("customer_unique_id").isNotNull() & at.isNotNull())
              .select("customer_unique_id", (F.year(at) * 12 + F.month(at) - 1).alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    counts = (months.withColumn("first", first)
              .groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    year = F.floor(F.col("first") / 12).cast("int")
    return (counts.withColumn("cohort_size", size)
            .select(F.format_string("%04d-%02d", year, F.col("first") % 12 + 1).alias("cohort_month"),
                    "months_since_first", "buyers", "cohort_size",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def return_after_first_delivery(orders: DataFrame, customers: DataFrame, reviews: DataFrame, days: int = 180) -> DataFrame:
    """Whether buyers order again less often when their first delivery was late or badly reviewed.

    The first delivery is a person's earliest purchase that was delivered. A buyer returns with
    another purchase, of any status, within ``days`` after it arrived; those whose first
    delivery arrived too lately to be followed for so long are left out. Returns ``is_late,
    is_bad_review`` (null without reviews), ``buyers, returned, return_rate``.
    """
    bought = (orders.dropDuplicates(["order_id"]).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .where(F.col("customer_unique_id").isNotNull()))
    purchase = F.struct("order_purchase_timestamp", "order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    firsts = delivered_orders(bought).groupBy("customer_unique_id").agg(F.min(purchase).alias("first")).select(
        "customer_unique_id", "first.*")
    followed = F.col("order_delivered_customer_date") + F.make_interval(days=F.lit(days))
    firsts = (with_delivery_delay(firsts).withColumn("until", followed)
              .where(F.col("until") <= orders.agg(F.max("order_purchase_timestamp")).scalar()))
    later = bought.select("customer_unique_id", F.col("order_id").alias("other"), F.col("order_purchase_timestamp").alias("at"))
    again = (F.col("other") != F.col("order_id")) & (F.col("at") > F.col("order_delivered_customer_date")) & (F.col("at") <= F.col("until"))
    buyers = (firsts.join(later, "customer_unique_id").groupBy("customer_unique_id", "order_id", "is_late")
              .agg(F.max(again).alias("returned")))
    judged = label_reviews(reviews).groupBy("order_id").agg(F.max("is_bad_review").alias("is_bad_review"))
    return (buyers.join(judged, "order_id", "left").groupBy("is_late", "is_bad_review")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("returned").alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("buyers"))
            .orderBy("is_late", "is_bad_review"))
