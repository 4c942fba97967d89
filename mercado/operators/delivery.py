"""Delivery performance at item grain.

``lines`` is the output of :func:`mercado.operators.prepare.delivery_lines`:
one row per item of a delivered-status order, so a three-item order weighs
three times as much as a one-item order. Counts named ``order_count`` here
count item lines, not orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.expressions import share
from mercado.functions.stats import exact_quartiles, histogram, summary_stats, top_k
from mercado.operators.prepare import delivered_orders, zip_centroids


def late_delivery_rate(lines: DataFrame) -> DataFrame:
    """One row, ``late_rate``: late lines over all lines (unknown delay is on time)."""
    return lines.agg(share(F.col("is_late")).alias("late_rate"))


def delivery_delay_stats(lines: DataFrame) -> DataFrame:
    """Summary (count, mean, std, quartiles, min, max) of non-null delays in days."""
    return summary_stats(lines, "delivery_delay_days")


def _late_by(lines: DataFrame, key: str) -> DataFrame:
    return (lines.where(F.col(key).isNotNull()).groupBy(key)
            .agg(share(F.col("is_late")).alias("late_rate"),
                 F.count(F.lit(1)).alias("order_count")))


def line_late_rate_by_state(lines: DataFrame, limit: int | None = None) -> DataFrame:
    """Late rate and line count per customer state, worst first (ties by state)."""
    out = _late_by(lines, "customer_state").orderBy(F.col("late_rate").desc(), "customer_state")
    return out.limit(limit) if limit else out


def most_late_sellers(lines: DataFrame, min_rows: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest late rate among those with ``min_rows`` lines."""
    qualified = _late_by(lines, "seller_id").where(F.col("order_count") >= min_rows)
    return top_k(qualified, "late_rate", "seller_id", k).select(
        "seller_id", "late_rate", "order_count")


def delay_histogram(lines: DataFrame, clip: tuple[int, int] = (-30, 60), bins: int = 90
                    ) -> DataFrame:
    """Equal-width histogram of clamped delays: ``bin, lower, upper, n``."""
    return histogram(lines, "delivery_delay_days", bins, clip)


def approx_delay_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per customer state.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the rows of a hot state; its rank error is ``1 / accuracy`` of
    the group's size. Output: ``customer_state, n, p50, p90, p99`` (each an
    actual delay value) with ``n`` exact.
    """
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("customer_state").isNotNull()
                        & F.col("delivery_delay_days").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("customer_state", "n",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def _days_between(later: str, earlier: str):
    micros = F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))
    return micros / F.lit(86_400_000_000.0)


def delivery_leg_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where delivery time goes, per customer state, over cleaned delivered orders.

    One row per non-null customer state: ``n_orders`` (cleaned order rows) and
    the mean fractional days of each leg — purchase to approval, approval to
    carrier, carrier to customer — and of the promised lead time (purchase to
    estimate) and the delay against it. Each mean skips rows where either end
    of its leg is missing.
    """
    legs = (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .where(F.col("customer_state").isNotNull())
            .select("customer_state",
                    _days_between("order_approved_at", "order_purchase_timestamp")
                    .alias("approval"),
                    _days_between("order_delivered_carrier_date", "order_approved_at")
                    .alias("handoff"),
                    _days_between("order_delivered_customer_date", "order_delivered_carrier_date")
                    .alias("transit"),
                    _days_between("order_estimated_delivery_date", "order_purchase_timestamp")
                    .alias("promised"),
                    _days_between("order_delivered_customer_date",
                                  "order_estimated_delivery_date").alias("delay")))
    return (legs.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.avg("approval").alias("avg_approval_days"),
                 F.avg("handoff").alias("avg_handoff_days"),
                 F.avg("transit").alias("avg_transit_days"),
                 F.avg("promised").alias("avg_promised_days"),
                 F.avg("delay").alias("avg_delay_days"))
            .orderBy("customer_state"))


def delivery_leg_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact quartiles of each delivery leg per customer state.

    Long format, one row per (state, leg) with at least one known duration:
    ``customer_state, leg, n, p25, p50, p75`` in fractional days, over cleaned
    delivered orders. Legs are ``approval``, ``handoff``, ``transit``,
    ``promised`` and ``delay`` as in :func:`delivery_leg_stats`; skewed legs
    are better read from their quartiles than from their means.
    """
    legs = (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .where(F.col("customer_state").isNotNull())
            .select("customer_state", F.inline(F.array(*[
                F.struct(F.lit(name).alias("leg"), _days_between(later, earlier).alias("days"))
                for name, later, earlier in LEGS]))))
    return (exact_quartiles(legs, "days", ["customer_state", "leg"])
            .orderBy("customer_state", "leg"))


# Delivery legs: name, later time, earlier time.
LEGS = [
    ("approval", "order_approved_at", "order_purchase_timestamp"),
    ("handoff", "order_delivered_carrier_date", "order_approved_at"),
    ("transit", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("promised", "order_estimated_delivery_date", "order_purchase_timestamp"),
    ("delay", "order_delivered_customer_date", "order_estimated_delivery_date"),
]


def seller_late_rate_trend(lines: DataFrame, min_lines: int = 20) -> DataFrame:
    """Late rate per seller and purchase month beside the seller's record of earlier months.

    Covers sellers with ``min_lines`` delivery lines over all months. An unknown delay
    counts as on time. ``prior_late_rate`` weighs all earlier lines alike and is null in a
    seller's first month. Lines are summed per month before the windows see them.
    """
    monthly = (lines.where(F.col("seller_id").isNotNull())
               .groupBy("seller_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("order_count"), F.count_if("is_late").alias("late")))
    seller = Window.partitionBy("seller_id")
    earlier = seller.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return (monthly.withColumn("total", F.sum("order_count").over(seller))
            .withColumn("prior_late_rate", F.sum("late").over(earlier) / F.sum("order_count").over(earlier))
            .where(F.col("total") >= min_lines)
            .select("seller_id", "month", "order_count", (F.col("late") / F.col("order_count")).alias("late_rate"),
                    "prior_late_rate"))


def late_handoffs_by_seller(lines: DataFrame) -> DataFrame:
    """Whether late deliveries began with the seller's late hand-off, per seller.

    A hand-off is late if the carrier got the order after the line's shipping limit, and
    unknown without a carrier date. Returns ``seller_id, order_count, late_handoffs,
    late_deliveries`` and the late deliveries after a late, a timely and an unknown hand-off.
    """
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    return (lines.where(F.col("seller_id").isNotNull()).withColumn("late_handoff", carrier > limit).groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("order_count"), F.count_if("late_handoff").alias("late_handoffs"),
                 F.count_if("is_late").alias("late_deliveries"),
                 F.count_if(F.col("is_late") & F.col("late_handoff")).alias("late_after_late_handoff"),
                 F.count_if(F.col("is_late") & ~F.col("late_handoff")).alias("late_after_timely_handoff"),
                 F.count_if(F.col("is_late") & F.col("late_handoff").isNull()).alias("late_after_unknown_handoff")))


def _kilometres(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance on a sphere of the Earth's mean radius; null if it is not a number."""
    def half(a: str, b: str) -> Column:
        return F.sin(F.radians(F.col(a) - F.col(b)) / 2) ** 2
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    distance = 2 * 6371 * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))
    return F.when(~F.isnan(distance), distance)


def delivery_by_distance(lines: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame,
                         band_km: int = 250) -> DataFrame:
    """Late rate, transit time and freight per band of distance between seller and customer.

    Distances are taken between the mean points of the two zip prefixes. Returns
    ``distance_from_km`` (the band's lower bound, null where a point is unknown), ``order_count,
    late_rate, avg_transit_days, avg_freight``. Lines are summed per pair of prefixes first, so
    only these pairs meet the coordinates, however many lines a hot prefix has.
    """
    def zips(table: DataFrame, key: str, prefix: str, name: str) -> DataFrame:
        return table.select(key, F.col(prefix).alias(name))

    def points(name: str) -> DataFrame:
        return zip_centroids(geolocation).select(F.col("zip_prefix").alias(f"{name}_zip"), F.col("lat").alias(f"{name}_lat"),
                                                 F.col("lng").alias(f"{name}_lng"))

    transit = _days_between("order_delivered_customer_date", "order_delivered_carrier_date")
    pairs = (lines.where(F.col("seller_id").isNotNull())
             .join(zips(sellers, "seller_id", "seller_zip_code_prefix", "seller_zip"), "seller_id", "left")
             .join(zips(customers, "customer_id", "customer_zip_code_prefix", "customer_zip"), "customer_id", "left")
             .groupBy("seller_zip", "customer_zip")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late"), F.sum(transit).alias("transit"),
                  F.count(transit).alias("arrived"), F.sum("freight_value").alias("freight"),
                  F.count("freight_value").alias("priced")))
    km = _kilometres("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return (pairs.join(points("seller"), "seller_zip", "left").join(points("customer"), "customer_zip", "left")
            .groupBy((F.floor(km / band_km) * band_km).cast("int").alias("distance_from_km"))
            .agg(F.sum("n").alias("order_count"), (F.sum("late") / F.sum("n")).alias("late_rate"),
                 F.try_divide(F.sum("transit"), F.sum("arrived")).alias("avg_transit_days"),
                 F.try_divide(F.sum("freight").cast("double"), F.sum("priced")).alias("avg_freight"))
            .orderBy("distance_from_km"))
