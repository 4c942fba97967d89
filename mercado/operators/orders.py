"""Order activity over the raw orders table, every status, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.functions.expressions import minutes_between, month_key, weekday_number
from mercado.functions.stats import summary_stats, value_counts

# Weekday names in order, Monday = 0.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Rows per purchase month (``yyyy-MM``): ``month, order_count``; empty months absent."""
    return value_counts(orders, month_key("order_purchase_timestamp"), "month", "order_count")


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Rows per status exactly as written, most common first: ``order_status, n``."""
    return value_counts(orders, "order_status").orderBy(F.col("n").desc(), "order_status")


def approval_time_stats(orders: DataFrame, approx: bool = False) -> DataFrame:
    """Summary of fractional minutes from purchase to approval, plus ``n_negative``.

    Quartiles are exact by default; ``approx=True`` trades exactness for a
    fixed-size sketch when there are very many distinct durations.
    """
    minutes = (orders.select(minutes_between("order_approved_at", "order_purchase_timestamp")
                             .alias("minutes")).where(F.col("minutes").isNotNull()))
    return summary_stats(minutes, "minutes", approx=approx, spread=True,
                         n_negative=F.col("v") < 0)


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Always seven rows from Monday: ``weekday, day_name, n`` (null when no orders)."""
    spark: SparkSession = orders.sparkSession
    names = spark.createDataFrame(list(enumerate(DAY_NAMES)), "weekday int, day_name string")
    counts = value_counts(orders, weekday_number("order_purchase_timestamp"), "weekday")
    return (names.join(counts, "weekday", "left")
            .select("weekday", "day_name", "n").orderBy("weekday"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Rows per wall-clock purchase hour that occurs, ascending: ``hour, n``."""
    return (value_counts(orders, F.hour("order_purchase_timestamp").cast("int"), "hour")
            .orderBy("hour"))
