"""Dashboard KPIs over delivered-order rows (the feature table's grain).

``rows`` is the feature table, or any frame with the master columns plus
``delivery_delay_days`` and ``is_late``: one row per delivered order and
review, so an order with two reviews counts twice everywhere here. Seller
metrics credit the whole order to the seller of its first item.

Every grouped report relies on partial (map-side) aggregation, so a hot seller
or state sends one pre-aggregated row per task to the shuffle, never its raw
rows. Rankings are take-ordered top-k plans.

The panels of one state come from its rows. Those of every state come from one summary
of the table, in which rows are counted per state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.expressions import month_key, money, rate, share, short_label, sum_or_zero
from mercado.functions.stats import box_stats, box_stats_of_counts, top_k, value_counts

SCORECARD_COLUMNS = ["seller_id", "avg_score", "late_rate", "order_count", "revenue"]
DELAY_WINDOW = (-10, 30)  # days of delay that the box plot shows


def _late_rate() -> Column:
    return share(F.col("is_late"))


def _revenue() -> Column:
    """Summed in cents, so that equal revenues are equal whatever they are made of."""
    return money(sum_or_zero(F.col("payment_value").cast("decimal(18,2)"))).alias("revenue")


def headline_kpis(rows: DataFrame) -> DataFrame:
    """One row: ``total_orders, otif_rate, bad_review_rate, avg_review_score, avg_delay_days``.

    ``otif_rate`` is one minus the late share (unknown delay is on time); the
    bad-review rate skips unreviewed rows; the means skip nulls.
    """
    return rows.agg(
        F.count(F.lit(1)).alias("total_orders"),
        (F.lit(1.0) - _late_rate()).alias("otif_rate"),
        rate("is_bad_review").alias("bad_review_rate"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg("delivery_delay_days").alias("avg_delay_days"))


def monthly_kpis(rows: DataFrame) -> DataFrame:
    """Revenue and rows per purchase month: ``month, revenue, orders``."""
    return (rows.withColumn("month", month_key("order_purchase_timestamp"))
            .groupBy("month").agg(_revenue(), F.count(F.lit(1)).alias("orders"))
            .orderBy("month"))


def late_rate_by_state(rows: DataFrame) -> DataFrame:
    """Late rate per state, worst first, with the overall rate on every row.

    Output: ``customer_state, late_rate, order_count, overall_late_rate``. The
    overall rate covers all rows, null states included. Rows are grouped once,
    the null state kept; the overall rate is a window total over that grouped
    result (one row per state), so its cost follows the output, not the rows.
    """
    per_state = (rows.groupBy("customer_state")
                 .agg(F.count_if(F.col("is_late")).alias("late"),
                      F.count(F.lit(1)).alias("order_count")))
    everything = Window.partitionBy()
    return (per_state
            .withColumn("overall_late_rate",
                        F.try_divide(F.sum("late").over(everything),
                                     F.sum("order_count").over(everything)))
            .where(F.col("customer_state").isNotNull())
            .select("customer_state",
                    F.try_divide(F.col("late"), F.col("order_count")).alias("late_rate"),
                    "order_count", "overall_late_rate")
            .orderBy(F.col("late_rate").desc(), "customer_state"))


def seller_scorecard(rows: DataFrame, min_orders: int = 20) -> DataFrame:
    """Score, late rate, rows and revenue of sellers with at least ``min_orders`` rows."""
    return (rows.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
            .agg(F.avg("review_score").alias("avg_score"), _late_rate().alias("late_rate"),
                 F.count(F.lit(1)).alias("order_count"), _revenue())
            .where(F.col("order_count") >= min_orders)
            .select(*SCORECARD_COLUMNS))


def best_rated_sellers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest mean scores (nulls last, ties by id), with an 8-character label."""
    return (top_k(scorecard, "avg_score", "seller_id", k, descending=True)
            .select(*SCORECARD_COLUMNS, short_label("seller_id").alias("seller_label")))


def worst_rated_sellers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest mean scores (nulls last, ties by id), with an 8-character label."""
    return (top_k(scorecard, "avg_score", "seller_id", k, descending=False)
            .select(*SCORECARD_COLUMNS, short_label("seller_id").alias("seller_label")))


def top_revenue_sellers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most revenue, no minimum volume: ``seller_id, seller_label,
    revenue, orders``. Labels are taken after ranking, full ids kept beside them."""
    per_seller = (rows.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                  .agg(_revenue(), F.count(F.lit(1)).alias("orders")))
    return (top_k(per_seller, "revenue", "seller_id", k)
            .select("seller_id", short_label("seller_id").alias("seller_label"),
                    "revenue", "orders"))


def delivered_score_counts(rows: DataFrame) -> DataFrame:
    """Rows per non-null review score, in score order: ``review_score, n``."""
    return value_counts(rows, "review_score").orderBy("review_score")


def score_by_lateness(rows: DataFrame) -> DataFrame:
    """Mean review score of on-time against late rows: ``is_late, avg_score``."""
    return (rows.groupBy("is_late").agg(F.avg("review_score").alias("avg_score"))
            .orderBy("is_late"))


def delivered_monthly_volume(rows: DataFrame) -> DataFrame:
    """Rows per purchase month present: ``month, order_count``."""
    return (value_counts(rows, month_key("order_purchase_timestamp"), "month", "order_count")
            .orderBy("month"))


def delay_box_by_score(rows: DataFrame, window: tuple[int, int] = DELAY_WINDOW) -> DataFrame:
    """Box statistics of delay per review score, keeping delays inside ``window``.

    Rows outside the inclusive window are removed, not clipped.
    """
    kept = rows.where(F.col("delivery_delay_days").between(*window))
    return box_stats(kept, "review_score", "delivery_delay_days")


def order_payment_mix(rows: DataFrame) -> DataFrame:
    """Rows per first payment type with shares adding to 1: ``payment_type, n, share``."""
    counts = value_counts(rows, "payment_type")
    # One row per payment type (a small fixed vocabulary): a global window
    # over it is cheap and the rows are scanned once.
    return (counts.select("payment_type", "n",
                          (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
            .orderBy(F.col("n").desc(), "payment_type"))


def state_options(rows: DataFrame) -> DataFrame:
    """Distinct non-null customer states, sorted: the dashboard's filter choices."""
    return (rows.where(F.col("customer_state").isNotNull())
            .select("customer_state").distinct().orderBy("customer_state"))


def seller_complaint_ranking(rows: DataFrame, min_orders: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest bad-review rate among those with ``min_orders`` rows."""
    per_seller = (rows.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                  .agg(rate("is_bad_review").alias("bad_review_rate"),
                       F.count(F.lit(1)).alias("order_count"))
                  .where(F.col("order_count") >= min_orders))
    return top_k(per_seller, "bad_review_rate", "seller_id", k).select(
        "seller_id", "bad_review_rate", "order_count")


def category_performance(rows: DataFrame) -> DataFrame:
    """Volume, revenue, late rate and review quality per English category.

    A null category (order without a known product) is its own group;
    ``unknown`` is an ordinary category.
    """
    return (rows.groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("order_count"), _revenue(),
                 _late_rate().alias("late_rate"),
                 rate("is_bad_review").alias("bad_review_rate"),
                 F.avg("review_score").alias("avg_review_score"))
            .orderBy(F.col("order_count").desc(), "product_category_name_english"))


def seller_customer_state_matrix(rows: DataFrame) -> DataFrame:
    """Late rate, volume and mean delay per seller-state to customer-state route."""
    return (rows.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("order_count"), _late_rate().alias("late_rate"),
                 F.avg("delivery_delay_days").alias("avg_delay_days"))
            .orderBy("seller_state", "customer_state"))


def monthly_late_rate_by_state(rows: DataFrame) -> DataFrame:
    """Late rate and rows per customer state and purchase month."""
    return (rows.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state", month_key("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"), _late_rate().alias("late_rate"))
            .orderBy("customer_state", "month"))


# Dashboard panels and the column that tells each panel's rows apart.
PANELS = {
    headline_kpis: None, delivered_monthly_volume: "month", delivered_score_counts: "review_score",
    late_rate_by_state: "customer_state", delay_box_by_score: "review_score",
    top_revenue_sellers: "seller_id", order_payment_mix: "payment_type",
}


def state_dashboard(rows: DataFrame, state: str | None = None) -> dict[str, DataFrame]:
    """All dashboard panels for one customer state, or for all when ``state`` is None.

    The filter is one ``where`` shared by every panel; on a Parquet feature
    table it reaches the scan as a pushed filter.
    """
    if state is not None:
        rows = rows.where(F.col("customer_state") == state)
    return {panel.__name__: panel(rows) for panel in PANELS}


# What the panels of all states together need to know: the columns by which rows are counted.
SUMMARY_SETS = [
    ["month"], ["review_score", "delivery_delay_days"], ["seller_id"], ["payment_type"],
]


def dashboard_summary(rows: DataFrame) -> DataFrame:
    """Counts and sums from which every panel follows, in one pass over the feature table.

    Each of ``SUMMARY_SETS`` is counted per customer state; ``counted_by`` names the first
    column of the set. Its size follows the numbers of states, months, sellers and delays, not
    that of the rows. Rows are aggregated where they are read, so a hot state or seller is no burden.
    """
    keys = ["customer_state", *[key for keys in SUMMARY_SETS for key in keys]]
    dated = rows.withColumn("month", month_key("order_purchase_timestamp"))
    counted_by = F.coalesce(*[F.when(F.grouping(keys[0]) == 0, F.lit(keys[0])) for keys in SUMMARY_SETS])
    return (dated.groupingSets([["customer_state", *keys] for keys in SUMMARY_SETS], *keys)
            .agg(counted_by.alias("counted_by"), F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late"),
                 F.count_if("is_bad_review").alias("bad"), F.count("is_bad_review").alias("reviewed"),
                 sum_or_zero(F.col("payment_value").cast("decimal(18,2)")).alias("revenue")))


def _weighted_mean(value: str) -> Column:
    known = F.col(value).isNotNull()
    return F.try_divide(F.sum(F.col(value) * F.col("n")), F.sum(F.when(known, F.col("n"))))


def every_dashboard(summary: DataFrame) -> DataFrame:
    """The numbers of all panels for every choice of the state filter, from :func:`dashboard_summary`.

    Returns ``selected_state`` (null: all rows), ``panel``, ``item`` (what tells the panel's
    rows apart, as text), ``measure`` and ``value``. Each count belongs to its state and to all
    rows, so every panel is computed once, not once per state. The panels are those of
    :func:`state_dashboard`.
    """
    chosen = summary.withColumn("selected_state", F.explode(F.array_distinct(F.array("customer_state", F.lit(None)))))

    def counts(counted_by: str, *keys: str) -> DataFrame:
        return (chosen.where(F.col("counted_by") == counted_by).groupBy("selected_state", *keys)
                .agg(*[F.sum(c).alias(c) for c in ("n", "late", "bad", "reviewed", "revenue")]))

    delays = counts("review_score", "review_score", "delivery_delay_days")
    of_state, total = counts("review_score", "customer_state"), Window.partitionBy("selected_state")
    in_window = (delays.where(F.col("delivery_delay_days").between(*DELAY_WINDOW) & F.col("review_score").isNotNull())
                 .select(F.struct("selected_state", "review_score").alias("group"), "delivery_delay_days", F.col("n").alias("c")))
    boxes = box_stats_of_counts(in_window, "group", "delivery_delay_days")
    sellers = counts("seller_id", "seller_id").where("seller_id is not null").withColumn("revenue", money("revenue"))
    payments = counts("payment_type", "payment_type").where("payment_type is not null")
    panels = {
        headline_kpis: delays.groupBy("selected_state").agg(
            F.sum("n").alias("total_orders"), (1 - F.sum("late") / F.sum("n")).alias("otif_rate"),
            F.try_divide(F.sum("bad"), F.sum("reviewed")).alias("bad_review_rate"),
            _weighted_mean("review_score").alias("avg_review_score"),
            _weighted_mean("delivery_delay_days").alias("avg_delay_days")),
        delivered_monthly_volume: counts("month", "month").where("month is not null").select(
            "selected_state", "month", F.col("n").alias("order_count")),
        delivered_score_counts: delays.where("review_score is not null").groupBy("selected_state", "review_score").agg(
            F.sum("n").alias("n")),
        late_rate_by_state: of_state.select(
            "selected_state", "customer_state", (F.col("late") / F.col("n")).alias("late_rate"), F.col("n").alias("order_count"),
            (F.sum("late").over(total) / F.sum("n").over(total)).alias("overall_late_rate")).where("customer_state is not null"),
        delay_box_by_score: boxes.select("group.*", *boxes.columns[1:]),
        top_revenue_sellers: top_k(sellers, "revenue", "seller_id", 10, by=["selected_state"]).select(
            "selected_state", "seller_id", "revenue", F.col("n").alias("orders")),
        order_payment_mix: payments.select("selected_state", "payment_type", "n",
                                           (F.col("n") / F.sum("n").over(total)).alias("share")),
    }
    return reduce(DataFrame.unionByName, [_as_measures(found, panel.__name__, PANELS[panel])
                                          for panel, found in panels.items()])


def _as_measures(found: DataFrame, panel: str, key: str | None) -> DataFrame:
    """A panel's numbers, one to a row."""
    numbers = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                 for m in found.columns if m not in ("selected_state", key)]))
    item = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return found.select("selected_state", F.lit(panel).alias("panel"), item.alias("item"), numbers)
