"""Order features: delivery, timing and the seller's prior record.

``seller_history`` answers, for every master row, "how had this seller done on
orders delivered strictly before this purchase?". A plain window partitioned
by seller would put a hot seller (a tenth or more of all rows) into a single
task, so the running totals are split in two levels instead:

1. delivery events and purchase probes are dealt by (seller, day) and collapsed to
   one row per (seller, time);
2. totals per (seller, day) get a running sum over earlier days (a window whose
   partition is one seller's active days, a few thousand rows at most);
3. within each (seller, day) a running sum over time adds the same-day events
   that precede the probe (a partition holds at most one day of one seller's
   distinct times).

The probe answers are then joined back to the master rows on
(seller, purchase time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mercado.functions.expressions import minutes_between, month_key, weekday_number
from mercado.operators.prepare import MASTER_COLUMNS, order_master, with_delivery_delay

HISTORY_COLUMNS = ["seller_prior_orders", "seller_avg_score", "seller_late_rate"]

# Master columns the seller history reads.
HISTORY_INPUTS = ["order_id", "seller_id", "order_purchase_timestamp",
                  "order_delivered_customer_date", "order_estimated_delivery_date", "review_score"]

# Orders still under way have one of these, exactly, and no delivery date.
OPEN_STATUSES = ["created", "approved", "invoiced", "processing", "shipped"]

FEATURE_COLUMNS = [
    *MASTER_COLUMNS,
    "delivery_delay_days", "is_late", "approval_minutes",
    "purchase_month", "purchase_weekday", "purchase_hour",
    *HISTORY_COLUMNS,
]


def prior_event_totals(events: DataFrame, probes: DataFrame, key: str, sums: list[str]
                       ) -> DataFrame:
    """Running totals of events strictly before each probe, per key.

    ``events`` has ``key, ts`` and the numeric columns ``sums``; ``probes`` has
    ``key, ts``, where repeats count once. Returns ``key, ts`` of every probe with each of
    ``sums`` totalled over the events of the same key whose ``ts`` is strictly
    earlier (0 when there are none). Events and probes are dealt once by
    (key, day) and collapsed there to one row per time; running totals are split into
    a per-(key, day) prefix over earlier days and a running sum inside the day, so
    no window partition is larger than one key's active days or one key's distinct
    times in a day.
    """
    asked = probes.select(key, "ts", *[F.lit(0).cast("bigint").alias(c) for c in sums], F.lit(True).alias("asked"))
    timeline = (events.select(key, "ts", *[F.col(c).cast("bigint").alias(c) for c in sums], F.lit(False).alias("asked"))
                .unionByName(asked)
                .withColumn("day", F.to_date("ts"))
                .where(F.col(key).isNotNull() & F.col("day").isNotNull()).repartition(key, "day")
                .groupBy(key, "day", "ts").agg(*[F.sum(c).alias(c) for c in sums], F.max("asked").alias("asked")))

    def before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    by_day = Window.partitionBy(key).orderBy("day")
    earlier_days = (timeline.groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in sums], F.max("asked").alias("asked"))
                    .select(key, "day", "asked", *[before(c, by_day).alias(f"d_{c}") for c in sums])
                    .where("asked").drop("asked"))
    within_day = Window.partitionBy(key, "day").orderBy("ts")
    same_day = (timeline.select(key, "day", "ts", "asked", *[before(c, within_day).alias(f"s_{c}") for c in sums])
                .where("asked"))
    return (same_day.join(earlier_days, [key, "day"])
            .select(key, "ts", *[(F.col(f"s_{c}") + F.col(f"d_{c}")).cast("bigint").alias(c)
                                 for c in sums]))


def _seller_probe_history(master: DataFrame, asked: DataFrame) -> DataFrame:
    """History in ``master`` for each distinct (seller_id, order_purchase_timestamp) of ``asked``."""
    rows = with_delivery_delay(master).where(F.col("seller_id").isNotNull())
    events = rows.select(
        "seller_id", F.col("order_delivered_customer_date").alias("ts"),
        F.lit(1).alias("cnt"), F.col("is_late").cast("int").alias("late"),
        F.col("review_score").alias("score_sum"),
        F.col("review_score").isNotNull().cast("int").alias("score_n"))
    probes = asked.select("seller_id", F.col("order_purchase_timestamp").alias("ts"))
    totals = prior_event_totals(events, probes, "seller_id", ["cnt", "late", "score_sum", "score_n"])
    cnt, late = F.col("cnt"), F.col("late")
    return totals.select(
        "seller_id", F.col("ts").alias("order_purchase_timestamp"),
        cnt.alias("seller_prior_orders"),
        F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n")).alias("seller_avg_score"),
        F.when(cnt > 0, late / cnt).alias("seller_late_rate"))


def with_seller_history(rows: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Add the seller's prior record to every row, by default of the master itself.

    Over master rows of the same non-null seller delivered strictly before this
    row's purchase (review fan-out and repeated orders count):
    ``seller_prior_orders`` (0 if none), ``seller_avg_score`` (mean of non-null
    scores) and ``seller_late_rate`` (share late); both rates are null when
    there are none, and a null seller has 0 prior orders and null rates.
    """
    history = _seller_probe_history(rows if master is None else master, rows)
    joined = rows.join(history, ["seller_id", "order_purchase_timestamp"], "left")
    return (joined.withColumn("seller_prior_orders",
                              F.coalesce(F.col("seller_prior_orders"), F.lit(0).cast("bigint")))
            .select(*rows.columns, *HISTORY_COLUMNS))


def seller_history(master: DataFrame) -> DataFrame:
    """Per master row: ``order_id, seller_id, order_purchase_timestamp`` and the history."""
    return with_seller_history(master.select(*HISTORY_INPUTS)).select(
        "order_id", "seller_id", "order_purchase_timestamp", *HISTORY_COLUMNS)


def with_purchase_timing(rows: DataFrame) -> DataFrame:
    """Add ``approval_minutes``, ``purchase_month``, ``purchase_weekday`` and ``purchase_hour``."""
    purchase = F.col("order_purchase_timestamp")
    return rows.withColumns({
        "approval_minutes": minutes_between("order_approved_at", "order_purchase_timestamp"),
        "purchase_month": month_key(purchase),
        "purchase_weekday": weekday_number(purchase),
        "purchase_hour": F.hour(purchase).cast("int"),
    })


def order_features(master: DataFrame) -> DataFrame:
    """The feature table: every master column plus delivery, timing and history.

    Adds ``delivery_delay_days``, ``is_late``, ``approval_minutes`` (fractional,
    null if either time is null), ``purchase_month`` (``yyyy-MM``),
    ``purchase_weekday`` (0 = Monday), ``purchase_hour`` and the seller history.
    """
    return with_seller_history(with_purchase_timing(with_delivery_delay(master))).select(*FEATURE_COLUMNS)


def open_order_features(tables: dict[str, DataFrame], master: DataFrame) -> DataFrame:
    """One row for each order still under way, with the feature columns known by its approval.

    Copies of an order count once. Columns are defined as in :func:`order_features`, and the
    seller's record is that of the delivered orders in ``master``. What an order lacks is null.
    """
    orders = tables["shop_orders"]
    under_way = (orders.where(F.col("order_status").isin(OPEN_STATUSES) & F.col("order_id").isNotNull()
                              & F.col("order_delivered_customer_date").isNull())
                 .groupBy("order_id").agg(F.min(F.struct(*[c for c in orders.columns if c != "order_id"])).alias("o"))
                 .select("order_id", "o.*"))
    known = [c for c in MASTER_COLUMNS if not c.startswith("review_") and c != "is_bad_review"]
    rows = order_master(tables, columns=known, orders=under_way).dropDuplicates(["order_id"])  # one for each review
    return with_seller_history(with_purchase_timing(rows), master)
