"""Independent SQL statements of what each deterministic report returns.

They run on DuckDB over the raw tables registered as views under their own
names (``shop_orders``, ``order_items``, ...). Tests run a job on Spark and the
matching statement on DuckDB and compare the results as multisets, so every
semantic rule (floored days, first value in input order, null handling,
rounding) is stated twice, by two engines. Input order in DuckDB is
``row_number() OVER ()`` over the single-file scan.

Approximate, sampled and model-based reports have no statement here.
"""

from __future__ import annotations

from mercado.operators.prepare import MASTER_COLUMNS
from mercado.sources.schemas import LINKS, PRIMARY_KEYS, SCHEMAS

# Floored whole days between two timestamps.
_DAYS = ("CAST(floor(date_diff('microsecond', {b}, {a}) / 86400000000.0) AS BIGINT)")

TOTALS_CTES = """
items_o AS (SELECT *, row_number() OVER () AS ord FROM order_items),
pay_o AS (SELECT *, row_number() OVER () AS ord FROM order_payments),
geo_o AS (SELECT *, row_number() OVER () AS ord FROM geolocation),
item_totals AS (
  SELECT order_id, count(order_item_id) AS n_items,
         CAST(coalesce(sum(price), 0) AS DOUBLE) AS total_price,
         CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS total_freight,
         arg_min(seller_id, ord) FILTER (WHERE seller_id IS NOT NULL) AS seller_id,
         arg_min(product_id, ord) FILTER (WHERE product_id IS NOT NULL) AS product_id
  FROM items_o WHERE order_id IS NOT NULL GROUP BY order_id),
payment_totals AS (
  SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS payment_value,
         max(payment_installments) AS payment_installments,
         arg_min(payment_type, ord) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
         CAST(count(DISTINCT payment_type) AS BIGINT) AS n_payment_types
  FROM pay_o WHERE order_id IS NOT NULL GROUP BY order_id),
centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat,
         avg(geolocation_lng) AS lng,
         arg_min(geolocation_state, ord) FILTER (WHERE geolocation_state IS NOT NULL) AS state
  FROM geo_o WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
products_en AS (
  SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
         coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
         p.product_weight_g
  FROM products p LEFT JOIN category_translation t
    ON t.product_category_name = coalesce(p.product_category_name, 'unknown'))
"""

MASTER_CTES = TOTALS_CTES + """,
clean_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL),
labelled_reviews AS (
  SELECT order_id, review_score, review_comment_message,
         coalesce(review_score <= 2, false) AS is_bad_review
  FROM order_reviews),
master AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, c.customer_state, c.customer_city,
         c.customer_zip_code_prefix, it.n_items, it.total_price, it.total_freight, it.seller_id,
         it.product_id, pt.payment_value, pt.payment_installments, pt.payment_type,
         pt.n_payment_types, r.review_score, r.review_comment_message, r.is_bad_review,
         s.seller_state, s.seller_zip_code_prefix, pe.product_category_name_english,
         pe.product_weight_g, g.lat AS customer_lat, g.lng AS customer_lng
  FROM clean_orders o
  LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN item_totals it ON it.order_id = o.order_id
  LEFT JOIN payment_totals pt ON pt.order_id = o.order_id
  LEFT JOIN labelled_reviews r ON r.order_id = o.order_id
  LEFT JOIN sellers s ON s.seller_id = it.seller_id
  LEFT JOIN products_en pe ON pe.product_id = it.product_id
  LEFT JOIN centroids g ON g.zip_prefix = c.customer_zip_code_prefix),
delayed AS (
  SELECT *, """ + _DAYS.format(a="order_delivered_customer_date",
                               b="order_estimated_delivery_date") + """ AS delivery_delay_days
  FROM master),
rows AS (SELECT *, coalesce(delivery_delay_days > 0, false) AS is_late FROM delayed)
"""

LINES_CTES = """
raw_lines AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, i.seller_id, i.shipping_limit_date, s.seller_state,
         c.customer_state, """ + _DAYS.format(a="o.order_delivered_customer_date",
                                              b="o.order_estimated_delivery_date") + """
           AS delivery_delay_days
  FROM shop_orders o
  LEFT JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'),
lines AS (SELECT *, coalesce(delivery_delay_days > 0, false) AS is_late FROM raw_lines)
"""

HISTORY_CTES = """,
numbered AS (SELECT row_number() OVER () AS rid, * FROM rows),
history AS (
  SELECT a.rid, CAST(count(b.seller_id) AS BIGINT) AS seller_prior_orders,
         avg(b.review_score) AS seller_avg_score,
         avg(CAST(b.is_late AS DOUBLE)) AS seller_late_rate
  FROM numbered a
  LEFT JOIN rows b ON b.seller_id = a.seller_id
   AND b.order_delivered_customer_date < a.order_purchase_timestamp
  GROUP BY a.rid)
"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


def _summary(value: str, source: str, extra: str = "") -> str:
    return f"""
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max{extra}
FROM (SELECT CAST({value} AS DOUBLE) AS v FROM {source}) s WHERE v IS NOT NULL"""


def _box(ctes: str, source: str, group: str, value: str) -> str:
    return _with(ctes + f"""
, vals AS (SELECT {group} AS g, CAST({value} AS DOUBLE) AS v FROM {source}
           WHERE {group} IS NOT NULL AND {value} IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY g)
""", f"""
SELECT q.g AS {group}, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
            AS BIGINT) AS n_outliers
FROM q JOIN vals USING (g) GROUP BY q.g, q.n, q.q1, q.median, q.q3""")


_LATE = "avg(CAST(is_late AS DOUBLE))"
_BAD = "avg(CAST(is_bad_review AS DOUBLE))"
_REVENUE = "CAST(coalesce(sum(payment_value), 0) AS DOUBLE)"

SCORECARD = f"""
, scorecard AS (
  SELECT seller_id, avg(review_score) AS avg_score, {_LATE} AS late_rate,
         count(*) AS order_count, {_REVENUE} AS revenue
  FROM rows WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 20)
"""

FEATURE_SELECT = """
SELECT r.order_id, r.customer_id, r.order_status, r.order_purchase_timestamp, r.order_approved_at,
       r.order_delivered_carrier_date, r.order_delivered_customer_date,
       r.order_estimated_delivery_date, r.customer_state, r.customer_city,
       r.customer_zip_code_prefix, r.n_items, r.total_price, r.total_freight, r.seller_id,
       r.product_id, r.payment_value, r.payment_installments, r.payment_type, r.n_payment_types,
       r.review_score, r.review_comment_message, r.is_bad_review, r.seller_state,
       r.seller_zip_code_prefix, r.product_category_name_english, r.product_weight_g,
       r.customer_lat, r.customer_lng, r.delivery_delay_days, r.is_late,
       date_diff('microsecond', r.order_purchase_timestamp, r.order_approved_at) / 60000000.0
         AS approval_minutes,
       strftime(r.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       CAST(isodow(r.order_purchase_timestamp) - 1 AS INTEGER) AS purchase_weekday,
       CAST(hour(r.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       h.seller_prior_orders, h.seller_avg_score, h.seller_late_rate
FROM numbered r JOIN history h USING (rid)
"""

MASTER_SELECT = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, customer_state, customer_city, customer_zip_code_prefix,
       n_items, total_price, total_freight, seller_id, product_id, payment_value,
       payment_installments, payment_type, n_payment_types, review_score,
       review_comment_message, is_bad_review, seller_state, seller_zip_code_prefix,
       product_category_name_english, product_weight_g, customer_lat, customer_lng
FROM master
"""


def _null_pct(nulls: str, rows: str) -> str:
    return f"round_even(100.0 * {nulls} / {rows}, 2)"


def _table_profile_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        values = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}', {i})"
                           for i, f in enumerate(schema.fields))
        parts.append(f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
       {len(schema.fields)} AS n_cols, column_name, dtype
FROM (VALUES {values}) t(column_name, dtype, pos)""")
    return "\nUNION ALL\n".join(parts)


def _null_audit_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        counts = ", ".join(f"count(*) FILTER (WHERE {f.name} IS NULL) AS {f.name}"
                           for f in schema.fields)
        names = ", ".join(f.name for f in schema.fields)
        parts.append(f"""SELECT '{table}' AS table_name, column_name, null_count,
       {_null_pct('null_count', 'rows_')} AS pct
FROM (UNPIVOT (SELECT count(*) AS rows_, {counts} FROM {table})
      ON {names} INTO NAME column_name VALUE null_count)
WHERE null_count > 0""")
    return "\nUNION ALL\n".join(parts)


def _duplicate_keys_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{k}' AS key_name, "
        f"CAST(count(*) - count(DISTINCT {k}) - (CASE WHEN count(*) > count({k}) THEN 1 ELSE 0 END) "
        f"AS BIGINT) AS duplicates FROM {t}"
        for t, k in PRIMARY_KEYS.items())


_DIAGNOSTICS = """
SELECT CAST(count(*) FILTER (WHERE order_status = 'delivered'
         AND (order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL))
         AS BIGINT) AS dropped_rows,
       CAST(count(*) FILTER (WHERE order_status = 'delivered'
         AND order_delivered_customer_date IS NOT NULL
         AND order_estimated_delivery_date IS NOT NULL
         AND order_approved_at < order_purchase_timestamp) AS BIGINT) AS approved_before_purchase
FROM shop_orders
"""


def _audit_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        counts = ", ".join(f"count(*) FILTER (WHERE {f.name} IS NULL) AS {f.name}"
                           for f in schema.fields)
        names = ", ".join(f.name for f in schema.fields)
        unpivoted = (f"(UNPIVOT (SELECT count(*) AS rows_, {counts} FROM {table}) "
                     f"ON {names} INTO NAME column_name VALUE nulls)")
        parts.append(f"SELECT 'rows' AS check, '{table}' AS table_name, "
                     f"CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS DOUBLE) AS value "
                     f"FROM {table}")
        parts.append(f"SELECT 'columns', '{table}', NULL, {float(len(schema.fields))}")
        parts.append(f"SELECT 'null_count', '{table}', column_name, CAST(nulls AS DOUBLE) "
                     f"FROM {unpivoted} WHERE nulls > 0")
        parts.append(f"SELECT 'null_pct', '{table}', column_name, "
                     f"{_null_pct('nulls', 'rows_')} FROM {unpivoted} WHERE nulls > 0")
    for t, k in PRIMARY_KEYS.items():
        parts.append(f"SELECT 'duplicate_keys', '{t}', '{k}', CAST(count(*) - count(DISTINCT {k}) "
                     f"- (CASE WHEN count(*) > count({k}) THEN 1 ELSE 0 END) AS DOUBLE) FROM {t}")
    parts.append(f"SELECT 'dropped_rows', 'shop_orders', NULL, CAST(dropped_rows AS DOUBLE) "
                 f"FROM ({_DIAGNOSTICS})")
    parts.append(f"SELECT 'approved_before_purchase', 'shop_orders', NULL, "
                 f"CAST(approved_before_purchase AS DOUBLE) FROM ({_DIAGNOSTICS})")
    return "\nUNION ALL\n".join(parts)


def _master_null_profile_body() -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in MASTER_COLUMNS)
    names = ", ".join(MASTER_COLUMNS)
    pct = _null_pct("nulls", "rows_")
    return (f"SELECT column_name, {pct} AS pct FROM (UNPIVOT (SELECT count(*) AS rows_, {counts} "
            f"FROM master) ON {names} INTO NAME column_name VALUE nulls) WHERE {pct} > 0")


def _ingest_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS n_rows, {len(s.fields)} AS n_columns FROM {t}"
        for t, s in SCHEMAS.items())


QUERY_SQL: dict[str, str] = {
    # cleaning and building
    "build_order_master": _with(MASTER_CTES, MASTER_SELECT),
    "build_order_features": _with(MASTER_CTES + HISTORY_CTES, FEATURE_SELECT),
    "seller_history": _with(MASTER_CTES + HISTORY_CTES, """
SELECT r.order_id, r.seller_id, r.order_purchase_timestamp, h.seller_prior_orders,
       h.seller_avg_score, h.seller_late_rate
FROM numbered r JOIN history h USING (rid)"""),
    "ingest_raw_tables": _ingest_sql(),
    "order_item_totals": _with(TOTALS_CTES, "SELECT * FROM item_totals"),
    "order_payment_totals": _with(TOTALS_CTES, "SELECT * FROM payment_totals"),
    "zip_centroids": _with(TOTALS_CTES, "SELECT * FROM centroids"),
    "translated_products": _with(TOTALS_CTES, "SELECT * FROM products_en"),
    "delivery_lines": _with(LINES_CTES, "SELECT * FROM lines"),
    # data quality
    "table_profile": _table_profile_sql(),
    "null_audit": _null_audit_sql(),
    "duplicate_keys": _duplicate_keys_sql(),
    "cleaning_diagnostics": _DIAGNOSTICS,
    "validate_stages": _with(TOTALS_CTES + """,
clean AS (SELECT * FROM shop_orders WHERE order_status = 'delivered'
          AND order_delivered_customer_date IS NOT NULL
          AND order_estimated_delivery_date IS NOT NULL)""", """
SELECT check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'delivered_date_present' AS check_name,
         count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS v FROM clean
  UNION ALL SELECT 'estimated_date_present',
         count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) FROM clean
  UNION ALL SELECT 'orders_unique', count(*) - count(DISTINCT order_id) FROM clean
  UNION ALL SELECT 'payments_unique', count(*) - count(DISTINCT order_id) FROM payment_totals
  UNION ALL SELECT 'items_unique', count(*) - count(DISTINCT order_id) FROM item_totals)"""),
    "master_null_profile": _with(MASTER_CTES, _master_null_profile_body()),
    "data_quality_audit": _audit_sql(),
    # order activity
    "monthly_order_volume": """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS order_count
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1""",
    "order_status_counts": """
SELECT order_status, count(*) AS n FROM shop_orders WHERE order_status IS NOT NULL GROUP BY 1""",
    "approval_time_stats": _summary(
        "date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 60000000.0",
        "shop_orders", extra=", CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS n_negative"),
    "orders_by_weekday": """
SELECT CAST(d.weekday AS INTEGER) AS weekday, d.day_name, c.n
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
             (5, 'Saturday'), (6, 'Sunday')) d(weekday, day_name)
LEFT JOIN (SELECT isodow(order_purchase_timestamp) - 1 AS weekday, count(*) AS n
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1) c
  ON c.weekday = d.weekday""",
    "orders_by_hour": """
SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS n
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1""",
    # delivery
    "late_delivery_rate": _with(LINES_CTES, f"SELECT {_LATE} AS late_rate FROM lines"),
    "delivery_delay_stats": _with(LINES_CTES, _summary("delivery_delay_days", "lines")),
    "line_late_rate_by_state": _with(LINES_CTES, f"""
SELECT customer_state, {_LATE} AS late_rate, count(*) AS order_count
FROM lines WHERE customer_state IS NOT NULL GROUP BY 1"""),
    "most_late_sellers": _with(LINES_CTES, f"""
SELECT seller_id, {_LATE} AS late_rate, count(*) AS order_count
FROM lines WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
ORDER BY late_rate DESC, seller_id LIMIT 20"""),
    "delay_histogram": _with(LINES_CTES + """,
vals AS (SELECT CAST(least(greatest(delivery_delay_days, -30), 60) AS DOUBLE) AS v
         FROM lines WHERE delivery_delay_days IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
counted AS (SELECT CAST(least(floor((v - lo) * 90 / (hi - lo)) + 1, 90) AS INTEGER) AS bin,
                   count(*) AS n FROM vals, b GROUP BY 1),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(90))""", """
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 90 AS lower, lo + bins.bin * (hi - lo) / 90 AS upper,
       CAST(coalesce(counted.n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN b LEFT JOIN counted ON counted.bin = bins.bin
WHERE b.lo IS NOT NULL"""),
    # reviews
    "review_score_counts": """
SELECT review_score, count(*) AS n FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1""",
    "bad_review_rate": """
SELECT avg(CAST(coalesce(review_score <= 2, false) AS DOUBLE)) AS bad_review_rate
FROM order_reviews""",
    "line_score_by_lateness": _with(LINES_CTES, """
SELECT l.is_late, avg(r.review_score) AS avg_score
FROM order_reviews r JOIN lines l ON l.order_id = r.order_id GROUP BY 1"""),
    "line_delay_box_by_score": _box(LINES_CTES + """,
pairs AS (SELECT r.review_score, l.delivery_delay_days
          FROM order_reviews r JOIN lines l ON l.order_id = r.order_id)""",
                                    "pairs", "review_score", "delivery_delay_days"),
    "review_lag_stats": _summary(
        _DAYS.format(a="r.review_creation_date", b="o.order_delivered_customer_date"),
        "order_reviews r JOIN shop_orders o ON o.order_id = r.order_id"),
    "bad_comment_stats": """
SELECT count(review_comment_message) AS n_with_comment,
       round_even(avg(length(coalesce(review_comment_message, ''))), 1) AS avg_comment_length
FROM order_reviews WHERE review_score <= 2""",
    # payments
    "payment_type_counts": """
SELECT payment_type, count(*) AS n FROM order_payments WHERE payment_type IS NOT NULL GROUP BY 1""",
    "monthly_payment_revenue": """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(coalesce(sum(p.payment_value), 0) AS DOUBLE) AS revenue
FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1""",
    "installment_counts": """
SELECT payment_installments, count(*) AS n FROM order_payments
WHERE payment_type = 'credit_card' AND payment_installments IS NOT NULL GROUP BY 1""",
    "average_installments": """
SELECT avg(payment_installments) AS avg_installments FROM order_payments
WHERE payment_type = 'credit_card'""",
    "delivery_leg_stats": """
SELECT c.customer_state, count(*) AS n_orders,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 86400000000.0)
         AS avg_approval_days,
       avg(date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) / 86400000000.0)
         AS avg_handoff_days,
       avg(date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date)
           / 86400000000.0) AS avg_transit_days,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_estimated_delivery_date)
           / 86400000000.0) AS avg_promised_days,
       avg(date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date)
           / 86400000000.0) AS avg_delay_days
FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL AND c.customer_state IS NOT NULL
GROUP BY 1""",
    "delivery_leg_quantiles": """
WITH base AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL),
legs AS (
  SELECT c.customer_state, 'approval' AS leg, date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 86400000000.0 AS days FROM base o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE c.customer_state IS NOT NULL
  UNION ALL SELECT c.customer_state, 'handoff' AS leg, date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) / 86400000000.0 AS days FROM base o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE c.customer_state IS NOT NULL
  UNION ALL SELECT c.customer_state, 'transit' AS leg, date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400000000.0 AS days FROM base o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE c.customer_state IS NOT NULL
  UNION ALL SELECT c.customer_state, 'promised' AS leg, date_diff('microsecond', o.order_purchase_timestamp, o.order_estimated_delivery_date) / 86400000000.0 AS days FROM base o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE c.customer_state IS NOT NULL
  UNION ALL SELECT c.customer_state, 'delay' AS leg, date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400000000.0 AS days FROM base o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE c.customer_state IS NOT NULL)
SELECT customer_state, leg, count(*) AS n, quantile_cont(days, 0.25) AS p25,
       quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75
FROM legs WHERE days IS NOT NULL GROUP BY 1, 2""",
    "repeat_buyer_share": _with(TOTALS_CTES + """,
per_order AS (
  SELECT DISTINCT o.order_id, o.customer_id FROM shop_orders o
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL),
joined AS (
  SELECT c.customer_state, c.customer_unique_id, p.order_id, pt.payment_value
  FROM per_order p JOIN shop_customers c ON c.customer_id = p.customer_id
  LEFT JOIN payment_totals pt ON pt.order_id = p.order_id
  WHERE c.customer_state IS NOT NULL AND c.customer_unique_id IS NOT NULL),
per_person AS (
  SELECT customer_state, customer_unique_id, count(DISTINCT order_id) AS orders,
         coalesce(sum(payment_value), 0.0) AS value
  FROM joined GROUP BY 1, 2)""", """
SELECT customer_state, count(*) AS n_buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_share,
       CASE WHEN sum(value) > 0
            THEN sum(CASE WHEN orders >= 2 THEN value ELSE 0.0 END) / sum(value) END
         AS repeat_revenue_share
FROM per_person GROUP BY 1"""),
    # geography
    "zip_prefix_count": """
SELECT count(DISTINCT geolocation_zip_code_prefix) AS n_prefixes FROM geolocation""",
    "customers_by_state": """
SELECT customer_state, count(*) AS n,
       count(*) / (SELECT count(*) FROM shop_customers) AS share
FROM shop_customers WHERE customer_state IS NOT NULL GROUP BY 1""",
    "customer_locations": _with(TOTALS_CTES, """
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, g.zip_prefix, g.lat, g.lng, g.state
FROM shop_customers c LEFT JOIN centroids g ON g.zip_prefix = c.customer_zip_code_prefix"""),
    "customer_density_grid": _with(TOTALS_CTES, """
SELECT CAST(floor(g.lat / 0.5) AS BIGINT) AS lat_cell, CAST(floor(g.lng / 0.5) AS BIGINT) AS lng_cell,
       count(*) AS n
FROM shop_customers c JOIN centroids g ON g.zip_prefix = c.customer_zip_code_prefix
WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL GROUP BY 1, 2"""),
    # KPIs on delivered-order rows
    "headline_kpis": _with(MASTER_CTES, f"""
SELECT count(*) AS total_orders, 1 - {_LATE} AS otif_rate, {_BAD} AS bad_review_rate,
       avg(review_score) AS avg_review_score, avg(delivery_delay_days) AS avg_delay_days
FROM rows"""),
    "monthly_kpis": _with(MASTER_CTES, f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, {_REVENUE} AS revenue,
       count(*) AS orders
FROM rows GROUP BY 1"""),
    "late_rate_by_state": _with(MASTER_CTES, f"""
SELECT customer_state, {_LATE} AS late_rate, count(*) AS order_count,
       (SELECT {_LATE} FROM rows) AS overall_late_rate
FROM rows WHERE customer_state IS NOT NULL GROUP BY 1"""),
    "seller_scorecard": _with(MASTER_CTES + SCORECARD, "SELECT * FROM scorecard"),
    "best_rated_sellers": _with(MASTER_CTES + SCORECARD, """
SELECT *, substr(seller_id, 1, 8) AS seller_label FROM scorecard
ORDER BY avg_score DESC NULLS LAST, seller_id LIMIT 10"""),
    "worst_rated_sellers": _with(MASTER_CTES + SCORECARD, """
SELECT *, substr(seller_id, 1, 8) AS seller_label FROM scorecard
ORDER BY avg_score ASC NULLS LAST, seller_id LIMIT 10"""),
    "top_revenue_sellers": _with(MASTER_CTES, f"""
SELECT seller_id, substr(seller_id, 1, 8) AS seller_label, {_REVENUE} AS revenue,
       count(*) AS orders
FROM rows WHERE seller_id IS NOT NULL GROUP BY seller_id
ORDER BY revenue DESC, seller_id LIMIT 10"""),
    "delivered_score_counts": _with(MASTER_CTES, """
SELECT review_score, count(*) AS n FROM rows WHERE review_score IS NOT NULL GROUP BY 1"""),
    "score_by_lateness": _with(MASTER_CTES, """
SELECT is_late, avg(review_score) AS avg_score FROM rows GROUP BY 1"""),
    "delivered_monthly_volume": _with(MASTER_CTES, """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS order_count
FROM rows GROUP BY 1"""),
    "delay_box_by_score": _box(
        MASTER_CTES + ", kept AS (SELECT * FROM rows WHERE delivery_delay_days BETWEEN -10 AND 30)",
        "kept", "review_score", "delivery_delay_days"),
    "order_payment_mix": _with(MASTER_CTES, """
SELECT payment_type, count(*) AS n,
       count(*) / (SELECT count(payment_type) FROM rows) AS share
FROM rows WHERE payment_type IS NOT NULL GROUP BY 1"""),
    "state_options": _with(MASTER_CTES, """
SELECT DISTINCT customer_state FROM rows WHERE customer_state IS NOT NULL"""),
    "seller_complaint_ranking": _with(MASTER_CTES, f"""
SELECT seller_id, {_BAD} AS bad_review_rate, count(*) AS order_count
FROM rows WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
ORDER BY bad_review_rate DESC NULLS LAST, seller_id LIMIT 10"""),
    "category_performance": _with(MASTER_CTES, f"""
SELECT product_category_name_english, count(*) AS order_count, {_REVENUE} AS revenue,
       {_LATE} AS late_rate, {_BAD} AS bad_review_rate, avg(review_score) AS avg_review_score
FROM rows GROUP BY 1"""),
    "seller_customer_state_matrix": _with(MASTER_CTES, f"""
SELECT seller_state, customer_state, count(*) AS order_count, {_LATE} AS late_rate,
       avg(delivery_delay_days) AS avg_delay_days
FROM rows WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2"""),
    "monthly_late_rate_by_state": _with(MASTER_CTES, f"""
SELECT customer_state, strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS order_count, {_LATE} AS late_rate
FROM rows WHERE customer_state IS NOT NULL GROUP BY 1, 2"""),
    "bad_review_words": r"""
WITH comments AS (SELECT row_number() OVER () AS id, coalesce(review_score <= 2, false) AS bad,
                         review_comment_message AS message
                  FROM order_reviews WHERE review_comment_message IS NOT NULL),
words AS (SELECT DISTINCT id, bad, lower(unnest(regexp_extract_all(message, '\p{L}[\p{L}\p{M}]*'))) AS word FROM comments)
SELECT word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS other_reviews,
       avg(bad::int) AS bad_rate, (SELECT avg(bad::int) FROM comments) AS overall_bad_rate
FROM words GROUP BY word""",
    "buyer_cohort_retention": """
WITH bought AS (SELECT DISTINCT customer_unique_id AS buyer, date_trunc('month', order_purchase_timestamp) AS month
                FROM shop_orders JOIN shop_customers USING (customer_id)),
firsts AS (SELECT buyer, min(month) AS first FROM bought GROUP BY 1),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, month) AS months_since_first,
       count(*) AS buyers, cohort_size, count(*) / cohort_size AS retention
FROM bought JOIN firsts USING (buyer) JOIN sizes USING (first) GROUP BY first, month, cohort_size""",
    "broken_links": " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, count({column}) AS n_rows,
       count({column}) FILTER ({column} NOT IN (SELECT {there} FROM {target} WHERE {there} IS NOT NULL)) AS broken_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {there} FROM {target} WHERE {there} IS NOT NULL)) AS missing_keys
FROM {table}""" for table, column, target, there in LINKS),
    "late_handoffs_by_seller": f"""
WITH lines AS (
  SELECT i.seller_id, o.order_delivered_carrier_date AS carrier, i.shipping_limit_date AS due,
         coalesce({_DAYS.format(a="o.order_delivered_customer_date", b="o.order_estimated_delivery_date")} > 0, false) AS late
  FROM shop_orders o JOIN order_items i USING (order_id) WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL)
SELECT seller_id, count(*) AS order_count, count(*) FILTER (carrier > due) AS late_handoffs,
       count(*) FILTER (late) AS late_deliveries, count(*) FILTER (late AND carrier > due) AS late_after_late_handoff,
       count(*) FILTER (late AND carrier <= due) AS late_after_timely_handoff,
       count(*) FILTER (late AND carrier IS NULL) AS late_after_unknown_handoff
FROM lines GROUP BY 1""",
    "delivery_by_distance": _with(TOTALS_CTES + f""",
lines AS (
  SELECT i.freight_value, date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400000000.0
           AS transit,
         coalesce({_DAYS.format(a="o.order_delivered_customer_date", b="o.order_estimated_delivery_date")} > 0, false) AS is_late,
         pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2) AS part
  FROM shop_orders o JOIN order_items i USING (order_id)
  LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN centroids a ON a.zip_prefix = s.seller_zip_code_prefix
  LEFT JOIN centroids b ON b.zip_prefix = c.customer_zip_code_prefix
  WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL)
""", """
SELECT CAST(floor(CASE WHEN NOT isnan(part) THEN 2 * 6371 * asin(sqrt(least(part, 1.0))) END / 250) * 250 AS INT) AS distance_from_km,
       count(*) AS order_count, avg(CAST(is_late AS DOUBLE)) AS late_rate, avg(transit) AS avg_transit_days,
       avg(freight_value) AS avg_freight
FROM lines GROUP BY 1"""),
    "return_after_first_delivery": f"""
WITH bought AS (SELECT DISTINCT c.customer_unique_id AS buyer, o.* FROM shop_orders o JOIN shop_customers c USING (customer_id)
                WHERE c.customer_unique_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY order_purchase_timestamp, order_id) AS place FROM bought
           WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL),
firsts AS (
  SELECT buyer, order_id, order_delivered_customer_date AS arrival,
         {_DAYS.format(a="order_delivered_customer_date", b="order_estimated_delivery_date")} > 0 AS is_late,
         (SELECT bool_or(coalesce(r.review_score <= 2, false)) FROM order_reviews r WHERE r.order_id = ranked.order_id) AS is_bad_review,
  FROM ranked WHERE place = 1 AND order_delivered_customer_date + INTERVAL 180 DAY
                                  <= (SELECT max(order_purchase_timestamp) FROM shop_orders)),
judged AS (SELECT *, EXISTS (SELECT 1 FROM bought b WHERE b.buyer = f.buyer AND b.order_id <> f.order_id
                               AND b.order_purchase_timestamp > f.arrival
                               AND b.order_purchase_timestamp <= f.arrival + INTERVAL 180 DAY) AS returned FROM firsts f)
SELECT is_late, is_bad_review, count(*) AS buyers, count(*) FILTER (returned) AS returned,
       count(*) FILTER (returned) / count(*) AS return_rate
FROM judged GROUP BY 1, 2""",
}
