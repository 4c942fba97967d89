"""Data-quality audit of the raw tables and of pipeline stages.

Each table is scanned once per kind of check: a single global aggregate
computes its row count and every column's null count together, and a grouped
count on the key gives its duplicate count. Long-format results are produced
with ``inline`` over an array of structs built from that one aggregate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercado.operators.prepare import (
    delivered_orders,
    order_item_totals,
    order_payment_totals,
)
from mercado.sources.schemas import LINKS, ORDINAL, PRIMARY_KEYS


def _data_columns(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name != ORDINAL]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _sql_str(text: str | None) -> str:
    return "CAST(NULL AS STRING)" if text is None else "'" + text.replace("'", "''") + "'"


def _null_pct_sql(nulls: str, rows: str) -> str:
    # Double literals (``D``), so the half-even rounding sees the double value.
    return f"rint(try_divide(100.0D * {nulls}, {rows}) * 100.0D) / 100.0D"


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Shape and column types: ``table_name, n_rows, n_cols, column_name, dtype``."""
    frames = []
    for name, df in tables.items():
        fields = _data_columns(df)
        described = ", ".join(f"named_struct('column_name', {_sql_str(f.name)}, "
                              f"'dtype', {_sql_str(f.dataType.simpleString())})" for f in fields)
        frames.append(df.selectExpr("count(1) AS n_rows").selectExpr(
            f"{_sql_str(name)} AS table_name", "n_rows", f"{len(fields)} AS n_cols",
            f"inline(array({described}))"))
    return _union_all(frames)


def _null_counts(df: DataFrame) -> DataFrame:
    """One row per data column with nulls counted: ``column_name, nulls, rows``.

    A single aggregate computes every column's null count in one scan; the
    long format comes from ``inline`` over that one row.
    """
    fields = [f.name for f in _data_columns(df)]
    aggs = ["count(1) AS `__rows`", *[f"count_if(`{c}` IS NULL) AS `n__{c}`" for c in fields]]
    entries = ", ".join(f"named_struct('column_name', {_sql_str(c)}, 'nulls', `n__{c}`, "
                        f"'rows', `__rows`)" for c in fields)
    return df.selectExpr(*aggs).selectExpr(f"inline(array({entries}))")


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with nulls: ``table_name, column_name, null_count, pct``.

    ``pct`` is 100 * nulls / rows, rounded half-even to two places. Only SQL
    nulls count; blank text is a value. Columns without nulls give no row.
    """
    return _union_all([
        _null_counts(df).where("nulls > 0").selectExpr(
            f"{_sql_str(name)} AS table_name", "column_name", "nulls AS null_count",
            f"{_null_pct_sql('nulls', 'rows')} AS pct")
        for name, df in tables.items()])


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """One row, ``duplicates``: rows minus distinct key values, null counting as one value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("duplicates")))


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Surplus rows per primary key: ``table_name, key_name, duplicates``."""
    return _union_all([
        duplicate_count(tables[t], k).select(F.lit(t).alias("table_name"),
                                             F.lit(k).alias("key_name"), "duplicates")
        for t, k in keys.items()])


def _diagnostic_aggs():
    delivered = F.col("order_status") == F.lit("delivered")
    missing = (F.col("order_delivered_customer_date").isNull()
               | F.col("order_estimated_delivery_date").isNull())
    early = F.col("order_approved_at") < F.col("order_purchase_timestamp")
    return [F.count_if(delivered & missing).alias("dropped_rows"),
            F.count_if(delivered & ~missing & F.coalesce(early, F.lit(False)))
            .alias("approved_before_purchase")]


def cleaning_diagnostics(orders: DataFrame) -> DataFrame:
    """One row: delivered rows lost to a missing delivery date, and kept rows
    approved before purchase (a null approval does not count)."""
    return orders.agg(*_diagnostic_aggs())


def validate_stages(orders: DataFrame, payment_totals: DataFrame, item_totals: DataFrame,
                    strict: bool = False) -> DataFrame:
    """Five integrity checks before the master join: ``check_name, violations, passed``.

    The two date checks come from one aggregate over the cleaned orders; each
    uniqueness check is a grouped count on ``order_id``. With ``strict`` the
    checks run at once and a failure raises ``ValueError``.
    """
    cleaned = delivered_orders(orders)
    dates = cleaned.selectExpr(
        "count_if(order_delivered_customer_date IS NULL) AS d",
        "count_if(order_estimated_delivery_date IS NULL) AS e",
    ).selectExpr("inline(array(named_struct('check_name', 'delivered_date_present', 'v', d), "
                 "named_struct('check_name', 'estimated_date_present', 'v', e)))")
    unique = [duplicate_count(df, "order_id").selectExpr(f"'{name}' AS check_name",
                                                        "duplicates AS v")
              for name, df in (("orders_unique", cleaned), ("payments_unique", payment_totals),
                               ("items_unique", item_totals))]
    checks = _union_all([dates, *unique]).select(
        "check_name", F.col("v").cast("bigint").alias("violations"),
        (F.col("v") == 0).alias("passed"))
    if strict:
        failed = checks.where(~F.col("passed")).select("check_name").limit(5).collect()
        if failed:
            raise ValueError("stage checks failed: " + ", ".join(r[0] for r in failed))
    return checks


def master_build_report(tables: dict[str, DataFrame], item_totals: DataFrame | None = None,
                        payment_totals: DataFrame | None = None) -> DataFrame:
    """Cleaning diagnostics and stage checks in one frame: ``check_name, violations, passed``.

    The two diagnostics (``dropped_rows``, ``approved_before_purchase``) are
    counts, not checks, so their ``passed`` is null.
    """
    if item_totals is None:
        item_totals = order_item_totals(tables["order_items"])
    if payment_totals is None:
        payment_totals = order_payment_totals(tables["order_payments"])
    orders = tables["shop_orders"]
    diagnostics = cleaning_diagnostics(orders).selectExpr(
        "inline(array(named_struct('check_name', 'dropped_rows', 'violations', dropped_rows, "
        "'passed', CAST(NULL AS BOOLEAN)), named_struct('check_name', "
        "'approved_before_purchase', 'violations', approved_before_purchase, "
        "'passed', CAST(NULL AS BOOLEAN))))")
    checks = validate_stages(orders, payment_totals, item_totals)
    return diagnostics.unionByName(checks)


def expected_master_rows(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row, ``rows``: how many rows the order master must have.

    Each cleaned order row contributes one row per review of its order, or one
    row when it has none. Computed from two tables only, it checks a written
    master without rebuilding it.
    """
    per_order = (reviews.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("reviews")))
    return (delivered_orders(orders).select("order_id").join(per_order, "order_id", "left")
            .agg(F.coalesce(F.sum(F.greatest(F.coalesce("reviews", F.lit(0)), F.lit(1))),
                            F.lit(0)).cast("bigint").alias("rows")))


def missing_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys that lead nowhere: ``table_name, column_name, target_table, missing_key, n_rows``.

    Every link of ``LINKS`` is checked. Keys are counted before they are looked up, so a
    frequent one is a single row then, and each key is looked for once in the target, however
    often it stands there. A null key is no link.
    """
    def missing(table: str, column: str, target: str, there: str) -> DataFrame:
        keys = tables[table].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
        found = tables[target].select(F.col(there).alias("key")).distinct()
        return (keys.where(F.col("key").isNotNull()).join(found, "key", "left_anti")
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"),
                        F.col("key").cast("string").alias("missing_key"), "n_rows"))
    return _union_all([missing(*link) for link in LINKS])


def broken_links(tables: dict[str, DataFrame], missing: DataFrame) -> DataFrame:
    """Each link with its rows, those whose key leads nowhere, and how many such keys there are.

    ``missing`` is the result of :func:`missing_keys`, perhaps as a written table. Returns
    ``table_name, column_name, target_table, n_rows, broken_rows, missing_keys``; a sound link has 0 and 0.
    """
    totals = []
    for name in dict.fromkeys(table for table, *_ in LINKS):
        links = [(column, target) for table, column, target, _ in LINKS if table == name]
        counted = tables[name].agg(*[F.count(column).alias(column) for column, _ in links])
        totals.append(counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*[F.struct(
            F.lit(column).alias("column_name"), F.lit(target).alias("target_table"), F.col(column).alias("n_rows"))
            for column, target in links]))))
    broken = missing.groupBy("table_name", "column_name").agg(F.sum("n_rows").alias("broken_rows"),
                                                              F.count(F.lit(1)).alias("missing_keys"))
    return (_union_all(totals).join(broken, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "target_table", "n_rows", F.coalesce("broken_rows", F.lit(0)).alias("broken_rows"),
                    F.coalesce("missing_keys", F.lit(0)).alias("missing_keys")))


def master_null_profile(master: DataFrame) -> DataFrame:
    """Null percentage per master column, largest first: ``column_name, pct``.

    The ``pct > 0`` filter applies after rounding, so shares under 0.005% vanish.
    """
    return (_null_counts(master)
            .selectExpr("column_name", f"{_null_pct_sql('nulls', 'rows')} AS pct")
            .where("pct > 0")
            .orderBy(F.col("pct").desc(), "column_name"))


def data_quality_audit(tables: dict[str, DataFrame],
                       keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Every raw-table check in one long table: ``check, table_name, column_name, value``.

    Checks: ``rows``, ``columns``, ``null_count`` and ``null_pct`` (columns
    with nulls only), ``duplicate_keys`` (per primary key) and, on the orders
    table, ``dropped_rows`` and ``approved_before_purchase``. Each table is
    scanned once for its shape, nulls and diagnostics; the long format comes
    from one ``inline`` over the single aggregate row, written as SQL text so
    that wide tables stay cheap to plan.
    """
    def entry(check: str, column: str | None, value: str, keep: str = "true") -> str:
        return (f"named_struct('check', {_sql_str(check)}, 'column_name', {_sql_str(column)}, "
                f"'value', CAST({value} AS DOUBLE), 'keep', {keep})")

    frames = []
    for name, df in tables.items():
        fields = [f.name for f in _data_columns(df)]
        aggs = ["count(1) AS `__rows`",
                *[f"count_if(`{c}` IS NULL) AS `n__{c}`" for c in fields]]
        entries = [entry("rows", None, "`__rows`"), entry("columns", None, str(len(fields)))]
        for c in fields:
            nulls = f"`n__{c}`"
            entries.append(entry("null_count", c, nulls, f"{nulls} > 0"))
            entries.append(entry("null_pct", c, _null_pct_sql(nulls, "`__rows`"), f"{nulls} > 0"))
        if name == "shop_orders":
            aggs += [
                "count_if(order_status = 'delivered' AND (order_delivered_customer_date IS NULL"
                " OR order_estimated_delivery_date IS NULL)) AS `__dropped`",
                "count_if(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL"
                " AND order_estimated_delivery_date IS NOT NULL"
                " AND coalesce(order_approved_at < order_purchase_timestamp, false)) AS `__early`",
            ]
            entries += [entry("dropped_rows", None, "`__dropped`"),
                        entry("approved_before_purchase", None, "`__early`")]
        frames.append(df.selectExpr(*aggs)
                      .selectExpr(f"inline(array({', '.join(entries)}))")
                      .where("keep")
                      .selectExpr("check", f"{_sql_str(name)} AS table_name", "column_name",
                                  "value"))
    for table, key in keys.items():
        frames.append(duplicate_count(tables[table], key).selectExpr(
            "'duplicate_keys' AS check", f"{_sql_str(table)} AS table_name",
            f"{_sql_str(key)} AS column_name", "CAST(duplicates AS DOUBLE) AS value"))
    return _union_all(frames)
