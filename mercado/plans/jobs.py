"""End-to-end jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables
(``<table>.parquet`` each) and returns the job's result as a DataFrame.
Report jobs are lazy plans over the raw scans; jobs that produce tables
(ingest, master, features, models, predictions) write them under an output
folder, by default a fresh folder under the session's ``spark.checkpoint.dir``,
and return the written table read back, so later stages start from Parquet
rather than from a long lineage.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from mercado.operators import (
    delivery,
    engineered,
    features,
    geography,
    kpis,
    models,
    orders,
    payments,
    prepare,
    quality,
    reviews,
)
from mercado.session import apply_session_conf, fresh_work_dir, work_dir
from mercado.sources.schemas import TABLE_NAMES
from mercado.sources.tables import (
    ingest_raw_tables as _ingest,
)
from mercado.sources.tables import (
    ingest_csv_tables,
    read_raw_table,
    read_raw_tables,
    read_table,
    verify_roundtrip,
    write_table,
)

log = logging.getLogger(__name__)

DELIVERY_TABLES = ["shop_orders", "order_items", "sellers", "shop_customers"]


def _tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Typed tables of the folder as it is now: each job lists the files anew."""
    apply_session_conf(spark)
    return read_raw_tables(spark, source_dir, TABLE_NAMES if names is None else names)


def _lines(spark: SparkSession, source_dir: str, *states: str) -> DataFrame:
    """Delivery lines with those of ``seller_state`` and ``customer_state`` that a report uses."""
    apply_session_conf(spark)
    tables = {t: read_raw_table(spark, source_dir, t, with_ordinal=False) for t in DELIVERY_TABLES}
    return prepare.delivery_lines(tables, [c for c in prepare.DELIVERY_LINE_COLUMNS
                                           if c in states or not c.endswith("_state")])


class _AsNeeded(dict):
    """Tables of a folder that are opened when a job first uses them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self.source = spark, source_dir

    def __missing__(self, table: str) -> DataFrame:
        self[table] = read_raw_table(*self.source, table)
        return self[table]


_DELIVERED = [*prepare.ORDER_COLUMNS, "review_score", "is_bad_review"]


def delivered_rows(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Master rows with delay columns: what the KPI reports aggregate.

    Besides orders and reviews only the tables that give ``columns`` are joined.
    """
    apply_session_conf(spark)
    return prepare.with_delivery_delay(prepare.order_master(
        _AsNeeded(spark, source_dir), columns=[*_DELIVERED, *columns]))


# ---------------------------------------------------------------- ingest and build


def ingest_raw_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Type the nine raw tables and write them; one summary row per table."""
    apply_session_conf(spark)
    out_dir = out_dir or fresh_work_dir(spark, "raw_typed")
    return _ingest(spark, source_dir, out_dir)


def build_order_master_job(spark: SparkSession, source_dir: str, out_path: str | None = None,
                           strict: bool = False) -> dict[str, DataFrame]:
    """Clean, check, join and write the order master.

    Reports the cleaning diagnostics and the five stage checks in one small
    action (raising on a failed check when ``strict``), writes the master
    (replacing any table at ``out_path``), reloads it and confirms its column
    set and its row count against the count implied by the orders and
    reviews. Returns the frames ``master`` (the written table), ``report``
    (diagnostics and checks), ``write`` and ``roundtrip``.
    """
    tables = _tables(spark, source_dir)
    out_path = out_path or os.path.join(fresh_work_dir(spark, "order_master"), "master")
    # The per-order totals feed both the stage checks and the master join;
    # kept (memory, then disk) between the two actions instead of aggregated twice.
    item_totals = prepare.order_item_totals(tables["order_items"]).persist(
        StorageLevel.MEMORY_AND_DISK)
    payment_totals = prepare.order_payment_totals(tables["order_payments"]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        report = quality.master_build_report(tables, item_totals, payment_totals)
        rows = report.collect()
        for row in rows:
            log.log(logging.WARNING if row.passed is False else logging.INFO,
                    "order master check: %s", row.asDict())
        failed = [r.check_name for r in rows if r.passed is False]
        if strict and failed:
            raise ValueError("stage checks failed: " + ", ".join(failed))
        master = prepare.order_master(tables, item_totals, payment_totals)
        written = write_table(master, out_path)
    finally:
        item_totals.unpersist()
        payment_totals.unpersist()
    expected = quality.expected_master_rows(tables["shop_orders"], tables["order_reviews"])
    roundtrip = verify_roundtrip(master, out_path, expected_rows=expected.first()[0])
    check = roundtrip.first()
    log.info("order master written: %s", check.asDict())
    if not check.matches:
        raise ValueError(f"written master does not match: {check.asDict()}")
    return {"master": read_table(spark, out_path), "report": report,
            "write": written, "roundtrip": roundtrip}


def build_order_master(spark: SparkSession, source_dir: str, out_path: str | None = None
                       ) -> DataFrame:
    """The written order master (29 columns)."""
    return build_order_master_job(spark, source_dir, out_path)["master"]


def build_master_from_csv(spark: SparkSession, paths: dict[str, str], out_dir: str | None = None
                          ) -> DataFrame:
    """The order master from headed CSV exports, one path per table name.

    The exports are typed and written once; the master is built from those tables.
    """
    apply_session_conf(spark)
    out_dir = out_dir or fresh_work_dir(spark, "from_csv")
    typed = os.path.join(out_dir, "typed")
    ingest_csv_tables(spark, paths, typed)
    return build_order_master(spark, typed, os.path.join(out_dir, "master"))


def build_order_features(spark: SparkSession, source_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Build and write the master, then the feature table from it; returns the features."""
    out_dir = out_dir or fresh_work_dir(spark, "order_features")
    master = build_order_master(spark, source_dir, os.path.join(out_dir, "master"))
    path = os.path.join(out_dir, "features")
    write_table(features.order_features(master), path)
    return read_table(spark, path)


def seller_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each master row's seller record before its purchase.

    The master's few needed columns are checkpointed to the shared checkpoint
    folder first, because the history reads them three times (events, probes
    and the rows it answers) and their join should run once.
    """
    work_dir(spark)
    apply_session_conf(spark)
    master = prepare.order_master(_AsNeeded(spark, source_dir), columns=features.HISTORY_INPUTS).checkpoint()
    return features.seller_history(master)


# ---------------------------------------------------------------- cleaning steps


def delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lines(spark, source_dir, "seller_state", "customer_state")


def order_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.order_item_totals(_tables(spark, source_dir, ["order_items"])["order_items"])


def order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["order_payments"])
    return prepare.order_payment_totals(t["order_payments"])


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.zip_centroids(_tables(spark, source_dir, ["geolocation"])["geolocation"])


def translated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["products", "category_translation"])
    return prepare.translated_products(t["products"], t["category_translation"])


# ---------------------------------------------------------------- data quality


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_profile(_tables(spark, source_dir))


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_audit(_tables(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(
        _tables(spark, source_dir, ["shop_orders", "shop_customers", "products", "sellers"]))


def cleaning_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_diagnostics(_tables(spark, source_dir, ["shop_orders"])["shop_orders"])


def validate_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["shop_orders", "order_payments", "order_items"])
    return quality.validate_stages(t["shop_orders"],
                                   prepare.order_payment_totals(t["order_payments"]),
                                   prepare.order_item_totals(t["order_items"]))


def master_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.master_null_profile(prepare.order_master(_tables(spark, source_dir)))


def broken_links(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Count the keys of each link that lead nowhere, and write them with their rows to ``out_path``."""
    tables = _tables(spark, source_dir)
    path = out_path or os.path.join(fresh_work_dir(spark, "broken_links"), "missing_keys")
    write_table(quality.missing_keys(tables), path)
    return quality.broken_links(tables, read_table(spark, path))


def data_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.data_quality_audit(_tables(spark, source_dir))


# ---------------------------------------------------------------- order activity


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir, ["shop_orders"])["shop_orders"]


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.monthly_order_volume(_orders(spark, source_dir))


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_status_counts(_orders(spark, source_dir))


def approval_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.approval_time_stats(_orders(spark, source_dir))


def orders_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.orders_by_weekday(_orders(spark, source_dir))


def orders_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.orders_by_hour(_orders(spark, source_dir))


# ---------------------------------------------------------------- delivery


def late_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_delivery_rate(_lines(spark, source_dir))


def delivery_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delivery_delay_stats(_lines(spark, source_dir))


def line_late_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.line_late_rate_by_state(_lines(spark, source_dir, "customer_state"))


def most_late_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.most_late_sellers(_lines(spark, source_dir))


def seller_late_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.seller_late_rate_trend(_lines(spark, source_dir))


def late_handoffs_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["shop_orders", "order_items"])
    return delivery.late_handoffs_by_seller(prepare.delivery_lines(
        t, ["seller_id", "shipping_limit_date", "order_delivered_carrier_date", "is_late"]))


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, [*DELIVERY_TABLES, "geolocation"])
    lines = prepare.delivery_lines(t, ["seller_id", "customer_id", "order_delivered_carrier_date",
                                       "order_delivered_customer_date", "freight_value", "is_late"])
    return delivery.delivery_by_distance(lines, t["sellers"], t["shop_customers"], t["geolocation"])


def delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delay_histogram(_lines(spark, source_dir))


def delivery_leg_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["shop_orders", "shop_customers"])
    return delivery.delivery_leg_stats(t["shop_orders"], t["shop_customers"])


def delivery_leg_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["shop_orders", "shop_customers"])
    return delivery.delivery_leg_quantiles(t["shop_orders"], t["shop_customers"])


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.approx_delay_quantiles(_lines(spark, source_dir, "customer_state"))


# ---------------------------------------------------------------- reviews


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir, ["order_reviews"])["order_reviews"]


def review_score_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_score_counts(_reviews(spark, source_dir))


def bad_review_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.bad_review_rate(_reviews(spark, source_dir))


def line_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.line_score_by_lateness(_reviews(spark, source_dir), _lines(spark, source_dir))


def line_delay_box_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.line_delay_box_by_score(_reviews(spark, source_dir),
                                           _lines(spark, source_dir))


def review_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_lag_stats(_reviews(spark, source_dir), _orders(spark, source_dir))


def bad_comment_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.bad_comment_stats(_reviews(spark, source_dir))


def bad_review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.bad_review_words(_reviews(spark, source_dir))


def bad_comment_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.bad_comment_sample(_reviews(spark, source_dir))


# ---------------------------------------------------------------- payments


def _payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir, ["order_payments"])["order_payments"]


def payment_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_type_counts(_payments(spark, source_dir))


def monthly_payment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.monthly_payment_revenue(_payments(spark, source_dir),
                                            _orders(spark, source_dir))


def installment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.installment_counts(_payments(spark, source_dir))


def unreconciled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["order_items", "order_payments", "shop_orders"])
    return payments.unreconciled_orders(t["order_items"], t["order_payments"], t["shop_orders"])


def average_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.average_installments(_payments(spark, source_dir))


# ---------------------------------------------------------------- geography


def _geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir, ["geolocation"])["geolocation"]


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir, ["shop_customers"])["shop_customers"]


def zip_prefix_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.zip_prefix_count(_geo(spark, source_dir))


def customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.customers_by_state(_customers(spark, source_dir))


def customer_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.customer_locations(_customers(spark, source_dir), _geo(spark, source_dir))


def customer_density_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.customer_density_grid(customer_locations(spark, source_dir))


def repeat_buyer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["shop_orders", "shop_customers", "order_payments"])
    return geography.repeat_buyer_share(t["shop_orders"], t["shop_customers"],
                                        prepare.order_payment_totals(t["order_payments"]))


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.buyer_cohort_retention(_orders(spark, source_dir), _customers(spark, source_dir))


def return_after_first_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.return_after_first_delivery(_orders(spark, source_dir), _customers(spark, source_dir),
                                                 _reviews(spark, source_dir))


def approx_distinct_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return geography.approx_distinct_buyers_by_state(_customers(spark, source_dir))


# ---------------------------------------------------------------- KPIs


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.headline_kpis(delivered_rows(spark, source_dir))


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_kpis(delivered_rows(spark, source_dir, "payment_value"))


def late_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.late_rate_by_state(delivered_rows(spark, source_dir, "customer_state"))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.seller_scorecard(delivered_rows(spark, source_dir, "seller_id", "payment_value"))


def best_rated_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.best_rated_sellers(kpis.seller_scorecard(delivered_rows(spark, source_dir, "seller_id", "payment_value")))


def worst_rated_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.worst_rated_sellers(kpis.seller_scorecard(delivered_rows(spark, source_dir, "seller_id", "payment_value")))


def top_revenue_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_revenue_sellers(delivered_rows(spark, source_dir, "seller_id", "payment_value"))


def delivered_score_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.delivered_score_counts(delivered_rows(spark, source_dir))


def score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.score_by_lateness(delivered_rows(spark, source_dir))


def delivered_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.delivered_monthly_volume(delivered_rows(spark, source_dir))


def delay_box_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.delay_box_by_score(delivered_rows(spark, source_dir))


def order_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.order_payment_mix(delivered_rows(spark, source_dir, "payment_type"))


def state_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.state_options(delivered_rows(spark, source_dir, "customer_state"))


def seller_complaint_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.seller_complaint_ranking(delivered_rows(spark, source_dir, "seller_id"))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.category_performance(delivered_rows(spark, source_dir, "product_category_name_english", "payment_value"))


def seller_customer_state_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.seller_customer_state_matrix(delivered_rows(spark, source_dir, "seller_state", "customer_state"))


def monthly_late_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_late_rate_by_state(delivered_rows(spark, source_dir, "customer_state"))


def state_panels(spark: SparkSession, feature_table: str, state: str | None = None
                 ) -> dict[str, DataFrame]:
    """Every dashboard panel for one state, or for all, from a written feature table."""
    apply_session_conf(spark)
    return kpis.state_dashboard(read_table(spark, feature_table), state)


def state_dashboard(spark: SparkSession, source_dir: str, feature_table: str | None = None) -> DataFrame:
    """The numbers of all panels for every choice of the state filter.

    They come from the written ``feature_table``; it is built first if none is given. It is
    read once, for a small summary that is written for the panels to share.
    """
    apply_session_conf(spark)
    rows = read_table(spark, feature_table) if feature_table else build_order_features(spark, source_dir)
    path = fresh_work_dir(spark, "dashboard_summary")
    write_table(kpis.dashboard_summary(rows), path)
    return kpis.every_dashboard(read_table(spark, path))


# ---------------------------------------------------------------- features and models


def _features(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    return build_order_features(spark, source_dir, os.path.join(out_dir, "tables"))


def engineered_feature_table(spark: SparkSession, source_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Build and write the 38-feature table for the bad-review models."""
    out_dir = out_dir or fresh_work_dir(spark, "engineered")
    feats = _features(spark, source_dir, out_dir)
    path = os.path.join(out_dir, "engineered")
    write_table(engineered.engineered_feature_table(feats, _tables(spark, source_dir)), path)
    return read_table(spark, path)


def train_bad_review_models_job(spark: SparkSession, source_dir: str, out_dir: str | None = None
                                ) -> dict[str, object]:
    """Build features, fit, save and evaluate both bad-review models.

    Returns ``metrics`` (a DataFrame), ``features`` (the written feature
    table) and ``model_dir`` (where ``logistic_regression`` and
    ``random_forest`` are saved).
    """
    out_dir = out_dir or fresh_work_dir(spark, "bad_review_models")
    feats = _features(spark, source_dir, out_dir)
    model_dir = os.path.join(out_dir, "models")
    metrics = models.train_bad_review_models(spark, feats, model_dir)
    return {"metrics": metrics, "features": feats, "model_dir": model_dir}


def train_bad_review_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_bad_review_models_job(spark, source_dir)["metrics"]


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked importances of the bad-review random forest."""
    run = train_bad_review_models_job(spark, source_dir)
    model = PipelineModel.load(os.path.join(run["model_dir"], "random_forest"))
    return models.ranked_importances(spark, model)


def score_orders(spark: SparkSession, source_dir: str, model_path: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Score every feature row with a saved bad-review model and write the predictions.

    Without ``model_path`` the models are trained first and the logistic
    regression is used.
    """
    out_dir = out_dir or fresh_work_dir(spark, "scored_orders")
    if model_path is None:
        run = train_bad_review_models_job(spark, source_dir, out_dir)
        model_path = os.path.join(run["model_dir"], "logistic_regression")
        feats = run["features"]
    else:
        feats = _features(spark, source_dir, out_dir)
    path = os.path.join(out_dir, "predictions")
    write_table(models.score_orders(model_path, feats), path)
    return read_table(spark, path)


def late_delivery_drivers(spark: SparkSession, source_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Ranked pre-delivery drivers of late delivery from a saved forest."""
    out_dir = out_dir or fresh_work_dir(spark, "late_drivers")
    feats = _features(spark, source_dir, out_dir)
    return models.late_delivery_drivers(spark, feats, os.path.join(out_dir, "late_forest"))


def open_order_late_risk(spark: SparkSession, source_dir: str, model_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Predict which orders still under way will arrive late, and write the predictions.

    Without ``model_path`` a forest is first fitted to the delivered orders and saved.
    """
    out_dir = out_dir or fresh_work_dir(spark, "open_order_risk")
    feats = _features(spark, source_dir, out_dir)
    if model_path is None:
        model_path = os.path.join(out_dir, "late_risk_forest")
        models.fit_late_risk(feats, model_path)
    path = os.path.join(out_dir, "predictions")
    write_table(models.late_risk(model_path, features.open_order_features(_tables(spark, source_dir), feats)), path)
    return read_table(spark, path)
