"""Feature tables: one row per master row, every column present, history is causal."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from mercado.operators.engineered import ENGINEERED_FEATURES
from mercado.operators.features import FEATURE_COLUMNS
from mercado.plans import jobs


def test_feature_tables_keep_the_master_grain(spark, small_dir):
    out = tempfile.mkdtemp(prefix="engineered-")
    table = jobs.engineered_feature_table(spark, small_dir, out)
    master_rows = jobs.delivered_rows(spark, small_dir).count()
    assert table.count() == master_rows
    assert len(ENGINEERED_FEATURES) == 38
    assert table.columns == ["order_id", "is_bad_review", "review_score", *ENGINEERED_FEATURES]
    assert dict(table.dtypes)["distance_km"] == "double"
    far = table.where("distance_km > 20015.1 OR distance_km < 0").count()
    assert far == 0


def test_feature_table_columns_and_history_bounds(spark, small_dir):
    feats = jobs.build_order_features(spark, small_dir, tempfile.mkdtemp(prefix="features-"))
    assert feats.columns == FEATURE_COLUMNS
    bad = feats.where((F.col("seller_prior_orders") < 0)
                      | (F.col("seller_late_rate") < 0) | (F.col("seller_late_rate") > 1)
                      | (F.col("seller_avg_score") < 1) | (F.col("seller_avg_score") > 5)
                      | (F.col("seller_id").isNull() & (F.col("seller_prior_orders") != 0)))
    assert bad.count() == 0
    first_purchases = (feats.where("seller_id IS NOT NULL").groupBy("seller_id")
                       .agg(F.min("order_purchase_timestamp").alias("t")))
    earliest = feats.join(first_purchases, "seller_id").where(
        F.col("order_purchase_timestamp") == F.col("t"))
    assert earliest.where("seller_prior_orders != 0").count() == 0
