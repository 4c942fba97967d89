"""Models: a planted signal is recovered, splits keep orders whole, saved models
score identically after reloading."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mercado.operators import models


def _uniform(seed: int):
    return F.abs(F.xxhash64(F.col("id"), F.lit(seed))) % 100_000 / 100_000.0


@pytest.fixture(scope="module")
def planted(spark):
    """Feature rows where late delivery makes a bad review likely; other inputs are noise.

    About a tenth of the orders appear twice, as reviews fan out.
    """
    base = spark.range(4000).select(
        "id",
        F.concat(F.lit("o"), (F.col("id") % 3600).cast("string")).alias("order_id"),
        (F.floor(_uniform(1) * 40) - 30).cast("bigint").alias("delivery_delay_days"),
        (_uniform(2) * 100).alias("total_freight"),
        (_uniform(3) * 500).alias("total_price"),
        F.lit(1).cast("bigint").alias("n_items"),
        (_uniform(4) * 600).alias("payment_value"),
        F.lit(1).alias("payment_installments"),
        F.lit(1).cast("bigint").alias("n_payment_types"),
        F.when(_uniform(5) < 0.05, None).otherwise((_uniform(6) * 5000).cast("int"))
        .alias("product_weight_g"),
        (_uniform(7) * 60).alias("approval_minutes"),
        (F.floor(_uniform(8) * 7)).cast("int").alias("purchase_weekday"),
        (F.floor(_uniform(9) * 24)).cast("int").alias("purchase_hour"),
        F.lit(0).cast("bigint").alias("seller_prior_orders"),
        F.lit(None).cast("double").alias("seller_avg_score"),
        F.lit(None).cast("double").alias("seller_late_rate"),
        _uniform(10).alias("u"))
    rows = (base.withColumn("is_late", F.col("delivery_delay_days") > 0)
            .withColumn("is_bad_review",
                        F.when(F.col("is_late"), F.col("u") < 0.8).otherwise(F.col("u") < 0.05)))
    return rows.cache()


def test_planted_signal_is_recovered(spark, planted):
    model_dir = tempfile.mkdtemp(prefix="models-")
    metrics = {r.model: r for r in
               models.train_bad_review_models(spark, planted, model_dir).collect()}
    assert set(metrics) == {"logistic_regression", "random_forest"}
    for m in metrics.values():
        assert m.roc_auc > 0.8
        assert 0.0 <= m.recall <= 1.0
        assert m.n_train + m.n_test == planted.count()
        assert 0.7 < m.n_train / (m.n_train + m.n_test) < 0.9

    forest = PipelineModel.load(os.path.join(model_dir, "random_forest"))
    ranked = models.ranked_importances(spark, forest).collect()
    assert sum(r.importance for r in ranked) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in ranked)
    assert {"delivery_delay_days", "is_late"} & {r.feature for r in ranked[:3]}
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_no_order_on_both_sides(planted):
    split = planted.withColumn("is_train", models.in_training_set())
    both = split.groupBy("order_id").agg(F.countDistinct("is_train").alias("sides"))
    assert both.where("sides > 1").count() == 0


def test_reloaded_model_scores_identically(spark, planted):
    model_dir = tempfile.mkdtemp(prefix="models-")
    models.train_bad_review_models(spark, planted, model_dir)
    path = os.path.join(model_dir, "logistic_regression")
    first = models.score_orders(path, planted).orderBy("order_id", "probability").collect()
    again = models.score_orders(path, planted).orderBy("order_id", "probability").collect()
    assert first == again
    assert len(first) == planted.count()
    assert all(0.0 <= r.probability <= 1.0 for r in first)
    assert all(r.prediction == int(r.probability > 0.5) for r in first)


def test_single_model_fits_score_every_row(spark, planted):
    for fit in (models.bad_review_logistic, models.bad_review_forest):
        scored = models.bad_probability(fit(planted).transform(planted))
        assert scored.count() == planted.count()
        assert scored.where("p_bad < 0 OR p_bad > 1 OR p_bad IS NULL").count() == 0
