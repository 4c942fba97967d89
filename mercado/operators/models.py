"""Spark ML models on the feature table.

* a logistic regression and a random forest that predict a bad review from
  order features (never from the review's own score, text or label);
* held-out ROC-AUC (exact: no down-sampling of the curve, tied scores grouped)
  and recall of the bad class at probability 0.5;
* forest importances ranked per input column;
* a forest that ranks the pre-delivery drivers of late delivery;
* a forest that gives open orders their probability of arriving late;
* batch scoring with a saved pipeline.

Each model is a ``Pipeline`` whose first stage casts the inputs and fills
missing values with training medians, so a saved model scores raw feature
rows, nulls included. Training rows are
split by a hash of ``order_id``, so an order's review fan-out rows never land
on both sides; the rare bad class is up-weighted by inverse frequency.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Inputs of the bad-review models: delivery, money, items, payment, weight,
# timing and the seller's prior record.
BAD_REVIEW_INPUTS = [
    "delivery_delay_days", "is_late", "total_freight", "total_price", "n_items",
    "payment_value", "payment_installments", "n_payment_types", "product_weight_g",
    "approval_minutes", "purchase_weekday", "purchase_hour",
    "seller_prior_orders", "seller_avg_score", "seller_late_rate",
]

# Inputs known before delivery, for the late-delivery forest.
LATE_INPUTS = [
    "total_freight", "total_price", "n_items", "payment_value", "payment_installments",
    "n_payment_types", "product_weight_g", "approval_minutes", "purchase_weekday",
    "purchase_hour", "seller_prior_orders", "seller_avg_score", "seller_late_rate",
    "estimated_days", "same_state", "customer_lat", "customer_lng",
]
LATE_CATEGORIES = ["customer_state", "seller_state"]

# Inputs known when an order is approved. Earlier orders' reviews may be written later.
RISK_INPUTS = [c for c in LATE_INPUTS if c != "seller_avg_score"]

TRAIN_SHARE = 0.8
SEED = 42


def in_training_set(seed: int = SEED, share: float = TRAIN_SHARE):
    """True for rows whose order falls in the training share (by a hash of ``order_id``)."""
    bucket = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(share * 10_000))


def with_pre_delivery_columns(features: DataFrame) -> DataFrame:
    """Add the derived inputs of the late-delivery forest that the feature table lacks."""
    return features.withColumns({
        "estimated_days": F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"),
                                           F.col("order_estimated_delivery_date")) / 8.64e10,
        "same_state": (F.col("customer_state") == F.col("seller_state")).cast("double"),
    })


def input_medians(train: DataFrame, inputs: list[str]) -> dict[str, float]:
    """Approximate median of each input over the training rows (0.0 when all null).

    One aggregate computes all of them; the values are baked into the
    pipeline, so scoring needs no statistics of its own.
    """
    row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5).alias(c)
                      for c in inputs]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in inputs}


def _prep_stages(inputs: list[str], medians: dict[str, float],
                 categories: list[str] = ()) -> list:
    filled = ", ".join(f"coalesce(CAST({c} AS DOUBLE), {medians[c]!r}D) AS i_{c}"
                       for c in inputs)
    stages = [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")]
    for c in categories:
        stages.append(StringIndexer(inputCol=c, outputCol=f"i_{c}", handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"i_{c}" for c in [*inputs, *categories]],
                                  outputCol="features", handleInvalid="keep"))
    return stages


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``weight``: inverse class frequency, so both classes weigh the same in total."""
    n, pos = df.agg(F.count(F.lit(1)), F.sum(F.col(label))).first()
    pos = pos or 0.0
    neg = n - pos
    w_pos = n / (2 * pos) if pos else 1.0
    w_neg = n / (2 * neg) if neg else 1.0
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def labelled(features: DataFrame, label_col: str) -> DataFrame:
    return (features.where(F.col(label_col).isNotNull())
            .withColumn("label", F.col(label_col).cast("double")))


def bad_review_pipelines(medians: dict[str, float], seed: int = SEED) -> dict[str, Pipeline]:
    """The two bad-review pipelines; missing inputs are filled with ``medians``.

    Most order features carry little signal about a review, so both models are
    kept simple: an L1-penalised regression that drops weak inputs, and a
    forest of shallow trees with a minimum leaf size.
    """
    return {
        "logistic_regression": Pipeline(stages=[*_prep_stages(BAD_REVIEW_INPUTS, medians),
                                                LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight",
            maxIter=100, regParam=0.02, elasticNetParam=1.0)]),
        "random_forest": Pipeline(stages=[*_prep_stages(BAD_REVIEW_INPUTS, medians),
                                          RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="weight",
            numTrees=100, maxDepth=5, minInstancesPerNode=20, featureSubsetStrategy="0.5",
            seed=seed)]),
    }


def _fit_bad_review(features: DataFrame, name: str, seed: int) -> PipelineModel:
    examples = with_class_weights(labelled(features, "is_bad_review"), "label")
    medians = input_medians(examples, BAD_REVIEW_INPUTS)
    return bad_review_pipelines(medians, seed)[name].fit(examples)


def bad_review_logistic(features: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit the bad-review logistic regression on every reviewed feature row."""
    return _fit_bad_review(features, "logistic_regression", seed)


def bad_review_forest(features: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit the bad-review random forest on every reviewed feature row."""
    return _fit_bad_review(features, "random_forest", seed)


def bad_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p_bad", vector_to_array("probability")[1])


def classifier_metrics(scored: DataFrame, threshold: float = 0.5) -> tuple[float, float]:
    """Held-out ROC-AUC (exact) and recall of the positive class at ``threshold``."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    recall = (bad_probability(scored).where(F.col("label") == 1)
              .agg(F.avg((F.col("p_bad") > threshold).cast("double"))).first()[0])
    return float(auc), float(recall) if recall is not None else float("nan")


def train_bad_review_models(spark: SparkSession, features: DataFrame, model_dir: str,
                            seed: int = SEED) -> DataFrame:
    """Fit, save and evaluate both bad-review models.

    Returns ``model, roc_auc, recall, n_train, n_test``; models are saved as
    ``<model_dir>/<model>``.
    """
    examples = labelled(features, "is_bad_review")
    split = examples.withColumn("is_train", in_training_set(seed))
    train = with_class_weights(split.where("is_train"), "label").persist()
    test = split.where(~F.col("is_train")).persist()
    n_train, n_test = train.count(), test.count()
    rows = []
    try:
        medians = input_medians(train, BAD_REVIEW_INPUTS)
        for name, pipeline in bad_review_pipelines(medians, seed).items():
            model = pipeline.fit(train)
            model.write().overwrite().save(f"{model_dir}/{name}")
            auc, recall = classifier_metrics(model.transform(test))
            rows.append((name, auc, recall, n_train, n_test))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(
        rows, "model string, roc_auc double, recall double, n_train bigint, n_test bigint")


def ranked_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``feature, importance, rank`` of a fitted forest pipeline, one row per input column."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    forest = model.stages[-1]
    names = [c[2:] for c in assembler.getInputCols()]
    values = forest.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])),
                               "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.select("feature", "importance", F.row_number().over(order).cast("int").alias("rank"))


def _fit_late_forest(examples: DataFrame, inputs: list[str], model_path: str, seed: int) -> PipelineModel:
    """Fit a forest to ``label`` and ``weight``, and save it."""
    medians = input_medians(examples, inputs)
    # A tree needs a bin for each value of its largest category, and one for unseen values.
    values = examples.agg(*(F.count_distinct(c) for c in LATE_CATEGORIES)).first()
    pipeline = Pipeline(stages=[*_prep_stages(inputs, medians, LATE_CATEGORIES),
                                RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight",
        numTrees=100, maxDepth=6, minInstancesPerNode=20, maxBins=max(32, *(n + 2 for n in values)), seed=seed)])
    model = pipeline.fit(examples)
    model.write().overwrite().save(model_path)
    return model


def late_delivery_drivers(spark: SparkSession, features: DataFrame, model_path: str,
                          seed: int = SEED) -> DataFrame:
    """Fit and save a forest on ``is_late`` from pre-delivery inputs; rank its inputs."""
    examples = with_class_weights(labelled(with_pre_delivery_columns(features), "is_late"), "label")
    return ranked_importances(spark, _fit_late_forest(examples, LATE_INPUTS, model_path, seed))


def fit_late_risk(features: DataFrame, model_path: str, seed: int = SEED) -> None:
    """Fit and save a forest on ``is_late`` from what is known when an order is approved.

    All rows weigh the same, so that its probabilities follow the real share of late orders.
    """
    examples = labelled(with_pre_delivery_columns(features), "is_late").withColumn("weight", F.lit(1.0))
    _fit_late_forest(examples, RISK_INPUTS, model_path, seed)


def late_risk(model_path: str, open_orders: DataFrame) -> DataFrame:
    """Each open order's ``late_probability`` by a saved forest."""
    scored = PipelineModel.load(model_path).transform(with_pre_delivery_columns(open_orders))
    return scored.select("order_id", "order_status", "seller_id", "order_estimated_delivery_date",
                         vector_to_array("probability")[1].alias("late_probability"))


def score_orders(model_path: str, features: DataFrame) -> DataFrame:
    """Score feature rows with a saved bad-review pipeline.

    Output: ``order_id, probability, prediction`` (1 when probability > 0.5).
    Every row is scored, reviewed or not; missing inputs are imputed.
    """
    model = PipelineModel.load(model_path)
    return (bad_probability(model.transform(features))
            .select("order_id", F.col("p_bad").alias("probability"),
                    (F.col("p_bad") > 0.5).cast("int").alias("prediction")))
