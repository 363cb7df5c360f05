"""Predict the probability that an order line makes a loss, without using profit as a feature.

A line makes a loss when its discount exceeds its sub-category's margin, and the reverse holds for
returns. The model is therefore a logistic regression on discount, with an intercept per
sub-category and separate terms for sales and returns.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, least, lit, when

from tillroll.common.scratch import materialise
from tillroll.datasets import load_clean_with_lineage
from tillroll.operators.curation import curate_with_fences
from tillroll.operators.fences import compute_fences

# Feature hashing fixes the model size regardless of cardinality and handles unseen sub-categories.
HASHED_FEATURES = 4096
# L2 regularisation strength, in units of training lines. It matters only for rare sub-categories.
PRIOR_LINES = 0.5


def score_loss_risk(training: DataFrame, lines: DataFrame) -> DataFrame:
    """Fit a model on the curated ``training`` lines and add ``loss_probability`` to ``lines``.

    Falls back to the training loss rate if there is only one class, or null if ``training`` is empty.
    """
    features = _feature_columns()
    label = col("is_loss").cast("double").alias("label")
    # Aggregate identical examples into weighted rows, so the optimiser never scans individual lines.
    weighted_rows = training.withColumns(features).groupBy(*features, label).count()
    weighted_rows = materialise(weighted_rows, "training-cells")
    totals = weighted_rows.selectExpr("sum(count)", "sum(label * count) / sum(count)")
    line_count, loss_rate = totals.first()
    if loss_rate in (None, 0, 1):
        return lines.withColumn("loss_probability", lit(loss_rate).cast("double"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_LINES / line_count,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(weighted_rows))
    scored = model.transform(hasher.transform(lines.withColumns(features)))
    loss_probability = vector_to_array("probability")[1]
    return scored.select(*lines.columns, loss_probability.alias("loss_probability"))


def _feature_columns() -> dict[str, Column]:
    is_return = col("sales") < 0
    line_type = when(is_return, "return").otherwise("sale")
    scaled_discount = F.round(10 * least(greatest("discount", lit(0.0)), lit(1.0)), 1)
    return {
        "_kind": line_type,
        "_goods": concat_ws(" of ", line_type, "sub_category"),
        "_sale_discount": when(is_return, 0.0).otherwise(scaled_discount),
        "_return_discount": when(is_return, scaled_discount).otherwise(0.0),
    }


def loss_risk_model(
    spark: SparkSession, data_dir: str, scored_from: int = 2024
) -> DataFrame:
    """Score each line's loss probability from year ``scored_from`` on, training on earlier years."""
    clean = load_clean_with_lineage(spark, data_dir, "sub_category")
    curated = curate_with_fences(clean, compute_fences(clean))
    is_training = col("order_year") < scored_from
    scored = score_loss_risk(curated.filter(is_training), curated.filter(~is_training))
    return scored.select("upload_id", "record_no", "is_loss", "loss_probability")
