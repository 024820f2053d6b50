"""MLlib training, prediction and evaluation helpers for the scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from claimweave.functions.sql import aliased_columns
from claimweave.operators.stages import stage

_SEGMENT_ATTEMPTS = 5


def feature_array(features: Sequence[str]) -> str:
    """Return SQL that assembles numeric or boolean expressions into the ``inputs`` array, replacing nulls with 0."""
    return f"array({', '.join(f'coalesce(double({feature}), 0D)' for feature in features)}) AS inputs"


def fit_logistic(examples: DataFrame, width: int) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression of the boolean ``label`` on ``inputs``, an array of ``width`` features.

    Iteratively reweighted least squares needs fewer than ten passes over the data. One all-zero example
    per class keeps the fit well defined when the data has a single class or is empty.
    """
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {width})", "double(id)"
    )
    training_data = _with_feature_vector(
        examples.selectExpr("inputs", "double(label) AS label").union(dummy_examples)
    )
    return GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=12, tol=1e-3
    ).fit(training_data)


def with_probability(
    df: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Add ``probability``, rounded to eight decimals to hide floating-point noise from task summation order."""
    return model.transform(_with_feature_vector(df)).selectExpr(
        *df.columns, "rint(prediction * 1E8) / 1E8 AS probability"
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row of metrics on how well ``probability`` predicts ``label``, ignoring unlabelled rows.

    The area under the ROC curve is approximated from a 10,000-bin histogram to avoid a full sort.
    """
    return (
        scored.where("label IS NOT NULL")
        .groupBy(*aliased_columns(bin="floor(probability * 10000)"))
        .agg(
            *aliased_columns(
                positives="count_if(label)",
                negatives="count_if(NOT label)",
                expected="sum(probability)",
            )
        )
        .selectExpr(
            "*", "sum(negatives) OVER (ORDER BY bin) - negatives / 2 AS outranked"
        )
        .selectExpr(
            "coalesce(sum(positives + negatives), 0) AS examples",
            "sum(positives) / sum(positives + negatives) AS true_share",
            "sum(expected) / sum(positives + negatives) AS mean_probability",
            "try_divide(sum(positives * outranked), double(sum(positives)) * sum(negatives)) AS area_under_roc",
        )
    )


def with_segments(
    df: DataFrame, features: Sequence[str], num_segments: int
) -> DataFrame:
    """Add ``segment`` by running k-means on the features, each scaled to unit variance.

    Duplicate feature vectors are fitted as one weighted point, so the initial centroids are always distinct.
    A fit that leaves a segment empty is retried with different initial centroids.
    """
    staged = stage(df, **{feature: f"stddev_pop({feature})" for feature in features})
    scaled_exprs = [
        f"{name} / {staged.metrics[name]}D"
        for name in features
        if (staged.metrics[name] or 0) > 1e-12
    ]
    if not scaled_exprs:
        return staged.frame.selectExpr("*", "0 AS segment")
    scaled = staged.frame.selectExpr("*", feature_array(scaled_exprs))
    points = stage(scaled.groupBy("inputs").count())
    kmeans = KMeans(
        k=num_segments, tol=1e-2, maxIter=40, weightCol="count", predictionCol="segment"
    )
    for attempt in range(_SEGMENT_ATTEMPTS):
        kmeans.setSeed(attempt).setInitMode("random" if attempt else "k-means||")
        model = kmeans.fit(_with_feature_vector(points.frame))
        assigned = model.transform(_with_feature_vector(scaled)).select(
            *df.columns, "segment"
        )
        segmented = stage(assigned, used="size(collect_set(segment))")
        if segmented.metrics["used"] == min(num_segments, points.rows):
            break
    return segmented.frame


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))
