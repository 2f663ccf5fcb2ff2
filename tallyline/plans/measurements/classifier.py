"""Train and apply a classifier that predicts a flower's class from its measurements.

A model has one row per class with a `centre`, a `whitening` matrix and an `offset`. The predicted class minimises
`|whitening (measurements - centre)|^2 + offset`. With a Gaussian per class, this is quadratic discriminant
analysis (QDA); with an identity whitening matrix, it is a nearest-centroid classifier.
"""

import math
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.measurements.flowers import (
    MAX_COMMON_CLASSES,
    MEASURES,
    filter_complete_rows,
)
from tallyline.sources.readers import from_rows
from tallyline.sources.writers import write_table
from tallyline.workspace import run_with_metrics, log_metrics

MODEL_SCHEMA = (
    "name string, centre array<double>, whitening array<array<double>>, offset double"
)

# Labelled rows whose line number is a multiple of this are held out as the test set.
TEST_LINE_STEP = 5
# Every task holds the full model in memory, so exceeding this class count raises an error.
MAX_CLASSES = 10_000

# The 99.9th percentile of the squared Mahalanobis distance for a four-dimensional Gaussian.
_MAX_SQUARED_DISTANCE = 18.5
# Variance (cm^2) added by rounding to a millimetre. Keeps the covariance invertible when a measurement is constant.
_ROUNDING_VARIANCE = 0.1**2 / 12
# Prior weight, in rows, for shrinking class covariances towards the pooled covariance. Dominates for tiny classes.
_POOLED_PRIOR_ROWS = 2


class ClassParams(NamedTuple):
    """Model parameters for a single class."""

    name: str
    centre: list[float]
    whitening: list[list[float]]
    offset: float


def _squared_distance_sql(struct_name: str) -> str:
    """Build SQL for the squared whitened distance from a row's measurements to the centre in `struct_name`."""
    deltas = list(
        enumerate(
            f"({name} - {struct_name}.centre[{i}])" for i, name in enumerate(MEASURES)
        )
    )
    projections = (
        " + ".join(
            f"{struct_name}.whitening[{axis}][{i}] * {delta}" for i, delta in deltas
        )
        for axis, _ in deltas
    )
    return " + ".join(f"pow({projection}, 2)" for projection in projections)


def _numeric_literal_sql(value: float | list) -> str:
    return (
        f"array({', '.join(map(_numeric_literal_sql, value))})"
        if isinstance(value, list)
        else f"double('{value!r}')"
    )


def with_split_role(flowers: DataFrame) -> DataFrame:
    """Filter to complete rows and add a `role` column: 'train', 'test' or 'unlabelled'."""
    role = F.when(F.isnull("class"), "unlabelled").when(
        F.col("line_no") % TEST_LINE_STEP == 0, "test"
    )
    return filter_complete_rows(flowers).withColumn("role", role.otherwise("train"))


def train_classifier(train_df: DataFrame) -> list[ClassParams]:
    """Fit a Gaussian to each class, then refit with outliers removed.

    Refitting excludes mislabelled rows and values in the wrong unit. If the nearest-centroid model is at least as
    accurate on the training set, as can happen with non-Gaussian classes, it is returned instead.
    """
    initial_model, centroid_model = _fit_models(train_df)
    if not initial_model:
        return []
    params_df = from_rows(
        train_df.sparkSession, initial_model, MODEL_SCHEMA
    ).selectExpr("name AS class", "struct(*) AS shape")
    inliers = train_df.join(F.broadcast(params_df), "class").filter(
        F.expr(_squared_distance_sql("shape")) < _MAX_SQUARED_DISTANCE
    )
    refitted_params = {params.name: params for params in _fit_models(inliers)[0]}
    models = [
        centroid_model,
        [refitted_params.get(params.name, params) for params in initial_model],
    ]
    correct_counts = train_df.agg(
        *(F.count_if(predict_class(model) == F.col("class")) for model in models)
    ).first()
    return models[correct_counts.index(max(correct_counts))]


def predict_class(model: list[ClassParams]) -> Column:
    """Return the predicted class for each row, or null if the model is empty."""
    if not model:
        return F.lit(None).cast("string")
    # Passing the model as a SQL string takes one JVM call instead of several per numeric literal.
    struct_fields = (
        ", ".join(
            f"{_numeric_literal_sql(getattr(params, f))} AS {f}"
            for f in ClassParams._fields[1:]
        )
        for params in model
    )
    structs_sql = ", ".join(f"struct({fields_sql})" for fields_sql in struct_fields)
    scores_sql = f"transform(array({structs_sql}), (shape, at) -> struct({_squared_distance_sql('shape')} + shape.offset, at AS at))"
    return F.get(
        F.lit([params.name for params in model]), F.expr(f"array_min({scores_sql}).at")
    )


def save_model(spark: SparkSession, model: list[ClassParams], path: str) -> None:
    """Save a model as a Parquet table."""
    from_rows(spark, model, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> list[ClassParams]:
    """Load a model from a Parquet table."""
    return sorted(
        ClassParams(*row)
        for row in spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    )


def train_and_label(flowers: DataFrame, output_dir: str) -> tuple[DataFrame, dict]:
    """Train a model, save it to `<output_dir>/model` and reload it to add `predicted_class` to every complete row.

    Writes the test set's confusion matrix to `<output_dir>/confusion`. Returns the predictions and the test metrics
    (row count and accuracy).
    """
    spark = flowers.sparkSession
    split_df = with_split_role(flowers)
    save_model(
        spark,
        train_classifier(split_df.filter("role = 'train'")),
        f"{output_dir}/model",
    )
    predictions = split_df.withColumn(
        "predicted_class", predict_class(load_model(spark, f"{output_dir}/model"))
    )

    correct_count = F.sum(
        F.when(F.col("class") == F.col("predicted_class"), F.col("count")).otherwise(0)
    )
    _, metrics = run_with_metrics(
        predictions.filter("role = 'test'").groupBy("class", "predicted_class").count(),
        lambda confusion_df: write_table(confusion_df, f"{output_dir}/confusion"),
        test_rows=F.coalesce(F.sum("count"), F.lit(0)),
        test_accuracy=correct_count / F.sum("count"),
    )
    return predictions, log_metrics("flower_class_model", **metrics)


def _fit_models(train_df: DataFrame) -> tuple[list[ClassParams], list[ClassParams]]:
    """Fit two models: a Gaussian per class, and a nearest-centroid model that penalises rare classes."""
    moments = train_df.groupBy("class").agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, MEASURES)).alias("centre"),
        F.array(
            *(F.covar_pop(*sorted(pair)) for pair in product(MEASURES, repeat=2))
        ).alias("covariance"),
    )
    class_stats = moments.orderBy("class").take(MAX_CLASSES + 1)
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} classes.")
    if not class_stats:
        return [], []
    identity = np.eye(len(MEASURES))
    class_sizes = [row["rows"] for row in class_stats]
    covariances = np.nan_to_num(
        [row["covariance"] for row in class_stats], posinf=0.0, neginf=0.0
    )
    pooled_cov = np.average(covariances, axis=0, weights=class_sizes).reshape(
        identity.shape
    )
    gaussian_model, centroid_model = [], []
    for (name, row_count, centre, _), class_cov in zip(
        class_stats, covariances.reshape(-1, *identity.shape), strict=True
    ):
        gaussian_model.append(
            _build_gaussian(
                name,
                row_count,
                centre,
                class_cov
                + (pooled_cov - class_cov)
                * (_POOLED_PRIOR_ROWS / (row_count + _POOLED_PRIOR_ROWS)),
            )
        )
        rarity_penalty = max(
            math.log(sum(class_sizes) / MAX_COMMON_CLASSES / row_count), 0.0
        )
        centroid_model.append(
            ClassParams(
                name,
                centre,
                identity.tolist(),
                rarity_penalty * 2 * float(pooled_cov.trace()),
            )
        )
    return gaussian_model, centroid_model


def _build_gaussian(
    name: str, row_count: int, centre: list[float], covariance: np.ndarray
) -> ClassParams:
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = np.maximum(variances, 0.0) + _ROUNDING_VARIANCE
    whitening = (eigenvectors / np.sqrt(variances)).T
    return ClassParams(
        name,
        centre,
        whitening.tolist(),
        float(np.log(variances).sum()) - 2 * math.log(row_count),
    )
