"""Flower measurement columns and helpers shared by the measurement jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import is_finite
from tallyline.operators.profiles import group_means
from tallyline.workspace import materialize, run_with_metrics

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# A class is common if it has at least 1 / MAX_COMMON_CLASSES of the rows, which also caps the number of common classes.
MAX_COMMON_CLASSES = 100


def filter_complete_rows(flowers: DataFrame) -> DataFrame:
    """Keep rows where all four measurements are non-null and finite."""
    for name in MEASURES:
        flowers = flowers.filter(is_finite(name))
    return flowers


def common_class_means(flowers: DataFrame) -> DataFrame:
    """Return `class`, mean measurements and `row_count` for each non-null class with at least 1% of the rows."""
    class_means, metrics = run_with_metrics(
        group_means(flowers, ["class"], MEASURES), materialize, rows=F.sum("row_count")
    )
    return class_means.filter(
        F.isnotnull("class")
        & (F.col("row_count") * MAX_COMMON_CLASSES >= metrics["rows"])
    )


def argmin(scores: Sequence[Column]) -> Column:
    """Return the zero-based index of the lowest score. Ties go to the first occurrence.

    Each score is referenced twice so that Spark's codegen emits a separate method for it. A single method for all
    scores would be too large to JIT-compile.
    """
    return (F.array_position(F.array(*scores), F.least(*scores, scores[0])) - 1).cast(
        "int"
    )
