"""Nearest-centroid assignment and k-means clustering seeded from the class means."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.custom import map_with_side_input
from tallyline.plans.measurements.flowers import (
    MEASURES,
    common_class_means,
    filter_complete_rows,
    argmin,
)
from tallyline.sources.readers import from_rows
from tallyline.workspace import materialize

CENTRE_SCHEMA = ", ".join(
    [
        "seed_class string",
        *(f"{name} double" for name in MEASURES),
        "row_count bigint",
        "same_class_rows bigint",
    ]
)


def nearest_mean(
    means: list[tuple[str, list[float]]], *measures: float
) -> tuple[float | None, str | None]:
    """Return `(distance, class)` for the nearest `(class, centroid)` pair. Ties go to the class that sorts first."""
    return min(
        ((math.dist(centroid, measures), name) for name, centroid in means),
        default=(None, None),
    )


def assign_nearest_class(flowers: DataFrame) -> DataFrame:
    """Assign each complete row to the common class with the nearest centroid, and add the `distance` to it."""
    flowers = filter_complete_rows(flowers)
    means = common_class_means(flowers).select(
        "class", F.array(*MEASURES).alias("means")
    )
    result_type = "struct<distance: double, nearest_class: string>"
    assignments = map_with_side_input(
        flowers, nearest_mean, means, MEASURES, "nearest", result_type
    )
    return assignments.select(
        *flowers.columns, "nearest.nearest_class", "nearest.distance"
    )


def cluster_from_classes(
    flowers: DataFrame, num_clusters: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Run k-means seeded from the means of the largest classes, to check how well classes match natural clusters.

    Returns each centroid with its row count from the last assignment, and how many of those rows have its seed class.
    Duplicate rows are first collapsed into weighted points. Each iteration is one aggregation with a row per centroid.
    """
    points = materialize(
        filter_complete_rows(flowers).groupBy("class", *MEASURES).count()
    )
    class_means = _weighted_means(
        points.dropna(subset=["class"]).withColumn("seed_class", F.col("class"))
    )
    seeds = class_means.orderBy(F.desc("row_count"), "seed_class").take(num_clusters)
    centroids = {row["seed_class"]: row["centre"] for row in sorted(seeds)}
    cluster_counts = {}
    for _ in range(max_iterations if centroids else 0):
        cluster_stats = _weighted_means(
            points.withColumn("seed_class", _nearest_centre(centroids))
        ).collect()
        cluster_counts = {
            row["seed_class"]: (row["row_count"], row["same_class_rows"])
            for row in cluster_stats
        }
        previous_centroids, centroids = centroids, {
            **centroids,
            **{row["seed_class"]: row["centre"] for row in cluster_stats},
        }
        if centroids == previous_centroids:
            break
    rows = [
        (name, *centroid, *cluster_counts.get(name, (0, 0)))
        for name, centroid in centroids.items()
    ]
    return from_rows(flowers.sparkSession, rows, CENTRE_SCHEMA)


def _weighted_means(points: DataFrame) -> DataFrame:
    means_sql = ", ".join(f"sum({name} * count) / sum(count)" for name in MEASURES)
    return points.groupBy("seed_class").agg(
        F.expr(f"array({means_sql}) AS centre"),
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(class = seed_class, count, 0)) AS same_class_rows"),
    )


def _nearest_centre(centroids: dict[str, list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        deltas = (
            f"({name} - double('{value!r}'))"
            for name, value in zip(MEASURES, centroid, strict=True)
        )
        return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))

    return F.get(
        F.lit(list(centroids)),
        argmin([squared_distance(centroid) for centroid in centroids.values()]),
    )
