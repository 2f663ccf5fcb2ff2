"""Entry points that run the measurement jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.ranking import sample_per_group
from tallyline.plans.measurements import (
    classifier,
    clusters,
    components,
    reports,
    statistics,
)
from tallyline.plans.measurements.flowers import MEASURES
from tallyline.sources.raw_files import restored_files
from tallyline.sources.readers import read_csv
from tallyline.sources.tables import read_repartitioned, read_table
from tallyline.workspace import scratch_folder

TABLE = "flower_measurements"


def class_mean_sepal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sepal width of each class."""
    output_dir = scratch_folder(spark, "mean-sepal-width")
    with restored_files(spark, data_dir, TABLE) as (input_path,):
        reports.run_class_mean_sepal_width(
            spark, input_path, f"{output_dir}/means.csv", quoted=True
        )
    return read_csv(
        spark, f"{output_dir}/means.csv", "class string, mean_sepal_width double"
    )


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four rounded means and the row count of each class."""
    output_dir = scratch_folder(spark, "class-profile")
    with restored_files(spark, data_dir, TABLE) as (input_path,):
        reports.run_class_profile(
            spark, input_path, f"{output_dir}/profile.csv", quoted=True
        )
    return read_csv(
        spark, f"{output_dir}/profile.csv", reports.PROFILE_SCHEMA, header=True
    )


def class_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of every pair of measurements, per class."""
    return statistics.correlations(read_table(spark, data_dir, TABLE))


def measurement_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the four measurements."""
    scores_path = f"{scratch_folder(spark, 'components')}/scores"
    return components.principal_components(
        read_table(spark, data_dir, TABLE), scores_path
    )


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values more than three standard deviations from their class mean."""
    return statistics.find_outliers(read_table(spark, data_dir, TABLE))


def petal_width_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of petal width on the other measurements for each class."""
    return statistics.fit_linear_regressions(read_table(spark, data_dir, TABLE))


def class_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of up to `size` flowers per class for manual review."""
    return sample_per_group(
        read_table(spark, data_dir, TABLE),
        ["class"],
        ["file_id", "line_no"],
        size,
        seed,
    )


def side_input_nearest_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flower's nearest class using a Python function with the class means as a side input."""
    return clusters.assign_nearest_class(
        read_repartitioned(spark, data_dir, TABLE)
    ).drop(*MEASURES)


def measurement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with three clusters, seeded from the means of the three largest classes."""
    return clusters.cluster_from_classes(read_table(spark, data_dir, TABLE))


def flower_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the class of every training, test and unlabelled flower."""
    predictions, _ = classifier.train_and_label(
        read_table(spark, data_dir, TABLE), scratch_folder(spark, "flower-model")
    )
    return predictions.select("file_id", "line_no", "role", "class", "predicted_class")
