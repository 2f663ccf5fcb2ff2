"""Per-class summary reports from measurement files.

Input files are comma-separated with a header, and list the four measurements followed by the class. Empty fields are
read as null; any other non-numeric measurement fails the job.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.profiles import group_means
from tallyline.plans.measurements.flowers import MEASURES
from tallyline.sources.readers import read_delimited
from tallyline.sources.tables import MEASUREMENT_SCHEMA
from tallyline.sources.writers import write_single_file
from tallyline.workspace import log_metrics

PROFILE_SCHEMA = ", ".join(
    ["class string", *(f"{name} double" for name in MEASURES), "counts bigint"]
)


def mean_sepal_width(flowers: DataFrame) -> DataFrame:
    """Compute the unrounded mean sepal width of each class."""
    return group_means(flowers, ["class"], ["sepal_width"]).selectExpr(
        "class", "sepal_width AS mean_sepal_width"
    )


def run_class_mean_sepal_width(
    spark: SparkSession, input_path: str, output_path: str, quoted: bool = False
) -> dict:
    """Write each flower class's mean sepal width to one CSV file without a header."""
    means = mean_sepal_width(
        read_delimited(
            spark, input_path, MEASUREMENT_SCHEMA, header=True, quoted=quoted
        )
    )
    return log_metrics(
        "class_mean_sepal_width", rows=write_single_file(means, output_path)
    )


def class_profile(flowers: DataFrame) -> DataFrame:
    """Compute each class's four means, rounded to two decimal places, and its row count as `counts`."""
    return group_means(flowers, ["class"], MEASURES, places=2).withColumnRenamed(
        "row_count", "counts"
    )


def run_class_profile(
    spark: SparkSession, input_path: str, output_path: str, quoted: bool = False
) -> dict:
    """Write each flower class's rounded means and row count to one CSV file with a header."""
    profile = class_profile(
        read_delimited(
            spark, input_path, MEASUREMENT_SCHEMA, header=True, quoted=quoted
        )
    )
    return log_metrics(
        "class_profile",
        rows=write_single_file(profile, output_path, header=profile.columns),
    )
