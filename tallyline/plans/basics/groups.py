"""Examples of grouping and aggregation by key and by sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.functions.times import DAY, HOUR
from tallyline.operators import grouping, windows
from tallyline.operators.profiles import summary_stats, group_means
from tallyline.plans.contacts.directory import entry_line
from tallyline.plans.measurements.flowers import MEASURES
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.sources.tables import CONTACT_TABLES, read_table, read_tables


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup emails and phone numbers by name and format them as directory lines of up to 100 values each."""
    emails, phones = read_tables(spark, data_dir, CONTACT_TABLES)
    pages = grouping.cogroup(
        {"emails": emails, "phones": phones}, ["name"], page_size=100
    )
    return pages.select("name", "page", "page_count", entry_line().alias("line"))


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each product's sale quantities in sorted pages of 1,000 so that no row is too large for a task."""
    sales = read_table(spark, data_dir, "sale_records").filter("quantity IS NOT NULL")
    pages = grouping.collect_pages(sales, ["product_id"], ["quantity"], page_size=1000)
    return pages.selectExpr(
        "product_id",
        "page",
        "array_join(CAST(quantity AS array<string>), ',') AS quantities",
    )


def sort_group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each product's offer discounts in ascending order, in pages of 1,000."""
    offers = read_table(spark, data_dir, "offers").filter("discount IS NOT NULL")
    pages = grouping.collect_pages(offers, ["product_id"], ["discount"], page_size=1000)
    return pages.selectExpr(
        "product_id",
        "page",
        "array_join(CAST(discount AS array<string>), ',') AS discounts",
    )


def count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per product."""
    return read_table(spark, data_dir, "sale_records").groupBy("product_id").count()


def sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per product name using exact arithmetic."""
    sales = read_table(spark, data_dir, "sale_records")
    return sales.groupBy("product_name").agg(
        F.sum(line_revenue()).cast("double").alias("revenue")
    )


def mean_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded means of the four measurements per flower class."""
    return group_means(
        read_table(spark, data_dir, "flower_measurements"), ["class"], MEASURES
    )


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded means of the four measurements and the row count per file."""
    return group_means(
        read_table(spark, data_dir, "flower_measurements"),
        ["file_id"],
        MEASURES,
        places=2,
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max and mean of the sale quantities."""
    return summary_stats(read_table(spark, data_dir, "sale_records"), "quantity")


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale with a valid timestamp to the two one-hour sliding windows that contain it."""
    sales = filter_valid_sale_times(read_table(spark, data_dir, "sale_records"))
    windowed = sales.select(
        "product_id", "sale_time", windows.sliding_window("sale_time")
    )
    return windowed.selectExpr(
        "product_id", "sale_time", "window.start AS window_start"
    )


def count_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales in each non-empty one-hour sliding window."""
    return windows.count_per_window(
        filter_valid_sale_times(read_table(spark, data_dir, "sale_records")),
        "sale_time",
    )


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales in one-day windows that slide hourly, with the window bounds as ISO 8601 strings."""
    sales = filter_valid_sale_times(read_table(spark, data_dir, "sale_records"))
    return windows.with_iso_bounds(
        windows.count_per_window(sales, "sale_time", size=DAY, slide=HOUR)
    )
