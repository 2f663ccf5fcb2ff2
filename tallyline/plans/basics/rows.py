"""Row-level queries: filter, project, route, join and union. Built-in Spark operators are used where available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import matches_start
from tallyline.operators import bags, joins
from tallyline.operators.routing import route
from tallyline.plans.sales.weekly_jobs import LARGE_SALE_MIN, tier_conditions
from tallyline.plans.staff.reports import SHORT_COLUMNS
from tallyline.plans.text.search import lines_containing
from tallyline.sources.tables import (
    CONTACT_TABLES,
    EMPLOYEE_TABLES,
    read_table,
    read_tables,
)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both employee tables, keeping duplicates."""
    return bags.union_all(read_tables(spark, data_dir, EMPLOYEE_TABLES))


def bag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names with fewer ('missing') or more ('unexpected') rows in the phone table than in the email table."""
    emails, phones = read_tables(spark, data_dir, CONTACT_TABLES)
    return bags.bag_diff(emails.select("name"), phones.select("name"))


def grep_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines that contain 'Company', with their positions."""
    return lines_containing(read_table(spark, data_dir, "text_lines"), "Company")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose gender is exactly 'M'."""
    return union_all(spark, data_dir).filter(F.col("gender") == "M")


def filter_all_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose gender is exactly 'M' and who joined in 'Jan'."""
    return filter_equals(spark, data_dir).filter(F.col("join_month_short") == "Jan")


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ID and name of every sale of 90 units or more."""
    sales = read_table(spark, data_dir, "sale_records")
    return sales.filter(F.col("quantity") >= LARGE_SALE_MIN).select(
        "product_id", "product_name"
    )


def filter_regex_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines that start with 'Company' or 'Delhi'."""
    return read_table(spark, data_dir, "text_lines").filter(
        matches_start("line", "Company|Delhi")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, name and email of every employee."""
    return union_all(spark, data_dir).select(*SHORT_COLUMNS)


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flower to a key-value pair of class and sepal width."""
    return read_table(spark, data_dir, "flower_measurements").selectExpr(
        "class AS key", "sepal_width AS value"
    )


def route_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sales to three overlapping tags. A top seller is also tagged as a large sale."""
    routes = {**tier_conditions(), "large_sale": F.col("quantity") >= LARGE_SALE_MIN}
    return route(read_table(spark, data_dir, "sale_records"), routes).select(
        "tag", "product_id", "quantity"
    )


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers for products with at least one sale."""
    offers, sales = read_tables(spark, data_dir, ["offers", "sale_records"])
    return joins.semi_join(offers, sales, ["product_id"])
