"""Schemas and readers for the Parquet tables used by the built-in queries, stored at `<data_dir>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The fields of an employee file, in order.
EMPLOYEE_COLUMNS = """
    emp_id name_prefix first_name middle_initial last_name gender email father_name mother_name mother_maiden_name
    birth_date birth_time age_years weight_kg join_date join_quarter join_half join_year join_month join_month_name
    join_month_short join_day join_weekday join_weekday_short tenure_years salary last_hike_pct ssn phone place_name
    county city state zip region user_name password
""".split()

EMPLOYEE_SCHEMA = ", ".join(f"{name} string" for name in EMPLOYEE_COLUMNS)
SALE_SCHEMA = "product_id string, sold_at string, product_name string, unit_price decimal(12,2), quantity bigint"
SALE_RECORD_SCHEMA = f"{SALE_SCHEMA}, delivered_at timestamp_ntz"
OFFER_SCHEMA = "product_id string, offer_type string, discount int"
EMAIL_SCHEMA = "name string, email string"
PHONE_SCHEMA = "name string, phone string"
MEASUREMENT_SCHEMA = "sepal_length double, sepal_width double, petal_length double, petal_width double, class string"
NUMBERED_LINE_SCHEMA = "file_id bigint, line_no bigint, line string"

# Composite key that identifies a line or a measurement.
POSITION_COLUMNS = ("file_id", "line_no")

SCHEMAS = {
    "sale_records": SALE_RECORD_SCHEMA,
    "sale_feed": NUMBERED_LINE_SCHEMA,
    "sale_export": NUMBERED_LINE_SCHEMA,
    "offers": OFFER_SCHEMA,
    "employees_first": EMPLOYEE_SCHEMA,
    "employees_second": EMPLOYEE_SCHEMA,
    "contact_emails": EMAIL_SCHEMA,
    "contact_phones": PHONE_SCHEMA,
    "flower_measurements": f"file_id bigint, line_no bigint, {MEASUREMENT_SCHEMA}",
    "text_lines": NUMBERED_LINE_SCHEMA,
    "winery_lines": NUMBERED_LINE_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
}
EMPLOYEE_TABLES = ["employees_first", "employees_second"]
CONTACT_TABLES = ["contact_emails", "contact_phones"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, by: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning on `by` if at least half the cores would be idle.

    Large tables already have enough input splits, so they are never shuffled.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores, *by) if 2 * df.rdd.getNumPartitions() <= cores else df


def read_tables(
    spark: SparkSession, data_dir: str, names: list[str]
) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, name) for name in names]
