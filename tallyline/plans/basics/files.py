"""File I/O examples. Each query round-trips a full table through one file format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources import readers, writers
from tallyline.sources.raw_files import restored_files
from tallyline.sources.tables import (
    EMAIL_SCHEMA,
    EMPLOYEE_SCHEMA,
    OFFER_SCHEMA,
    read_table,
)
from tallyline.workspace import materialize, scratch_folder

WEEKEND = [("Sat", "weekend"), ("Sun", "weekend")]
WORKING_DAYS = [(day, "working day") for day in ("Mon", "Tue", "Wed", "Thu", "Fri")]


def _new_scratch_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark, 'files')}/{name}"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the text files, including blank lines."""
    with restored_files(spark, data_dir, "text_lines") as files:
        return materialize(readers.read_lines(spark, files))


def read_csv_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the older employee dataset from unquoted CSV files with headers and CRLF line endings."""
    with restored_files(spark, data_dir, "employees_first") as files:
        return materialize(
            readers.read_delimited(spark, files, EMPLOYEE_SCHEMA, header=True)
        )


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read offers from headerless TSV files using an explicit schema.

    Fields cannot contain tabs or line feeds: IDs containing them are omitted, and in offer types they become spaces.
    """
    with restored_files(spark, data_dir, "offers") as files:
        return materialize(readers.read_delimited(spark, files, OFFER_SCHEMA, "\t"))


def from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by the type of day they joined on, using a lookup table built from literal rows."""
    day_types = readers.from_rows(
        spark, WORKING_DAYS + WEEKEND, "join_weekday_short string, day_kind string"
    )
    employees = read_table(spark, data_dir, "employees_first")
    return (
        employees.join(F.broadcast(day_types), "join_weekday_short", "left")
        .groupBy("day_kind")
        .count()
    )


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the winery lists as sharded text files and read them back."""
    path = _new_scratch_path(spark, "wineries")
    writers.write_lines(read_table(spark, data_dir, "winery_lines"), path)
    return readers.read_lines(spark, path, crlf=False)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offers as sharded CSV files with a custom header and read them back."""
    path = _new_scratch_path(spark, "offers")
    writers.write_csv(
        read_table(spark, data_dir, "offers"),
        path,
        ["Product ID", "Offer Type", "Discount (%)"],
    )
    return readers.read_csv(spark, path, OFFER_SCHEMA, header=True)


def write_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write offer counts by type to a single CSV file with an exact filename and read it back."""
    path = _new_scratch_path(spark, "offer_types.csv")
    counts = read_table(spark, data_dir, "offers").groupBy("offer_type").count()
    writers.write_single_file(counts, path, header=counts.columns)
    return readers.read_csv(spark, path, "offer_type string, count bigint", header=True)


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact emails as JSON Lines and read them back."""
    path = _new_scratch_path(spark, "emails")
    writers.write_json(read_table(spark, data_dir, "contact_emails"), path)
    return readers.read_json(spark, path, EMAIL_SCHEMA)
