"""Combine employee files into four reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import join_fields
from tallyline.operators.routing import route
from tallyline.sources.readers import Paths, read_delimited
from tallyline.sources.tables import EMPLOYEE_SCHEMA, EMPLOYEE_COLUMNS
from tallyline.sources.writers import write_routed_lines
from tallyline.workspace import log_metrics

# Headers for the full and short reports, exactly as downstream consumers expect them.
FULL_HEADER = (
    "Emp ID,Name Prefix,First Name,Middle Initial,Last Name,Gender,E Mail,Father Name,Mother Name,Mother Maiden Name,"
    "Date of Birth,Time of Birth,Age in Yrs.,Weight in Kgs.,Date of Joining,Quarter of Joining,Half of Joining,"
    "Year of Joining,Month of Joining,Month Name of Joining,Short Month,Day of Joining,DOW of Joining,Short DOW,"
    "Age in Company (Years),Salary,Last % Hike,SSN,Phone No., Place Name,County,City,State,Zip,Region,User Name,"
    "Password"
)
SHORT_HEADER = "Emp ID,Name Prefix,First Name,Middle Initial,Last Name,E Mail"
SHORT_COLUMNS = [
    "emp_id",
    "name_prefix",
    "first_name",
    "middle_initial",
    "last_name",
    "email",
]

# Gender labels used in report file names.
GENDER_NAMES = {"M": "Male", "F": "Female"}


def read_employees(spark: SparkSession, path: Paths) -> DataFrame:
    """Read unquoted employee CSV files, skipping each file's header and mapping fields to columns by position."""
    return read_delimited(spark, path, EMPLOYEE_SCHEMA, header=True)


def employee_line() -> Column:
    """Serialize a record to a `line` column in the employee file format."""
    return join_fields(EMPLOYEE_COLUMNS).alias("line")


def report_conditions(gender: str, month: str) -> dict[str, Column]:
    """Return the filter condition for each report. Comparisons are exact, so 'm' does not match 'M'."""
    matches_gender = F.col("gender") == gender
    return {
        "all": F.lit(True),
        "gender_month": matches_gender & (F.col("join_month_short") == month),
        "short_info": F.lit(True),
        "gender": matches_gender,
    }


def report_paths(
    output_prefix: str, gender: str = "M", month: str = "Jan"
) -> dict[str, str]:
    """Return the output path for each report."""
    return {
        "all": f"{output_prefix}.csv",
        "gender_month": f"{output_prefix}{month}_{gender}.csv",
        "short_info": f"{output_prefix}_emp_short_info.csv",
        "gender": f"{output_prefix}_{GENDER_NAMES.get(gender, gender)}.csv",
    }


def report_lines(df: DataFrame, gender: str = "M", month: str = "Jan") -> DataFrame:
    """Return the data lines for all four employee reports, with the report name in `tag`."""
    lines_df = df.select(
        "gender",
        "join_month_short",
        employee_line(),
        join_fields(SHORT_COLUMNS).alias("short"),
    )
    line = F.when(F.col("tag") == "short_info", F.col("short")).otherwise(F.col("line"))
    return route(lines_df, report_conditions(gender, month)).select(
        "tag", line.alias("line")
    )


def run_employee_reports(
    spark: SparkSession,
    input_paths: list[str],
    output_prefix: str,
    gender: str = "M",
    month: str = "Jan",
    single_file: bool = False,
) -> dict:
    """Write four employee reports: all records, filtered by gender and hire month, short form, and filtered by gender.

    All four are written in a single pass. Each is a directory of part files that each start with the report's header.
    For small datasets, set `single_file` to write one file per report instead.
    """
    output_paths = report_paths(output_prefix, gender, month)
    headers = {**dict.fromkeys(output_paths, FULL_HEADER), "short_info": SHORT_HEADER}
    lines_df = report_lines(read_employees(spark, input_paths), gender, month)
    return log_metrics(
        "employee_reports",
        **write_routed_lines(lines_df, output_paths, headers, single_file),
    )
