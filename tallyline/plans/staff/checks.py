"""Data quality checks for missing or inconsistent values in employee records that would distort the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.text import matches_fully
from tallyline.plans.staff.reports import read_employees
from tallyline.sources.writers import write_table
from tallyline.workspace import log_metrics


def parse_salary() -> Column:
    """Parse `salary` as a long, returning null unless it consists of one to nine digits."""
    return F.when(
        matches_fully("salary", "[0-9]{1,9}"), F.col("salary").try_cast("long")
    )


def parse_join_date() -> Column:
    """Parse `join_date` (M/d/yy) using `join_year`, returning null if the years disagree or the date is invalid.

    A two-digit year is ambiguous (1981 or 2081), so the century comes from `join_year`.
    """
    is_consistent = (
        matches_fully("join_date", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}")
        & matches_fully("join_year", "(19|20)[0-9]{2}")
        & F.endswith("join_year", F.right("join_date", F.lit(2)))
    )
    month_and_day = F.translate(F.substring_index("join_date", "/", 2), "/", "-")
    return F.when(
        is_consistent, F.concat_ws("-", "join_year", month_and_day).try_cast("date")
    )


def with_rule_violations(employees: DataFrame) -> DataFrame:
    """Add a `broken_rules` array of failed validation rules, which is empty for valid records."""

    def is_mismatch(column_name: str, expected: Column) -> Column:
        return expected.isNotNull() & ~expected.eqNullSafe(F.col(column_name))

    rules = {
        "missing_id": F.coalesce("emp_id", F.lit("")) == "",
        "bad_salary": parse_salary().isNull(),
        "bad_join_date": F.isnull("joined_on"),
        "wrong_month": is_mismatch("join_month_short", F.monthname("joined_on")),
        "wrong_weekday": is_mismatch("join_weekday_short", F.dayname("joined_on")),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return (
        with_columns_evaluated_once(employees, joined_on=parse_join_date())
        .withColumn("broken_rules", violations)
        .drop("joined_on")
    )


def validate_records(employees: DataFrame, output_folder: str) -> DataFrame:
    """Write the tables outcome=checked and outcome=quarantined in one pass. Returns each record per `rule` it broke."""
    outcome = F.when(F.size("broken_rules") == 0, "checked").otherwise("quarantined")
    written = write_table(
        with_rule_violations(employees).withColumn("outcome", outcome),
        output_folder,
        "outcome",
    )
    return written.filter("outcome = 'quarantined'").select(
        *employees.columns, F.explode("broken_rules").alias("rule")
    )


def run_employee_checks(
    spark: SparkSession, input_paths: list[str], output_folder: str
) -> dict:
    """Split employee files into valid and quarantined records, and report the violation count per rule."""
    violations = validate_records(read_employees(spark, input_paths), output_folder)
    return log_metrics(
        "employee_checks", **dict(violations.groupBy("rule").count().collect())
    )
