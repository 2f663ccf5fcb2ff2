"""Employee master table (one current record per employee) and diffs between two employee files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.bags import bag_diff
from tallyline.plans.staff.reports import employee_line, read_employees
from tallyline.sources.malformed import quarantine_once
from tallyline.sources.stored import KeyedTable
from tallyline.sources.tables import EMPLOYEE_SCHEMA, EMPLOYEE_COLUMNS
from tallyline.sources.writers import write_table
from tallyline.workspace import materialize, log_metrics, run_together

# Records that differ in any of these columns are treated as different people.
PERSON_COLUMNS = ["first_name", "last_name", "birth_date"]


def open_master(spark: SparkSession, path: str) -> KeyedTable:
    """Open the 37-column employee master table, keyed by `emp_id`."""
    return KeyedTable(spark, path, EMPLOYEE_SCHEMA, ["emp_id"])


def upsert_employees(
    master: KeyedTable, employees_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert full records and return the `action` for each incoming ID: 'inserted', 'updated' or 'unchanged'.

    Rows are deduplicated by ID, keeping the one whose serialized line sorts last. Only new or changed records are
    written, so the upsert is idempotent. Rows with a null ID are quarantined, also idempotently.
    """
    batch_id = f"employees-{uuid.uuid4().hex[:8]}"
    last_record = F.max_by(F.struct(*EMPLOYEE_COLUMNS), employee_line()).alias("record")
    deduped_df = (
        employees_df.dropna(subset=["emp_id"])
        .groupBy("emp_id")
        .agg(last_record)
        .select("record.*")
    )
    existing_df = master.read().select("emp_id", employee_line().alias("stored_line"))
    action = (
        F.when(F.isnull("stored_line"), "inserted")
        .when(F.col("stored_line") == employee_line(), "unchanged")
        .otherwise("updated")
    )
    steps = {
        "compare": lambda: materialize(
            deduped_df.join(existing_df, "emp_id", "left").withColumn("action", action)
        ),
        "quarantine": lambda: quarantine_once(
            employees_df, F.isnull("emp_id"), quarantine_path, write_table
        ),
    }
    actions_df = run_together(employees_df.sparkSession, steps)["compare"]
    master.upsert(batch_id, actions_df.filter("action != 'unchanged'"))
    return actions_df.select("emp_id", "action")


def run_employee_upsert(
    spark: SparkSession, input_path: str, master_path: str, quarantine_path: str
) -> dict:
    """Upsert employee files into the master table, creating it if needed, and log record counts per action."""
    actions_df = upsert_employees(
        open_master(spark, master_path),
        read_employees(spark, input_path),
        quarantine_path,
    )
    return log_metrics(
        "employee_upsert", **dict(actions_df.groupBy("action").count().collect())
    )


def id_conflicts(employees_df: DataFrame) -> DataFrame:
    """Return IDs shared by multiple `people`. An upsert keeps one record per ID, so it would drop the others."""
    people_df = (
        employees_df.dropna(subset=["emp_id"])
        .groupBy("emp_id", *PERSON_COLUMNS)
        .count()
    )
    id_counts_df = people_df.groupBy("emp_id").agg(
        F.count("*").alias("people"), F.sum("count").alias("row_count")
    )
    return id_counts_df.filter("people > 1")


def line_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the serialized lines whose occurrence counts differ between two employee tables."""
    return bag_diff(expected.select(employee_line()), actual.select(employee_line()))


def field_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed field for employees in both tables, excluding IDs with conflicting rows."""
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in EMPLOYEE_COLUMNS
    )
    return (
        _non_conflicting_records(old_df, "old")
        .join(_non_conflicting_records(new_df, "new"), "emp_id")
        .filter("old != new")
        .selectExpr(
            "emp_id",
            f"stack({len(EMPLOYEE_COLUMNS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def _non_conflicting_records(employees_df: DataFrame, output_col: str) -> DataFrame:
    """Return one record for each ID whose rows are all identical, i.e. whose min and max structs are equal."""
    record = F.struct(*EMPLOYEE_COLUMNS)
    unique_record = F.when(F.min(record) == F.max(record), F.min(record))
    return employees_df.groupBy("emp_id").agg(unique_record.alias(output_col)).dropna()
