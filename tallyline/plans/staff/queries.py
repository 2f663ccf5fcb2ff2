"""Employee queries over the tables in a data directory. The second employee table is the newer one."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.bags import union_all, union_labelled
from tallyline.plans.staff import checks, master, reports, summaries
from tallyline.sources.raw_files import restored_files
from tallyline.sources.readers import read_lines
from tallyline.sources.tables import EMPLOYEE_TABLES, read_tables
from tallyline.workspace import scratch_folder


def employee_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of the four employee reports, using the default filters (male, joined in January)."""
    scratch_dir = scratch_folder(spark, "employee-reports")
    with restored_files(spark, data_dir, *EMPLOYEE_TABLES) as input_paths:
        reports.run_employee_reports(spark, input_paths, f"{scratch_dir}/staff")
    output_paths = reports.report_paths(f"{scratch_dir}/staff")
    report_dfs = {
        name: read_lines(spark, path, header=True, crlf=False)
        for name, path in output_paths.items()
    }
    return union_labelled("report", report_dfs)


def employee_bag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and unexpected lines in the newer employee file relative to the older one."""
    return master.line_differences(*read_tables(spark, data_dir, EMPLOYEE_TABLES))


def employee_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the older file, then the newer one, and return the master table with each record's action."""
    scratch_dir = scratch_folder(spark, "employee-master")
    old_df, new_df = read_tables(spark, data_dir, EMPLOYEE_TABLES)
    table = master.open_master(spark, f"{scratch_dir}/master")
    master.upsert_employees(table, old_df, f"{scratch_dir}/quarantine/first")
    actions_df = master.upsert_employees(
        table, new_df, f"{scratch_dir}/quarantine/second"
    )
    merged_df = (
        table.read()
        .select("emp_id", reports.employee_line())
        .join(actions_df, "emp_id", "left")
    )
    return merged_df.fillna({"action": "kept"}).select("emp_id", "action", "line")


def employee_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee IDs shared by different people across both files."""
    return master.id_conflicts(union_all(read_tables(spark, data_dir, EMPLOYEE_TABLES)))


def employee_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes for employees present in both files."""
    return master.field_changes(*read_tables(spark, data_dir, EMPLOYEE_TABLES))


def employee_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the records in both files and return all rule violations."""
    first_df, second_df = read_tables(spark, data_dir, EMPLOYEE_TABLES)
    employees_df = union_labelled("source", {"first": first_df, "second": second_df})
    violations_df = checks.validate_records(
        employees_df, f"{scratch_folder(spark, 'employee-checks')}/records"
    )
    return violations_df.select("source", "emp_id", "rule")


def employee_hiring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires by year, gender and month across both files."""
    return summaries.hiring_counts(
        union_all(read_tables(spark, data_dir, EMPLOYEE_TABLES))
    )


def employee_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median salary by region and gender across both files."""
    return summaries.salary_summary(
        union_all(read_tables(spark, data_dir, EMPLOYEE_TABLES))
    )
