"""Entry points that run the contact jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.bags import union_all
from tallyline.plans.contacts import directory, identity
from tallyline.sources.tables import CONTACT_TABLES, EMPLOYEE_TABLES, read_tables
from tallyline.sources.writers import write_lines
from tallyline.workspace import materialize, scratch_folder


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's emails and phone numbers, and also write the entries as text lines."""
    entries = materialize(
        directory.directory(spark, *read_tables(spark, data_dir, CONTACT_TABLES))
    )
    write_lines(
        entries,
        f"{scratch_folder(spark, 'contacts')}/directory",
        directory.entry_line(),
    )
    return directory.flatten_entries(entries)


def employee_contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contact coverage for each employee name."""
    employees = union_all(read_tables(spark, data_dir, EMPLOYEE_TABLES))
    return directory.staff_coverage(
        employees, *read_tables(spark, data_dir, CONTACT_TABLES)
    )


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails and phone numbers listed under more than one name."""
    return identity.shared_contacts(*read_tables(spark, data_dir, CONTACT_TABLES))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names connected by shared emails or phone numbers."""
    return identity.identity_clusters(*read_tables(spark, data_dir, CONTACT_TABLES))
