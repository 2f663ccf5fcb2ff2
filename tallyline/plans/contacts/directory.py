"""Build the contact directory and report its coverage of employees."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import format_list
from tallyline.functions.text import ascii_lower
from tallyline.operators.bags import count_by_side, union_labelled
from tallyline.operators.grouping import PAGE_SIZE, cogroup, concat_pages
from tallyline.sources.readers import from_rows, read_delimited
from tallyline.sources.tables import EMAIL_SCHEMA, PHONE_SCHEMA
from tallyline.sources.writers import write_lines
from tallyline.workspace import log_metrics

Contacts = DataFrame | Iterable[tuple[str | None, str | None]]


def directory(
    spark: SparkSession, emails: Contacts, phones: Contacts, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Cogroup contacts by `name` into sorted `emails` and `phones` arrays.

    Each input is a DataFrame or an iterable of pairs. Entries with more than `page_size` contacts are split across
    multiple rows, numbered by `page`.
    """

    def to_dataframe(contacts: Contacts, value_column: str, schema: str) -> DataFrame:
        return (
            contacts.select("name", value_column)
            if isinstance(contacts, DataFrame)
            else from_rows(spark, contacts, schema)
        )

    inputs = {
        "emails": to_dataframe(emails, "email", EMAIL_SCHEMA),
        "phones": to_dataframe(phones, "phone", PHONE_SCHEMA),
    }
    return cogroup(inputs, ["name"], page_size)


def entry_line() -> Column:
    """An entry as a line like `ann; ['a@x.test', 'b@x.test']; []`."""
    return F.concat_ws(
        "; ",
        F.coalesce("name", F.lit("")),
        format_list("emails"),
        format_list("phones"),
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten entries to one row per name with '|'-delimited lists and their lengths, for tools without arrays."""
    flattened = concat_pages(entries, ["name"], ["emails", "phones"], "|")
    return flattened.withColumnsRenamed(
        {"emails_count": "email_count", "phones_count": "phone_count"}
    )


def run_contact_directory(
    spark: SparkSession,
    emails_path: str,
    phones_path: str,
    output_path: str,
    page_size: int = PAGE_SIZE,
) -> dict:
    """Read comma-separated email and phone files with headers, and write the directory entries as text lines."""
    emails = read_delimited(spark, emails_path, EMAIL_SCHEMA, header=True)
    phones = read_delimited(spark, phones_path, PHONE_SCHEMA, header=True)
    entries = directory(spark, emails, phones, page_size)
    return log_metrics(
        "contact_directory", rows=write_lines(entries, output_path, entry_line())
    )


def union_contacts(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Union emails and phones into one DataFrame of `kind` ('email' or 'phone'), `name` and `contact`."""
    inputs = {"email": emails, "phone": phones}
    return union_labelled(
        "kind",
        {
            kind: df.selectExpr("name", f"{kind} AS contact")
            for kind, df in inputs.items()
        },
    )


def staff_coverage(
    employees: DataFrame, emails: DataFrame, phones: DataFrame
) -> DataFrame:
    """Count distinct IDs, listed emails and phones per employee name, and flag whether a work email is listed.

    Names are matched after trimming and ASCII lowercasing. Using a union instead of a join avoids fan-out on common
    names, and grouping by contact value as well spreads their rows across tasks.
    """
    full_name = F.concat("first_name", F.lit(" "), "last_name").alias("name")
    staff = employees.select(
        full_name, F.expr("stack(2, 'id', emp_id, 'email', email) AS (kind, contact)")
    )
    inputs = {
        "in_staff": staff,
        "in_lists": union_contacts(emails, phones).filter("contact != ''"),
    }
    valid_inputs = {label: df.dropna(subset=["name"]) for label, df in inputs.items()}
    normalised_name = ascii_lower(F.trim("name"))
    contact_counts = count_by_side(
        {
            label: df.withColumn("name", normalised_name)
            for label, df in valid_inputs.items()
        },
        ["name", "kind", "contact"],
    )

    kind = F.col("kind")
    in_staff = F.col("in_staff") > 0
    in_lists = F.col("in_lists") > 0
    coverage = contact_counts.groupBy("name").agg(
        F.count_if((kind == "id") & F.isnotnull("contact")).alias("employee_ids"),
        F.count_if((kind == "email") & in_lists).alias("email_count"),
        F.count_if(kind == "phone").alias("phone_count"),
        F.bool_or(in_staff & in_lists).alias("work_email_listed"),
        F.bool_or(in_staff).alias("is_employee"),
    )
    return coverage.filter("is_employee").drop("is_employee")
