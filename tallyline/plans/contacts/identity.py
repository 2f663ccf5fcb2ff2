"""Identity resolution: find names that share emails or phone numbers and may be the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.text import ascii_lower
from tallyline.operators.graphs import link_by_shared_values, with_component_totals
from tallyline.plans.contacts.directory import union_contacts
from tallyline.workspace import materialize

# An email or phone number shared by more than this many names is treated as a placeholder and creates no edges.
MAX_HOLDERS = 20


def shared_contacts(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Find contacts shared by multiple names. Emails are compared trimmed and lowercased, phones by digits only."""
    normalised_email = ascii_lower(F.trim("contact"))
    phone_digits = F.regexp_replace("contact", "[^0-9]+", "")
    contacts = union_contacts(emails, phones).filter("name != ''")
    return (
        with_columns_evaluated_once(
            contacts,
            plain=F.when(F.col("kind") == "email", normalised_email).otherwise(
                phone_digits
            ),
        )
        .filter("plain != ''")
        .selectExpr("kind", "plain AS contact", "name")
        .distinct()
        .groupBy("contact", "kind")
        .agg(
            F.count("*").alias("name_count"),
            F.min("name").alias("lowest_name"),
            F.max("name").alias("highest_name"),
        )
        .filter("name_count > 1")
        .select("kind", "contact", "name_count", "lowest_name", "highest_name")
    )


def identity_clusters(
    emails: DataFrame, phones: DataFrame, max_names_per_contact: int = MAX_HOLDERS
) -> DataFrame:
    """Link names by shared contacts and return each with the minimum name and size of its connected component."""
    contacts = materialize(
        union_contacts(emails, phones).filter("name != ''").distinct()
    )
    edges = link_by_shared_values(
        contacts.filter("contact != ''"),
        "name",
        ["kind", "contact"],
        max_names_per_contact,
    )
    names = contacts.select("name").distinct()
    return with_component_totals(
        names, "name", edges, cluster_name=F.min("name"), cluster_size=F.count("*")
    )
