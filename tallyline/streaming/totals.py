"""Streaming aggregations without watermarks: late rows are never dropped, and each micro-batch upserts its changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.text import ascii_fold
from tallyline.functions.times import event_time
from tallyline.operators.grouping import collect_pages, stack_sides
from tallyline.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, sliding_window
from tallyline.plans.measurements import reports
from tallyline.plans.sales.layouts import parse_export
from tallyline.plans.sales.weekly_jobs import revenue_aggregates
from tallyline.plans.text.counts import COUNT_SCHEMA, count_words
from tallyline.sources.malformed import WELL_FORMED
from tallyline.sources.stored import KeyedTable
from tallyline.streaming.runner import StreamJob, append_writer, upsert_writer
from tallyline.workspace import materialize


def hourly_sales(
    lines: DataFrame,
    folder: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> StreamJob:
    """Maintain feed line counts per sliding window in `<folder>/counts`. State grows by one row per slide interval."""
    counts_df = (
        with_columns_evaluated_once(lines, sale_time=event_time("line"))
        .groupBy(sliding_window("sale_time", window_seconds, slide_seconds))
        .count()
        .selectExpr("window.start AS window_start", "window.end AS window_end", "count")
    )
    schema = "window_start timestamp, window_end timestamp, count bigint"
    table = KeyedTable(lines.sparkSession, f"{folder}/counts", schema, ["window_start"])
    return StreamJob(folder, {"counts": upsert_writer(counts_df, table)}, table.read)


def product_revenue(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain revenue per product name in `<folder>/revenue`. Malformed export lines go to `<folder>/quarantine`."""
    sales_df = parse_export(lines)
    revenue_df = (
        sales_df.filter(WELL_FORMED).groupBy("product_name").agg(*revenue_aggregates())
    )
    schema = (
        "product_name string, product string, sale_count bigint, revenue decimal(38,5)"
    )
    table = KeyedTable(
        lines.sparkSession, f"{folder}/revenue", schema, ["product_name"]
    )
    writers = {
        "revenue": upsert_writer(
            revenue_df.withColumn("product", ascii_fold("product_name")), table
        ),
        "quarantine": append_writer(
            sales_df.filter(~F.col(WELL_FORMED)).select("line"),
            f"{folder}/quarantine",
            "text",
        ),
    }
    return StreamJob(folder, writers, table.read)


def word_counts(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain running word counts in `<folder>/counts`."""
    table = KeyedTable(lines.sparkSession, f"{folder}/counts", COUNT_SCHEMA, ["word"])
    return StreamJob(
        folder, {"counts": upsert_writer(count_words(lines), table)}, table.read
    )


def class_profile(flowers: DataFrame, folder: str) -> StreamJob:
    """Maintain rounded means and row counts per flower class in `<folder>/profile`. The state holds exact sums."""
    profile_df = reports.class_profile(flowers)
    table = KeyedTable(
        flowers.sparkSession, f"{folder}/profile", reports.PROFILE_SCHEMA, ["class"]
    )
    return StreamJob(folder, {"profile": upsert_writer(profile_df, table)}, table.read)


def contact_directory(emails: DataFrame, phones: DataFrame, folder: str) -> StreamJob:
    """Maintain the emails and phone numbers for each name in `<folder>/directory`. Entries never expire.

    The two streams are unioned rather than joined, so neither blocks the other. An entry is stored as one row per
    contact with an occurrence count, so the cost of an update is independent of the entry's size. Reading the job
    returns the same sorted pages as the batch contact directory.
    """
    contact_cols = ["emails", "phones"]
    schema = "name string, emails string, phones string, count bigint"
    table = KeyedTable(
        emails.sparkSession, f"{folder}/directory", schema, ["name", *contact_cols]
    )
    counts_df = (
        stack_sides({"emails": emails, "phones": phones}, ["name"])
        .groupBy(*table.keys)
        .count()
    )

    def read_entries() -> DataFrame:
        return collect_pages(
            materialize(table.read()), ["name"], contact_cols, copies="count"
        )

    return StreamJob(
        folder, {"directory": upsert_writer(counts_df, table)}, read_entries
    )
