"""Merge weekly feeds into the sales archive and export it as CSV and JSON."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import empty_to_null
from tallyline.operators.bags import distinct_new_rows, union_labelled
from tallyline.plans.sales.layouts import SALE_COLUMNS, parse_feed, with_sale_day
from tallyline.sources.malformed import WELL_FORMED, fail_on_malformed, quarantine_once
from tallyline.sources.readers import read_csv, read_json, read_lines
from tallyline.sources.stored import AppendTable
from tallyline.sources.tables import SALE_SCHEMA, SALE_RECORD_SCHEMA
from tallyline.sources.writers import write_csv, write_json, write_lines
from tallyline.workspace import materialize, log_metrics, run_together

TEXT_COLUMNS = ["product_id", "sold_at", "product_name"]
EXPORT_HEADER = (
    "Product ID",
    "Sold At",
    "Product Name",
    "Unit Price",
    "Quantity",
    "Delivered At",
)


def open_archive(spark: SparkSession, path: str) -> AppendTable:
    """Open the archive at `path`, partitioned by `sale_day`. The `origin` column records each row's source."""
    return AppendTable(
        spark,
        path,
        f"{SALE_SCHEMA}, origin string, sale_day date",
        partition_by="sale_day",
    )


def initialize_archive(archive: AppendTable, sales: DataFrame) -> None:
    """Load historical sales, keeping duplicates. An archive is initialized only once."""
    archive.append("start", with_sale_day(sales).withColumn("origin", F.lit("archive")))


def find_new_sales(table: AppendTable, sales: DataFrame) -> DataFrame:
    """Return deduplicated sales not already in `table`, reading only the matching `sale_day` partitions."""
    incoming = materialize(with_sale_day(sales.select(*SALE_COLUMNS)))
    # Rebalance so each day's partition gets a few large files instead of one small file per task.
    return distinct_new_rows(incoming, table.read_near(incoming, SALE_COLUMNS)).hint(
        "rebalance", "sale_day"
    )


def merge_feed(
    archive: AppendTable, lines: DataFrame, quarantine_path: str | None = None
) -> str:
    """Atomically append the feed's new sales to the archive and return the new batch ID.

    Malformed lines are written under `quarantine_path` to a directory named after the input, so reruns are idempotent.
    """
    batch_id = f"feed-{uuid.uuid4().hex[:8]}"
    parsed = parse_feed(lines)
    if quarantine_path is not None:
        quarantine_once(
            parsed.select("line", WELL_FORMED),
            ~F.col(WELL_FORMED),
            quarantine_path,
            write_lines,
        )
    sales = (
        fail_on_malformed(parsed)
        if quarantine_path is None
        else parsed.filter(WELL_FORMED)
    )
    sales = sales.withColumns({name: empty_to_null(name) for name in TEXT_COLUMNS})
    archive.append(
        batch_id, find_new_sales(archive, sales).withColumn("origin", F.lit("feed"))
    )
    return batch_id


def run_archive_merge(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    quarantine_path: str | None = None,
) -> dict:
    """Merge feed files into the sales archive, skipping sales it already contains."""
    archive = open_archive(spark, archive_path)
    batch_id = merge_feed(archive, read_lines(spark, input_path), quarantine_path)
    return log_metrics("archive_merge", added=archive.read_batch(batch_id).count())


def export_sales(
    sales: DataFrame, folder: str, header: Sequence[str] = EXPORT_HEADER
) -> dict:
    """Write sale records to `<folder>/csv` and `<folder>/json`. Each CSV part file starts with `header`."""
    writers = {
        "csv": lambda: write_csv(sales, f"{folder}/csv", header),
        "json": lambda: write_json(sales, f"{folder}/json"),
    }
    return log_metrics("sales_export", **run_together(sales.sparkSession, writers))


def import_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the CSV and JSON exports, labelled by `file_format`. Empty strings become null in both."""
    exports_by_format = {
        "csv": read_csv(spark, f"{folder}/csv", SALE_RECORD_SCHEMA, header=True),
        "json": read_json(spark, f"{folder}/json", SALE_RECORD_SCHEMA),
    }
    return union_labelled("file_format", exports_by_format).withColumns(
        {name: empty_to_null(name) for name in TEXT_COLUMNS}
    )
