"""Sales archive retention: keep recent detail rows and roll up older sales into daily totals per product.

Detail and summary rows share one keyed table. A single batch writes the totals and deletes their detail rows, so an
interrupted or repeated run cannot lose or double-count a sale.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.operators.bags import union_all
from tallyline.plans.sales.layouts import with_sale_time
from tallyline.sources.stored import REMOVED, KeyedTable
from tallyline.sources.tables import SALE_RECORD_SCHEMA
from tallyline.workspace import materialize

RETENTION_DAYS = 28
TOTAL_COLUMNS = ["sale_count", "units", "revenue"]


def open_tiered_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the archive at `path`. `tier` is 'detail' for sales, which have a `serial`, or 'summary' for totals."""
    extra_fields = "tier string, serial bigint, sale_count bigint, units bigint, revenue decimal(38,2), sale_date date"
    return KeyedTable(
        spark,
        path,
        f"{SALE_RECORD_SCHEMA}, {extra_fields}",
        ["sale_date", "product_id", "serial"],
        "sale_date",
    )


def initialize_tiered_archive(archive: KeyedTable, sales: DataFrame) -> None:
    """Run the one-time initial load. Sales without a valid timestamp use their delivery date."""
    columns = {
        "tier": F.lit("detail"),
        "serial": F.monotonically_increasing_id(),
        "sale_count": F.lit(1),
        "units": F.col("quantity"),
        "revenue": line_revenue(),
        "sale_date": F.coalesce("sale_date", F.col("delivered_at").cast("date")),
    }
    archive.upsert(
        "start",
        with_sale_time(sales).withColumns(columns).hint("rebalance", "sale_date"),
    )


def apply_retention(
    archive: KeyedTable, as_of_date: date, retention_days: int = RETENTION_DAYS
) -> None:
    """Roll up sales at least `retention_days` old on `as_of_date` into daily totals. Recent partitions are not read.

    Files for expired sales remain until the table's `compact` is called, then appear in its `obsolete_folders`.
    """
    expired = materialize(
        archive.read(
            F.col("sale_date") <= F.date_sub(F.lit(as_of_date), retention_days)
        )
    )
    is_detail = F.col("tier") == "detail"
    sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    totals = (
        expired.groupBy("sale_date", "product_id")
        .agg(*sum_exprs, F.bool_or(is_detail).alias("is_new"))
        .filter("is_new")
    )
    tombstones = expired.filter(is_detail).select(
        *archive.keys, F.lit(True).alias(REMOVED)
    )
    changes = union_all(
        [expired.limit(0), totals.withColumn("tier", F.lit("summary")), tombstones],
        fill_missing=True,
    )
    archive.upsert(
        f"aged-{as_of_date}-{uuid.uuid4().hex[:8]}",
        changes.hint("rebalance", "sale_date"),
    )
