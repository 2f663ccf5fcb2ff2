"""Summary tables updated incrementally from sales batches: daily totals and the product catalog.

Each summary defines a per-sale projection and the aggregations that merge the projected rows. The aggregations are
associative and commutative, so late-arriving sales and batch boundaries do not affect the result.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.functions.times import week_start
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.sources import paths
from tallyline.sources.stored import KeyedTable
from tallyline.sources.tables import SALE_RECORD_SCHEMA
from tallyline.workspace import materialize, log_metrics, temporary_folder


@dataclass(frozen=True)
class SalesSummary:
    """A keyed summary table with its per-sale projection and the aggregations that merge the projected rows."""

    table: KeyedTable
    contributions: Callable[[DataFrame], DataFrame]
    combine: list[Column]

    def load(self, batch_id: str, sales: DataFrame) -> None:
        """Aggregate a batch of sales and merge it into the table. This is a no-op if `batch_id` is already loaded."""
        if batch_id not in self.table.batches():
            summary = (
                self.contributions(sales).groupBy(*self.table.keys).agg(*self.combine)
            )
            self.table.merge(batch_id, materialize(summary), self.combine)

    def catch_up(self, sales: DataFrame, period: str) -> list[str]:
        """Load one batch per 'week' or 'month' of `delivered_at`, oldest first, skipping those already loaded.

        Each period is loaded only once, so pass only complete periods. All batches share a single scan of the sales.
        Returns the new batch IDs, which are the start dates of their periods.
        """
        spark = sales.sparkSession
        pending = sales.filter(outside_periods(self.table.batches(), period))
        pending = pending.withColumn(
            "batch", F.trunc(F.col("delivered_at").cast("date"), period)
        )
        summaries = (
            self.contributions(pending)
            .groupBy(*self.table.keys, "batch")
            .agg(*self.combine)
        )
        with temporary_folder(spark, "batches") as temp_dir:
            staging_path = f"{temp_dir}/summaries"
            summaries.write.parquet(staging_path, partitionBy="batch")
            batch_ids = [
                path.rpartition("=")[2]
                for path in paths.find(spark, f"{staging_path}/batch=*")
            ]
            for batch_id in batch_ids:
                batch_summary = spark.read.schema(
                    summaries.drop("batch").schema
                ).parquet(f"{staging_path}/batch={batch_id}")
                self.table.merge(batch_id, batch_summary, self.combine)
        return batch_ids


def outside_periods(batches: list[str], period: str) -> Column:
    """Build a predicate for sales delivered outside every 'week' or 'month' whose start date is in `batches`.

    Adjacent periods are merged into simple `delivered_at` ranges, so Parquet predicate pushdown can skip files that
    are already loaded.
    """
    if period not in ("week", "month"):
        raise ValueError(f"A period is 'week' or 'month', not {period!r}")
    start_by_end = {}
    for start in sorted(
        date.fromisoformat(batch_id)
        for batch_id in batches
        if re.fullmatch(r"\d{4}-\d\d-\d\d", batch_id)
    ):
        if period == "week" and start.weekday() == 0:
            start_by_end[start + timedelta(days=7)] = start_by_end.pop(start, start)
        elif period == "month" and start.day == 1:
            start_by_end[(start + timedelta(days=31)).replace(day=1)] = (
                start_by_end.pop(start, start)
            )
    predicates = (
        f"(delivered_at < timestamp_ntz'{lower}' OR delivered_at >= timestamp_ntz'{upper}')"
        for upper, lower in start_by_end.items()
    )
    return F.expr(" AND ".join(["delivered_at IS NOT NULL", *predicates]))


def daily_totals(spark: SparkSession, path: str) -> SalesSummary:
    """Define daily sale count, units and revenue per product. Late-arriving sales update their sale date's totals."""
    schema = """
        sale_date date, product_id string, sale_count bigint, units bigint, revenue decimal(38,2),
        last_delivered_at timestamp_ntz, sale_week date
    """
    table = KeyedTable(
        spark,
        path,
        schema,
        ["product_id", "sale_date", "sale_week"],
        partition_by="sale_week",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("sale_count", "units", "revenue")]
    return SalesSummary(
        table,
        _daily_contributions,
        [*sum_exprs, F.max("last_delivered_at").alias("last_delivered_at")],
    )


def run_daily_totals(
    spark: SparkSession, sales_path: str, table_path: str, today: str | None = None
) -> dict:
    """Incrementally update the daily totals from Parquet sales, loading each completed delivery week."""
    sales = _read_completed_periods(spark, sales_path, "week", today)
    return log_metrics(
        "daily_totals", loaded=daily_totals(spark, table_path).catch_up(sales, "week")
    )


def _daily_contributions(sales: DataFrame) -> DataFrame:
    return filter_valid_sale_times(sales.dropna(subset=["product_id"])).withColumns(
        {
            "sale_week": week_start("sale_date"),
            "sale_count": F.lit(1),
            "units": F.col("quantity"),
            "revenue": line_revenue(),
            "last_delivered_at": F.col("delivered_at"),
        }
    )


def product_catalog(spark: SparkSession, path: str) -> SalesSummary:
    """Define the catalog of each product's name and price as of its latest sale, regardless of delivery order.

    Ties within the same second are broken by highest price, then by the name that sorts last.
    """
    schema = """
        product_id string, product_name string, unit_price decimal(12,2),
        first_sale_time timestamp, last_sale_time timestamp
    """
    order_columns = ["last_sale_time", "unit_price", "product_name"]
    latest = F.max(F.struct(*order_columns))
    agg_exprs = [
        F.min("first_sale_time").alias("first_sale_time"),
        *(latest[name].alias(name) for name in order_columns),
    ]
    return SalesSummary(
        KeyedTable(spark, path, schema, ["product_id"]),
        _catalog_contributions,
        agg_exprs,
    )


def run_product_catalog(
    spark: SparkSession, sales_path: str, table_path: str, today: str | None = None
) -> dict:
    """Incrementally update the product catalog from Parquet sales, loading each completed delivery month."""
    sales = _read_completed_periods(spark, sales_path, "month", today)
    return log_metrics(
        "product_catalog",
        loaded=product_catalog(spark, table_path).catch_up(sales, "month"),
    )


def _catalog_contributions(sales: DataFrame) -> DataFrame:
    valid_sales = filter_valid_sale_times(
        sales.dropna(subset=["product_id", "product_name", "unit_price"])
    )
    return valid_sales.selectExpr(
        "*", "sale_time AS first_sale_time", "sale_time AS last_sale_time"
    )


def _read_completed_periods(
    spark: SparkSession, sales_path: str, period: str, today: str | None
) -> DataFrame:
    """Read sales delivered before the period containing `today`.

    The current, incomplete period is excluded because each period is loaded only once.
    """
    as_of_date = (
        date.fromisoformat(today) if today else datetime.now(timezone.utc).date()
    )
    sales = spark.read.schema(SALE_RECORD_SCHEMA).parquet(sales_path)
    return sales.filter(
        F.col("delivered_at") < F.trunc(F.lit(as_of_date), period).cast("timestamp_ntz")
    )
