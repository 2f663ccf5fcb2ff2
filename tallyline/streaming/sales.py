"""Append-only streaming jobs for sales data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR, epoch_seconds
from tallyline.operators.routing import route
from tallyline.operators.windows import sliding_window
from tallyline.plans.sales.archive import find_new_sales
from tallyline.plans.sales.layouts import with_sale_time
from tallyline.plans.sales.validation import validate_feed
from tallyline.plans.sales.weekly_jobs import (
    LARGE_SALE_MIN,
    POOR_SELLER_MAX,
    TOP_SELLER_MIN,
    large_sales_on_offer,
    offered_products,
    tier_conditions,
)
from tallyline.sources import paths
from tallyline.sources.stored import COMPACT_EVERY, AppendTable
from tallyline.sources.tables import SALE_SCHEMA
from tallyline.streaming.runner import StreamJob, append_writer, foreach_batch_writer


def feed_validation(lines: DataFrame, folder: str) -> StreamJob:
    """Append good feed lines, typed, to `<folder>/feed/outcome=loaded` and all others to `outcome=quarantined`.

    One sink commits both, so no line is ever in neither or in both. Read them through `feed`.
    """
    validated_df = validate_feed(lines)
    writer = append_writer(validated_df, f"{folder}/feed").partitionBy("outcome")
    return StreamJob(
        folder, {"feed": writer}, _make_result_reader(validated_df, f"{folder}/feed")
    )


def closed_windows(
    sales: DataFrame, folder: str, wait_seconds: int = 2 * HOUR
) -> StreamJob:
    """Append product totals per one-hour sliding window to `<folder>/windows` once each window is final.

    Sales must arrive in `delivered_at` order. A sale is accepted if it was delivered at most `wait_seconds` after its
    event time; the rest go to `<folder>/rejected` with a `reason`. This check depends only on the data, and no
    accepted sale can be behind the watermark, so the result is independent of batch boundaries. The watermark only
    controls when a window is emitted and its state evicted.
    """
    delay_seconds = epoch_seconds("delivered_at") - F.unix_seconds("sale_time")
    rejection_reason = (
        F.when(F.isnull("product_id"), "missing_id")
        .when(delay_seconds.isNull(), "untimed")
        .when(delay_seconds < 0, "early")
        .when(delay_seconds > wait_seconds, "late")
    )
    validated_df = with_sale_time(sales).withColumn("reason", rejection_reason)
    windows_df = (
        validated_df.filter("reason IS NULL")
        .withWatermark("sale_time", f"{wait_seconds} seconds")
        .groupBy(sliding_window("sale_time"), "product_id")
        .agg(F.count("*").alias("sale_count"), F.sum("quantity").alias("units"))
        .selectExpr("window.start AS window_start", "product_id", "sale_count", "units")
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *sales.columns, "reason"
    )
    writers = {
        "windows": append_writer(windows_df, f"{folder}/windows"),
        "rejected": append_writer(rejected_df, f"{folder}/rejected"),
    }
    return StreamJob(
        folder, writers, _make_result_reader(windows_df, f"{folder}/windows")
    )


def seller_tiers(
    sales: DataFrame,
    folder: str,
    top_min: int = TOP_SELLER_MIN,
    poor_max: int = POOR_SELLER_MAX,
) -> StreamJob:
    """Append sales to `<folder>/tiers/tag=<tier>`. One sink commits both partitions, so read them through `tiers`."""
    tagged_df = route(sales, tier_conditions(top_min, poor_max)).select(
        "tag", "product_name", "quantity"
    )
    writer = append_writer(tagged_df, f"{folder}/tiers").partitionBy("tag")
    return StreamJob(
        folder, {"tiers": writer}, _make_result_reader(tagged_df, f"{folder}/tiers")
    )


def top_sellers_on_offer(
    sales: DataFrame, offers: DataFrame, folder: str, min_quantity: int = LARGE_SALE_MIN
) -> StreamJob:
    """Append large sales of products in the static `offers` table to `<folder>/matches`."""
    schema = "product_id string, product_name string, sold_at string, quantity bigint"
    table = AppendTable(sales.sparkSession, f"{folder}/matches", schema)
    offered_df = offered_products(offers)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        table.append(
            batch_name, large_sales_on_offer(batch_df, offered_df, min_quantity)
        )

    # `foreachBatch` is opaque to the optimizer, so filter and select here for predicate pushdown and column pruning.
    large_sales_df = sales.filter(F.col("quantity") >= min_quantity).select(
        *table.schema.names
    )
    return StreamJob(
        folder,
        {"matches": foreach_batch_writer(large_sales_df, process_batch)},
        table.read,
    )


def distinct_sales(sales: DataFrame, folder: str) -> StreamJob:
    """Append deduplicated sales to `<folder>/sales`, regardless of how late a duplicate arrives.

    Each batch is deduplicated against the table itself, reading only the date partitions present in the batch. A
    state store would have to retain a second copy of every sale indefinitely. Batches are compacted periodically to
    limit the number of files per day; read the output as an `AppendTable`.
    """
    table = AppendTable(
        sales.sparkSession,
        f"{folder}/sales",
        f"{SALE_SCHEMA}, sale_day date",
        "sale_day",
        COMPACT_EVERY,
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        table.append(batch_name, find_new_sales(table, batch_df))

    writer = foreach_batch_writer(sales.drop("delivered_at"), process_batch)
    return StreamJob(folder, {"sales": writer}, lambda: table.read().drop("sale_day"))


def _make_result_reader(stream_df: DataFrame, path: str) -> Callable[[], DataFrame]:
    paths.make_folder(stream_df.sparkSession, path)
    return (
        lambda: stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(path)
        .select(*stream_df.columns)
    )
