"""Emit one announcement per product for the delivery in which its cumulative units first reach a threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.bags import union_all
from tallyline.plans.sales.weekly_jobs import TOP_SELLER_MIN
from tallyline.sources.stored import AppendTable, KeyedTable
from tallyline.streaming.runner import StreamJob, foreach_batch_writer

TOTAL_SCHEMA = (
    "product_id string, delivered_at timestamp_ntz, units bigint, sale_count bigint"
)


def top_seller_milestones(
    sales: DataFrame, folder: str, mark: int = TOP_SELLER_MIN
) -> StreamJob:
    """Append announcements to `<folder>/announcements` and maintain running totals in `<folder>/totals`.

    Deliveries must arrive atomically and in order, for example as directories moved into the inbox. A total stops
    updating once it reaches the threshold `mark`, so later product returns cannot retract or duplicate an announcement.
    """
    totals_table = KeyedTable(
        sales.sparkSession, f"{folder}/totals", TOTAL_SCHEMA, ["product_id"]
    )
    announcements_table = AppendTable(
        sales.sparkSession, f"{folder}/announcements", TOTAL_SCHEMA
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        existing_df = totals_table.read_near(
            batch_df.select("product_id").distinct(), ["product_id"]
        )
        # If the job stops between these two writes, the retry skips the upsert and the append reads the same rows.
        totals_table.upsert(batch_name, _update_totals(batch_df, existing_df, mark))
        announcements_table.append(
            batch_name,
            totals_table.read_batch(batch_name).filter(F.col("units") >= mark),
        )

    valid_df = sales.select("product_id", "delivered_at", "quantity").dropna()
    return StreamJob(
        folder,
        {"announcements": foreach_batch_writer(valid_df, process_batch)},
        announcements_table.read,
    )


def _update_totals(sales: DataFrame, existing_df: DataFrame, mark: int) -> DataFrame:
    """Return changed product totals as of the first delivery that reaches `mark`, or the latest if none does."""
    deliveries_df = sales.groupBy("product_id", "delivered_at").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("sale_count")
    )
    combined_df = union_all(
        [
            deliveries_df.withColumn("is_new", F.lit(True)),
            existing_df.withColumn("is_new", F.lit(False)),
        ]
    )
    product_window = Window.partitionBy("product_id").orderBy("is_new", "delivered_at")
    threshold_reached = F.col("units") >= mark
    already_reached = (
        F.count_if(threshold_reached).over(
            product_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    is_last = F.lead("is_new").over(product_window).isNull()
    return (
        combined_df.withColumns(
            {
                col_name: F.sum(col_name).over(product_window)
                for col_name in ("units", "sale_count")
            }
        )
        .withColumn("is_current", ~already_reached & (threshold_reached | is_last))
        .filter("is_new AND is_current")
    )
