"""Sales data quality reports: source reconciliation, late arrivals, duplicates and missing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.fields import get_field, split_fields
from tallyline.functions.numbers import line_revenue
from tallyline.functions.text import ascii_fold
from tallyline.functions.times import (
    DAY,
    HOUR,
    WEEK,
    epoch_seconds,
    extract_epoch_seconds,
)
from tallyline.operators.bags import count_by_side
from tallyline.operators.sequences import forward_fill_gaps
from tallyline.plans.sales.layouts import (
    EXPORT_FIELD_COUNT,
    FEED_FIELD_COUNT,
    SALE_COLUMNS,
    filter_valid_sale_times,
)


def reconcile(feed_lines: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Return the (`sold_at`, `product_name`) keys whose row counts differ between one week's feed and export.

    The export has no product id, so this is the only key that identifies a sale in both. Values are not validated.
    """

    def extract_sale_keys(
        lines: DataFrame, separator: str, field_count: int, time_index: int
    ) -> DataFrame:
        complete_lines = with_columns_evaluated_once(
            lines, fields=split_fields("line", separator)
        ).filter(F.size("fields") == field_count)
        return complete_lines.select(
            get_field("fields", time_index).alias("sold_at"),
            get_field("fields", time_index + 1).alias("product_name"),
        )

    sources = {
        "feed_lines": extract_sale_keys(
            feed_lines, "\t", FEED_FIELD_COUNT, time_index=1
        ),
        "export_lines": extract_sale_keys(
            export_lines, ",", EXPORT_FIELD_COUNT, time_index=0
        ),
    }
    return count_by_side(sources, ["sold_at", "product_name"]).filter(
        "feed_lines != export_lines"
    )


def delivery_delays(sales: DataFrame) -> DataFrame:
    """Count sales by delivery date and delay bucket, to show how much lateness event-time windows must allow."""
    delay = F.col("delay")
    delay_bucket = (
        F.when(delay.isNull(), "untimed")
        .when(delay < 0, "early")
        .when(delay <= HOUR, "within_hour")
        .when(delay <= DAY, "within_day")
        .otherwise("later")
    )
    return (
        with_columns_evaluated_once(
            sales,
            delay=F.floor(epoch_seconds("delivered_at")).cast("long")
            - extract_epoch_seconds("sold_at"),
        )
        .groupBy(
            F.col("delivered_at").cast("date").alias("delivery_date"),
            delay_bucket.alias("band"),
        )
        .agg(
            F.count("*").alias("sale_count"), F.max("delay").alias("max_delay_seconds")
        )
    )


def duplicate_sales_impact(sales: DataFrame) -> DataFrame:
    """Measure how much duplicate sales inflate the reports, bucketed by the time between first and last delivery."""
    gap = F.col("gap")
    extra_rows = F.col("copies") - 1
    gap_bucket = (
        F.when(gap == 0, "same_delivery")
        .when(gap <= DAY, "within_day")
        .when(gap <= WEEK, "within_week")
        .otherwise("later")
    )
    first_delivery = epoch_seconds(F.min("delivered_at"))
    last_delivery = epoch_seconds(F.max("delivered_at"))
    return (
        sales.groupBy(*SALE_COLUMNS)
        .agg(
            F.count("*").alias("copies"), (last_delivery - first_delivery).alias("gap")
        )
        .filter(extra_rows > 0)
        .groupBy(gap_bucket.alias("band"))
        .agg(
            F.count("*").alias("resent_sales"),
            F.sum(extra_rows).alias("extra_rows"),
            F.sum(line_revenue() * extra_rows).alias("extra_revenue"),
        )
    )


def unpriced_sales(sales: DataFrame) -> DataFrame:
    """Estimate unreported revenue from sales with a null or zero price, per product and second.

    Missing prices are forward-filled with the product's highest price in the latest priced second at or before the
    sale. Price and revenue stay null if the product has no price up to that point.
    """
    is_unpriced = F.coalesce("unit_price", F.lit(0)) == 0
    sales_per_second = (
        filter_valid_sale_times(sales.dropna(subset=["product_id"]))
        .groupBy("product_id", "sale_time", is_unpriced.alias("is_unpriced"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.max(F.when(~is_unpriced, F.col("unit_price"))).alias("unit_price"),
        )
        .drop("is_unpriced")
    )
    imputed = forward_fill_gaps(
        sales_per_second, ["product_id"], "sale_time", "unit_price"
    )
    return imputed.withColumn("missed_revenue", line_revenue("unit_price", "units"))


def name_collisions(sales: DataFrame) -> DataFrame:
    """Find product names that collide after ASCII folding and so appear more than once in the revenue report."""
    name_counts = sales.dropna(subset=["product_name"]).groupBy("product_name").count()
    most_frequent_name = F.min(F.struct(-F.col("count"), "product_name"))[
        "product_name"
    ]
    return (
        name_counts.withColumn("product", ascii_fold("product_name"))
        .groupBy("product")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("sale_count"),
            most_frequent_name.alias("main_spelling"),
        )
        .filter("spellings > 1")
    )
