"""Sales time series analysis: top products per window, spike detection and outage detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    event_time,
    period_number,
)
from tallyline.operators.ranking import top_per_group
from tallyline.operators.windows import SLIDE_SECONDS, count_per_window, sliding_window
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.workspace import materialize, run_with_metrics


def hourly_counts_with_fallback(sales: DataFrame) -> DataFrame:
    """Count all sales per one-hour sliding window, falling back to delivery time when there is no valid sale time."""
    delivery_time = F.timestamp_seconds(epoch_seconds("delivered_at"))
    return count_per_window(sales, event_time("sold_at", fallback=delivery_time))


def top_products_per_window(sales: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top products by units sold per one-hour sliding window, breaking ties by ascending product ID."""
    product_units = (
        filter_valid_sale_times(sales.dropna(subset=["product_id", "quantity"]))
        .groupBy(
            sliding_window("sale_time")["start"].alias("window_start"), "product_id"
        )
        .agg(F.sum("quantity").alias("units"))
    )
    top_products = top_per_group(
        product_units, ["window_start"], [F.desc("units"), "product_id"], limit
    )
    return top_products.select("window_start", "rank", "product_id", "units")


def detect_spikes(
    sales: DataFrame, baseline_days: int = 7, spike_factor: int = 3
) -> DataFrame:
    """Return all one-hour sliding windows from the first sale to the last, including empty ones, with spikes flagged.

    A window is a spike if its sale count is positive and at least `spike_factor` times the mean for the same time of
    day over the previous `baseline_days` days.
    """
    windows = count_per_window(filter_valid_sale_times(sales), "sale_time")
    counts = windows.select(F.unix_seconds("window_start").alias("id"), "count")
    counts, bounds = run_with_metrics(
        counts, materialize, first=F.min("id"), end=F.max("id") + 1
    )
    window_starts = sales.sparkSession.range(
        bounds["first"] or 0, bounds["end"] or 0, SLIDE_SECONDS
    )

    baseline_window = (
        Window.partitionBy(F.pmod("id", F.lit(DAY)))
        .orderBy("id")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_total = F.when(
        F.count("*").over(baseline_window) == baseline_days,
        F.sum("count").over(baseline_window),
    )
    is_spike = (F.col("count") > 0) & (
        F.col("count") * baseline_days >= baseline_total * spike_factor
    )
    return (
        window_starts.join(counts, "id", "left")
        .fillna({"count": 0})
        .select(
            F.timestamp_seconds("id").alias("window_start"),
            F.col("count").alias("sale_count"),
            (baseline_total / baseline_days).alias("baseline"),
            F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
        )
    )


def detect_outages(sales: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive sales.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last sale are needed.
    This limits the global sort to one row per bucket: 8,760 a year for hourly buckets, regardless of sales volume.
    """
    buckets = (
        filter_valid_sale_times(sales)
        .groupBy(period_number("sale_time", threshold_seconds).alias("period"))
        .agg(F.min("sale_time").alias("gap_end"), F.max("sale_time").alias("last_sale"))
    )
    return (
        buckets.select(
            F.lag("last_sale").over(Window.orderBy("period")).alias("gap_start"),
            "gap_end",
        )
        .withColumn(
            "gap_seconds", F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )
