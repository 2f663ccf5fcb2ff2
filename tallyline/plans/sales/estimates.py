"""Approximate aggregations that shuffle a fixed-size sketch per window or day instead of raw sales rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.operators.sketches import distinct_estimate, distinct_sketch
from tallyline.operators.windows import pane, sliding_window
from tallyline.plans.sales.layouts import filter_valid_sale_times

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000


def products_per_window(sales: DataFrame) -> DataFrame:
    """Return the exact sale count and approximate distinct product count per one-hour sliding window."""
    return (
        _aggregate_sketches(
            filter_valid_sale_times(sales).select(pane("sale_time"), "product_id"),
            "pane",
        )
        .groupBy(sliding_window("pane")["start"].alias("window_start"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            distinct_estimate("sketch").alias("products"),
        )
    )


def daily_product_sketches(sales: DataFrame) -> DataFrame:
    """Return one row per `sale_date` with its `sale_count` and a distinct-product `sketch` of at most 16 KiB."""
    return _aggregate_sketches(
        filter_valid_sale_times(sales.dropna(subset=["product_id"])), "sale_date"
    )


def estimate_distinct_products(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct products sold between `start_date` and `end_date`, inclusive."""
    return (
        daily_sketches.filter(F.col("sale_date").between(start_date, end_date))
        .agg(distinct_estimate("sketch"))
        .first()[0]
    )


def trailing_week_products(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct products for each input date and for the seven-day window ending on that date."""
    is_current_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("sale_date", "age").alias("sale_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("sale_count"))).alias("sale_count"),
            distinct_estimate(F.when(is_current_day, F.col("sketch"))).alias(
                "day_products"
            ),
            distinct_estimate("sketch").alias("week_products"),
        )
        .filter("sale_count IS NOT NULL")
    )


def revenue_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the daily median and upper percentiles of revenue per sale. Values are observed, not interpolated."""
    approx_quantiles = F.percentile_approx(
        line_revenue().cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_sale_times(sales.dropna(subset=["unit_price", "quantity"]))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("sale_count"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def _aggregate_sketches(sales: DataFrame, period_col: str) -> DataFrame:
    return sales.groupBy(period_col).agg(
        F.count("*").alias("sale_count"), distinct_sketch("product_id").alias("sketch")
    )
