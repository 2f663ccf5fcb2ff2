"""The five jobs that run on each week's raw sales files.

A malformed line fails the job unless a `quarantine_path` is provided. Each entry point returns its output row counts
and the number of rejected lines. For feed jobs, `run_*` reads the files and `write_*` transforms and writes the data,
so all of them can share a single parsed feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import csv_field, join_fields
from tallyline.functions.numbers import line_revenue
from tallyline.functions.text import ascii_fold
from tallyline.functions.times import event_time, timestamp_literal, leading_date
from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.operators.windows import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    pane,
    sum_panes,
    with_iso_bounds,
)
from tallyline.plans.sales.layouts import (
    parse_export,
    parse_feed,
    parse_feed_quantities,
    read_offered_ids,
)
from tallyline.sources.malformed import (
    select_well_formed,
    aggregate_well_formed,
    write_well_formed,
)
from tallyline.sources.readers import read_lines
from tallyline.sources.writers import write_csv, write_json, write_lines
from tallyline.workspace import materialize, run_with_metrics, log_metrics

# Inclusive per-sale quantity thresholds for large sales, top sellers and poor sellers.
LARGE_SALE_MIN = 90
TOP_SELLER_MIN = 1000
POOR_SELLER_MAX = 5

# The leading space is intentional: the offer report's header is 'Product_ID, Product_Name'.
ON_OFFER_HEADER = ["Product_ID", " Product_Name"]


def offered_products(offers: DataFrame) -> MeasuredTable:
    """Build an exact-match lookup table of distinct product IDs on offer, excluding null and empty IDs."""
    return MeasuredTable.of(
        offers.select("product_id").filter("product_id != ''").distinct()
    )


def large_sales_on_offer(
    sales: DataFrame, offer_lookup: MeasuredTable, min_quantity: int = LARGE_SALE_MIN
) -> DataFrame:
    """Return sales of at least `min_quantity` units whose product is in the `offered_products` lookup table."""
    return lookup_join(
        sales.filter(F.col("quantity") >= min_quantity),
        offer_lookup,
        ["product_id"],
        "left_semi",
    )


def run_top_sellers_on_offer(
    spark: SparkSession,
    sales_path: str,
    offers_path: str,
    output_path: str,
    min_quantity: int = LARGE_SALE_MIN,
    quarantine_path: str | None = None,
) -> dict:
    """Write the product ID and name of each large sale whose product is on offer, as CSV shards with a header."""
    parsed = parse_feed_quantities(read_lines(spark, sales_path))
    offers = read_offered_ids(spark, offers_path)
    return write_top_sellers_on_offer(
        parsed, offers, output_path, min_quantity, quarantine_path
    )


def write_top_sellers_on_offer(
    parsed: DataFrame,
    offers: DataFrame,
    output_path: str,
    min_quantity: int = LARGE_SALE_MIN,
    quarantine_path: str | None = None,
) -> dict:
    """Write the `run_top_sellers_on_offer` output from already parsed lines."""
    sales, quarantined_count = select_well_formed(
        parsed, F.col("quantity") >= min_quantity, quarantine_path
    )
    matched_sales = large_sales_on_offer(sales, offered_products(offers), min_quantity)
    row_count = write_csv(
        matched_sales.select("product_id", "product_name"), output_path, ON_OFFER_HEADER
    )
    return log_metrics(
        "top_sellers_on_offer", rows=row_count, quarantined=quarantined_count
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Add `sale_date` and `revenue`, then drop `product_id` and `sold_at`."""
    enriched = sales.withColumns(
        {"sale_date": leading_date("sold_at"), "revenue": line_revenue()}
    )
    return enriched.drop("product_id", "sold_at")


def run_clean_sales(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> dict:
    """Rewrite the feed as headerless CSV of date, product name, unit price, quantity and revenue."""
    return write_clean_sales(
        parse_feed(read_lines(spark, input_path)), output_path, quarantine_path
    )


def write_clean_sales(
    parsed: DataFrame, output_path: str, quarantine_path: str | None = None
) -> dict:
    """Write the `run_clean_sales` output from already parsed lines."""
    sales = clean_sales(parsed)
    date_field, *numeric_fields = (
        F.col(name).cast("string")
        for name in ("sale_date", "unit_price", "quantity", "revenue")
    )
    line = join_fields([date_field, csv_field("product_name"), *numeric_fields])
    counts = write_well_formed(
        sales, line, {"rows": (F.lit(True), output_path)}, quarantine_path
    )
    return log_metrics("clean_sales", **counts)


def tier_conditions(
    top_min: int = TOP_SELLER_MIN, poor_max: int = POOR_SELLER_MAX
) -> dict[str, Column]:
    """Return an independent predicate for each seller tier. A sale can match both if the thresholds overlap."""
    return {
        "top_seller": F.col("quantity") >= top_min,
        "poor_seller": F.col("quantity") <= poor_max,
    }


def run_seller_tiers(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    top_min: int = TOP_SELLER_MIN,
    poor_max: int = POOR_SELLER_MAX,
    quarantine_path: str | None = None,
) -> dict:
    """Write each sale's product name to <prefix>_top_seller or <prefix>_poor_seller based on its quantity."""
    parsed = parse_feed_quantities(read_lines(spark, input_path))
    return write_seller_tiers(parsed, output_prefix, top_min, poor_max, quarantine_path)


def write_seller_tiers(
    parsed: DataFrame,
    output_prefix: str,
    top_min: int = TOP_SELLER_MIN,
    poor_max: int = POOR_SELLER_MAX,
    quarantine_path: str | None = None,
) -> dict:
    """Write the `run_seller_tiers` outputs from already parsed lines."""
    outputs = {
        tier: (condition, f"{output_prefix}_{tier}")
        for tier, condition in tier_conditions(top_min, poor_max).items()
    }
    return log_metrics(
        "seller_tiers",
        **write_well_formed(parsed, F.col("product_name"), outputs, quarantine_path),
    )


def run_hourly_sales(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    untimed_at: str | None = None,
) -> dict:
    """Count feed lines per sliding window and write 'start,end,count'.

    Lines without a timestamp are only reported in the metrics, unless `untimed_at` provides a fallback: 'now' or an
    ISO timestamp in UTC.
    """
    sale_times = read_lines(spark, input_path).select(
        event_time("line").alias("sale_time")
    )
    return write_hourly_sales(
        sale_times, output_path, window_seconds, slide_seconds, untimed_at
    )


def write_hourly_sales(
    sale_times: DataFrame,
    output_path: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    untimed_at: str | None = None,
) -> dict:
    """Write the `run_hourly_sales` output from each line's parsed `sale_time`."""
    panes = sale_times.groupBy(pane("sale_time", window_seconds, slide_seconds)).count()
    panes, metrics = run_with_metrics(
        panes, materialize, untimed=F.sum(F.when(F.isnull("pane"), F.col("count")))
    )
    if untimed_at:
        panes = panes.withColumn(
            "pane",
            F.coalesce(
                "pane",
                pane(timestamp_literal(untimed_at), window_seconds, slide_seconds),
            ),
        )
    windows = with_iso_bounds(sum_panes(panes, window_seconds, slide_seconds))
    row_count = write_lines(
        windows, output_path, F.concat_ws(",", "window_start", "window_end", "count")
    )
    return log_metrics(
        "hourly_sales", rows=row_count, untimed_lines=metrics["untimed"] or 0
    )


def revenue_aggregates() -> list[Column]:
    """Return aggregate expressions for `sale_count` and exact `revenue`."""
    return [F.count("*").alias("sale_count"), F.sum(line_revenue()).alias("revenue")]


def run_product_revenue(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> dict:
    """Sum the export's revenue per product name and write it as JSON Lines, with names folded to ASCII.

    ASCII folding runs after aggregation, so 'Café' and 'Cafe' remain separate records.
    """
    sales = parse_export(read_lines(spark, input_path))
    totals, quarantined_count = aggregate_well_formed(
        sales, ["product_name"], revenue_aggregates(), quarantine_path
    )
    records = totals.select(ascii_fold("product_name").alias("product"), "revenue")
    return log_metrics(
        "product_revenue",
        rows=write_json(records, output_path),
        quarantined=quarantined_count,
    )
