"""Entry points that run the sales jobs against the tables in a data directory.

Jobs that write files or tables use a scratch directory and return the written data. Monetary values are computed as
exact decimals and cast to double only at the end.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.numbers import decimals_to_doubles
from tallyline.operators.bags import union_labelled
from tallyline.operators.profiles import column_profile
from tallyline.plans.sales import (
    archive,
    drift,
    estimates,
    forecast,
    hourly_files,
    offers,
    pricing,
    products,
    quality,
    retention,
    rules,
    timeline,
    upserts,
    validation,
    weekly_jobs,
    weekly_run,
)
from tallyline.plans.sales.layouts import SALE_COLUMNS
from tallyline.sources.raw_files import restored_files
from tallyline.sources.readers import (
    from_rows,
    read_csv,
    read_delimited,
    read_json,
    read_lines,
)
from tallyline.sources.tables import read_repartitioned, read_table
from tallyline.sources.writers import write_table
from tallyline.workspace import scratch_folder

# Processing time of the feed: the morning after the week it covers.
FEED_RUN_TIME = "2024-04-01 06:10:00"


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_records")


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offers")


def top_sellers_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed sales of at least 90 units whose product is on offer."""
    scratch_dir = scratch_folder(spark, "top-sellers-on-offer")
    with restored_files(spark, data_dir, "sale_feed", "offers") as input_paths:
        weekly_jobs.run_top_sellers_on_offer(
            spark,
            *input_paths,
            f"{scratch_dir}/report",
            quarantine_path=f"{scratch_dir}/quarantine",
        )
    return read_csv(
        spark,
        f"{scratch_dir}/report",
        "product_id string, product_name string",
        header=True,
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feed sales with revenue added and the product ID and time of day dropped."""
    scratch_dir = scratch_folder(spark, "clean-sales")
    with restored_files(spark, data_dir, "sale_feed") as (feed_path,):
        weekly_jobs.run_clean_sales(
            spark, feed_path, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
        )
    schema = "sale_date date, product_name string, unit_price double, quantity bigint, revenue double"
    return read_csv(spark, f"{scratch_dir}/clean", schema).fillna({"product_name": ""})


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product name from the export, with names folded to ASCII."""
    scratch_dir = scratch_folder(spark, "product-revenue")
    with restored_files(spark, data_dir, "sale_export") as (export_path,):
        weekly_jobs.run_product_revenue(
            spark, export_path, f"{scratch_dir}/revenue", f"{scratch_dir}/quarantine"
        )
    return read_json(spark, f"{scratch_dir}/revenue", "product string, revenue double")


def seller_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names of feed sales in the top-seller and poor-seller tiers."""
    scratch_dir = scratch_folder(spark, "seller-tiers")
    with restored_files(spark, data_dir, "sale_feed") as (feed_path,):
        weekly_jobs.run_seller_tiers(
            spark,
            feed_path,
            f"{scratch_dir}/products",
            quarantine_path=f"{scratch_dir}/quarantine",
        )
    tier_dfs = {
        tier: read_lines(spark, f"{scratch_dir}/products_{tier}", crlf=False)
        for tier in weekly_jobs.tier_conditions()
    }
    return union_labelled("tag", tier_dfs).withColumnRenamed("line", "product_name")


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed lines in one-hour windows that slide every 30 minutes."""
    scratch_dir = scratch_folder(spark, "hourly-sales")
    with restored_files(spark, data_dir, "sale_feed") as (feed_path,):
        weekly_jobs.run_hourly_sales(spark, feed_path, f"{scratch_dir}/windows")
    return read_delimited(
        spark,
        f"{scratch_dir}/windows",
        "window_start string, window_end string, count bigint",
    )


def weekly_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five weekly jobs and return the row count of each output."""
    scratch_dir = scratch_folder(spark, "weekly-sales")
    with restored_files(
        spark, data_dir, "sale_feed", "sale_export", "offers"
    ) as input_paths:
        counts = weekly_run.run_weekly_sales(spark, *input_paths, f"{scratch_dir}/week")
    return from_rows(spark, counts.items(), "output_name string, row_count bigint")


def sale_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's validation status, with the time, price and quantity of loaded lines."""
    output_path = f"{scratch_folder(spark, 'validation')}/feed"
    validated, _ = validation.load_feed(
        read_table(spark, data_dir, "sale_feed"), output_path
    )
    return decimals_to_doubles(
        validated.select(
            "file_id", "line_no", "status", "sale_time", "unit_price", "quantity"
        )
    )


def sales_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales to CSV and JSON, then read both exports back."""
    scratch_dir = scratch_folder(spark, "sales-export")
    archive.export_sales(_read_sales(spark, data_dir), scratch_dir)
    return decimals_to_doubles(archive.import_sales(spark, scratch_dir))


def sales_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new feed sales into the archive and return the updated archive."""
    scratch_dir = scratch_folder(spark, "sales-archive")
    table = archive.open_archive(spark, f"{scratch_dir}/archive")
    archive.initialize_archive(table, _read_sales(spark, data_dir))
    archive.merge_feed(
        table, read_table(spark, data_dir, "sale_feed"), f"{scratch_dir}/quarantine"
    )
    return decimals_to_doubles(table.read().drop("sale_day"))


def sales_archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive as of its last delivery date: four weeks of detail rows and daily totals for older sales."""
    table = retention.open_tiered_archive(spark, scratch_folder(spark, "retention"))
    sales = _read_sales(spark, data_dir)
    retention.initialize_tiered_archive(table, sales)
    if as_of_date := sales.selectExpr("date(max(delivered_at))").first()[0]:
        retention.apply_retention(table, as_of_date)
    return decimals_to_doubles(
        table.read().select(
            "tier", "sale_date", "product_id", "sold_at", *retention.TOTAL_COLUMNS
        )
    )


def feed_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return feed lines partitioned by sale hour, using the run hour for lines without a timestamp."""
    scratch_dir = scratch_folder(spark, "hourly-files")
    return hourly_files.write_hourly_partitions(
        read_table(spark, data_dir, "sale_feed"), scratch_dir, FEED_RUN_TIME
    )


def sale_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in price, quantity and revenue between the archive and the feed."""
    return drift.detect_feed_drift(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "sale_feed")
    )


def daily_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales in weekly batches and return the stored daily totals per product."""
    totals = upserts.daily_totals(spark, scratch_folder(spark, "daily-totals"))
    totals.catch_up(_read_sales(spark, data_dir), "week")
    return decimals_to_doubles(totals.table.read().drop("sale_week"))


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales in monthly batches and return the stored catalog of latest names and prices."""
    catalog = upserts.product_catalog(spark, scratch_folder(spark, "product-catalog"))
    catalog.catch_up(_read_sales(spark, data_dir), "month")
    return decimals_to_doubles(catalog.table.read())


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose counts differ between the feed and the export."""
    return quality.reconcile(
        read_table(spark, data_dir, "sale_feed"),
        read_table(spark, data_dir, "sale_export"),
    )


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale arrival delays by delivery date."""
    return quality.delivery_delays(_read_sales(spark, data_dir))


def resent_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extra rows and revenue from duplicate sales, grouped by the time between their deliveries."""
    return decimals_to_doubles(
        quality.duplicate_sales_impact(_read_sales(spark, data_dir))
    )


def unpriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a missing or zero price, valued at the product's last known price."""
    return decimals_to_doubles(quality.unpriced_sales(_read_sales(spark, data_dir)))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and most frequent value of each sales column."""
    return column_profile(_read_sales(spark, data_dir), SALE_COLUMNS)


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that collide after ASCII folding."""
    return quality.name_collisions(_read_sales(spark, data_dir))


def top_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling and 20 worst-selling products."""
    return products.best_and_worst_sellers(_read_sales(spark, data_dir))


def product_day_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect sale quantities into a sorted list per product and day."""
    return products.daily_quantities(_read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their effective periods."""
    return decimals_to_doubles(products.price_history(_read_sales(spark, data_dir)))


def weekly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue per product, with its running total and rank."""
    return decimals_to_doubles(products.weekly_trend(_read_sales(spark, data_dir)))


def revenue_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return decimals_to_doubles(products.abc_classes(_read_sales(spark, data_dir)))


def product_keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue by product name keyword."""
    return decimals_to_doubles(products.keyword_revenue(_read_sales(spark, data_dir)))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of product IDs linked by shared names, with their revenue."""
    return decimals_to_doubles(products.identity_groups(_read_sales(spark, data_dir)))


def custom_map_product_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale's product name to an ASCII slug using a Python mapper."""
    sales = read_repartitioned(spark, data_dir, "sale_records", by=["sold_at"])
    return rules.product_slugs(sales).select("product_id", "sold_at", "slug")


def custom_reduce_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-weighted median price per product using a Python reducer."""
    return decimals_to_doubles(rules.median_prices(_read_sales(spark, data_dir)))


def offer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and offers for every product that has either."""
    return offers.coverage(_read_sales(spark, data_dir), _read_offers(spark, data_dir))


def missed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with large sales that fail to match an offer only because an ID is space- or zero-padded."""
    return offers.find_near_miss_offers(
        _read_sales(spark, data_dir), _read_offers(spark, data_dir)
    )


def offer_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by offer type, including sales with no offer."""
    return decimals_to_doubles(
        offers.type_performance(
            _read_sales(spark, data_dir), _read_offers(spark, data_dir)
        )
    )


def discounted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue before and after applying the best active discounts."""
    return decimals_to_doubles(
        offers.discounted_revenue(
            _read_sales(spark, data_dir), _read_offers(spark, data_dir)
        )
    )


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, seller tier and offer status, with all subtotals."""
    return decimals_to_doubles(
        offers.subtotals(_read_sales(spark, data_dir), _read_offers(spark, data_dir))
    )


def approx_offer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with large sales that pass a stored Bloom filter of the offers."""
    bloom_filter_path = f"{scratch_folder(spark, 'offer-screen')}/screen"
    offers.save_offer_bloom_filter(_read_offers(spark, data_dir), bloom_filter_path)
    return offers.bloom_filter_top_sellers(
        _read_sales(spark, data_dir), bloom_filter_path
    )


def top_products_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products in each one-hour sliding window."""
    return timeline.top_products_per_window(_read_sales(spark, data_dir))


def hourly_sales_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per one-hour sliding window, falling back to delivery time when there is no valid sale time."""
    return timeline.hourly_counts_with_fallback(_read_sales(spark, data_dir))


def hourly_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all one-hour sliding windows, flagging spikes against the same time of day over the previous week."""
    return timeline.detect_spikes(_read_sales(spark, data_dir))


def sales_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one hour between consecutive sales."""
    return timeline.detect_outages(_read_sales(spark, data_dir))


def approx_products_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold in each one-hour sliding window."""
    return estimates.products_per_window(_read_sales(spark, data_dir))


def approx_weekly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts for each day and its trailing week from stored daily sketches."""
    sketches = estimates.daily_product_sketches(_read_sales(spark, data_dir))
    stored_sketches = write_table(
        sketches, f"{scratch_folder(spark, 'daily-products')}/summaries"
    )
    return estimates.trailing_week_products(stored_sketches)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of revenue per sale."""
    return estimates.revenue_quantiles(_read_sales(spark, data_dir))


def hourly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's actual hourly sale counts and their forecasts based on earlier weeks."""
    predictions, _ = forecast.backtest_last_week(_read_sales(spark, data_dir))
    return predictions


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each product."""
    return pricing.price_elasticity(_read_sales(spark, data_dir))


def price_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name's typical log price and the log price predicted from its words."""
    predictions, _ = pricing.suggest_prices(
        _read_sales(spark, data_dir), f"{scratch_folder(spark, 'price-model')}/model"
    )
    return predictions
