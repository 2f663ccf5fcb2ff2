"""Queries that replay tables from a data directory through each streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.numbers import decimals_to_doubles
from tallyline.plans.contacts.directory import flatten_entries
from tallyline.plans.sales.validation import TYPED_FIELDS
from tallyline.sources.tables import (
    CONTACT_TABLES,
    POSITION_COLUMNS,
    read_table,
    read_tables,
)
from tallyline.streaming import bursts, milestones, sales, totals
from tallyline.streaming.replay import Feed, replay
from tallyline.workspace import scratch_folder


def _shuffled_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return Feed.shuffled(read_table(spark, data_dir, table))


def _sales_feed(spark: SparkSession, data_dir: str, *columns: str) -> Feed:
    return Feed.in_order(
        read_table(spark, data_dir, "sale_records").select(*columns or "*")
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed and return counts per one-hour sliding window."""
    feed = _shuffled_feed(spark, data_dir, "sale_feed")
    return replay(
        totals.hourly_sales(feed.stream, scratch_folder(spark, "hourly-sales")), feed
    )


def stream_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales export and return revenue per product name."""
    feed = _shuffled_feed(spark, data_dir, "sale_export")
    return decimals_to_doubles(
        replay(
            totals.product_revenue(feed.stream, scratch_folder(spark, "revenue")), feed
        )
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines and return word counts."""
    feed = _shuffled_feed(spark, data_dir, "text_lines")
    return replay(
        totals.word_counts(feed.stream, scratch_folder(spark, "word-counts")), feed
    )


def stream_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed, quarantine invalid lines and return the valid sales as typed records."""
    feed = _shuffled_feed(spark, data_dir, "sale_feed")
    result_df = replay(
        sales.feed_validation(feed.stream, scratch_folder(spark, "validation")), feed
    )
    return decimals_to_doubles(
        result_df.filter("outcome = 'loaded'").select(*POSITION_COLUMNS, *TYPED_FIELDS)
    )


def stream_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flower measurements and return the rounded means and row count per class."""
    feed = _shuffled_feed(spark, data_dir, "flower_measurements")
    return replay(
        totals.class_profile(feed.stream, scratch_folder(spark, "class-profile")), feed
    )


def stream_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact directory from a stream of emails and a stream of phone numbers."""
    email_feed, phone_feed = map(
        Feed.shuffled, read_tables(spark, data_dir, CONTACT_TABLES)
    )
    job = totals.contact_directory(
        email_feed.stream, phone_feed.stream, scratch_folder(spark, "contacts")
    )
    return flatten_entries(replay(job, email_feed, phone_feed))


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return product totals per finalized one-hour sliding window, using a two-hour watermark."""
    feed = _sales_feed(spark, data_dir)
    return replay(
        sales.closed_windows(feed.stream, scratch_folder(spark, "closed-windows")), feed
    )


def stream_top_sellers_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return the large sales of products on offer."""
    feed = _sales_feed(spark, data_dir)
    offers_df = read_table(spark, data_dir, "offers")
    return replay(
        sales.top_sellers_on_offer(
            feed.stream, offers_df, scratch_folder(spark, "on-offer")
        ),
        feed,
    )


def stream_seller_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into top-seller and poor-seller partitions and return the routed rows."""
    feed = _sales_feed(spark, data_dir, "product_name", "quantity", "delivered_at")
    return replay(
        sales.seller_tiers(feed.stream, scratch_folder(spark, "seller-tiers")), feed
    )


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return them with resent records deduplicated."""
    feed = _sales_feed(spark, data_dir)
    return decimals_to_doubles(
        replay(
            sales.distinct_sales(feed.stream, scratch_folder(spark, "distinct")), feed
        )
    )


def stream_product_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return each product's bursts, sessionized with a 30-minute inactivity gap."""
    feed = _sales_feed(
        spark, data_dir, "product_id", "sold_at", "quantity", "delivered_at"
    )
    return replay(
        bursts.product_bursts(feed.stream, scratch_folder(spark, "bursts")), feed
    )


def stream_top_seller_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and return the delivery in which each product's running total first reached 1000 units."""
    feed = _sales_feed(spark, data_dir, "product_id", "quantity", "delivered_at")
    return replay(
        milestones.top_seller_milestones(
            feed.stream, scratch_folder(spark, "milestones")
        ),
        feed,
    )
