"""Queries that apply scalar functions to text, delimited fields, numbers and timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import fields, numbers, text, times
from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.plans.sales.layouts import SALE_COLUMNS
from tallyline.sources.tables import read_table


def _per_line(
    spark: SparkSession, data_dir: str, table: str, **columns: Column
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return read_table(spark, data_dir, table).select(
        "file_id", "line_no", *aliased_columns
    )


def _per_sale(
    spark: SparkSession, data_dir: str, *kept: str, **columns: Column
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return read_table(spark, data_dir, "sale_records").select(*kept, *aliased_columns)


def split_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed line on tabs and return its field count, third field and last field."""
    parts = fields.split_fields("line", "\t")
    columns = {
        "third_field": fields.get_field(parts, 2),
        "last_field": fields.get_field(parts, -1),
    }
    return _per_line(
        spark, data_dir, "sale_feed", field_count=F.size(parts).cast("long"), **columns
    )


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price and quantity of each feed line. Values not in plain numeric format become null."""
    lines = with_columns_evaluated_once(
        read_table(spark, data_dir, "sale_feed"),
        parts=fields.split_fields("line", "\t"),
    )
    return lines.select(
        "file_id",
        "line_no",
        numbers.parse_decimal(fields.get_field("parts", 3), 12, 2)
        .cast("double")
        .alias("unit_price"),
        numbers.parse_integer(fields.get_field("parts", 4)).alias("quantity"),
    )


def strip_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip surrounding whitespace from each text line and return the result, its length and a blank-line flag."""
    stripped = text.strip("line")
    columns = {
        "stripped": stripped,
        "length": F.length(stripped).cast("long"),
        "is_blank": text.is_blank("line"),
    }
    return _per_line(spark, data_dir, "text_lines", **columns)


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text files into Unicode words, one row per occurrence."""
    return _per_line(spark, data_dir, "text_lines", word=F.explode(text.words("line")))


def tokenize_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text files into ASCII words, one row per occurrence. Digits and accented letters are delimiters."""
    return _per_line(
        spark,
        data_dir,
        "text_lines",
        word=F.explode(text.words("line", text.ASCII_WORD)),
    )


def extract_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first match of the timestamp pattern from each feed line, without validating it."""
    return _per_line(
        spark,
        data_dir,
        "sale_feed",
        time_text=text.first_match("line", times.TIME_PATTERN),
    )


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each feed line, or null if it is missing or invalid."""
    return _per_line(spark, data_dir, "sale_feed", event_time=times.event_time("line"))


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct product name with its ASCII-folded form."""
    product_names = _per_sale(spark, data_dir, "product_name").distinct()
    return product_names.withColumn("product", text.ascii_fold("product_name"))


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale as a tab-separated feed line, with nulls as empty fields."""
    string_columns = [F.col(name).cast("string") for name in SALE_COLUMNS]
    return _per_sale(spark, data_dir, line=fields.join_fields(string_columns, "\t"))


def date_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leading date from each sale's timestamp string."""
    return _per_sale(
        spark, data_dir, "sold_at", sale_date=times.leading_date("sold_at")
    )


def to_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale's timestamp to whole seconds since the Unix epoch."""
    return _per_sale(
        spark, data_dir, "sold_at", epoch_seconds=times.extract_epoch_seconds("sold_at")
    )


def format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's timestamp as an ISO 8601 string without a time zone."""
    return _per_sale(
        spark,
        data_dir,
        "sold_at",
        iso_time=times.format_iso_timestamp(times.event_time("sold_at")),
    )


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each sale."""
    return _per_sale(
        spark, data_dir, "product_id", revenue=numbers.line_revenue().cast("double")
    )


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean units per sale, rounded to two decimal places with ties away from zero."""
    units_per_sale = numbers.rounded_ratio(
        F.sum("quantity"), F.count("quantity")
    ).alias("units_per_sale")
    return (
        read_table(spark, data_dir, "sale_records")
        .groupBy("product_id")
        .agg(units_per_sale)
    )


def to_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each offer into a struct, then select its `product_id` field and its JSON representation."""
    offers = read_table(spark, data_dir, "offers").select(
        F.struct("product_id", "discount").alias("offer")
    )
    return offers.select(
        "offer.product_id",
        F.to_json("offer", {"ignoreNullFields": "false"}).alias("record"),
    )
