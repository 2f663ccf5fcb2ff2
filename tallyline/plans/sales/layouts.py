"""Parsers for the raw sales file formats and sale timestamps.

The feed is tab-separated: product id, time, product name, unit price, quantity. The export, from another system, is
comma-separated: time, product name, quantity, unit price. Neither has a header or quoting. Each parser preserves all
input rows and columns, and adds the parsed fields and a `well_formed` validation flag.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.fields import get_field, split_fields
from tallyline.functions.numbers import parse_decimal, parse_integer
from tallyline.functions.times import event_time, leading_date, utc_date
from tallyline.sources.malformed import WELL_FORMED
from tallyline.sources.readers import read_lines

SALE_COLUMNS = ["product_id", "sold_at", "product_name", "unit_price", "quantity"]
FEED_FIELD_COUNT = 5
EXPORT_FIELD_COUNT = 4


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse feed lines. A well-formed line has exactly five fields and a parseable price and quantity."""
    return _parse(
        lines,
        "\t",
        texts={"product_id": 0, "sold_at": 1, "product_name": 2},
        numbers={
            "unit_price": _parse_price(3),
            "quantity": parse_integer(get_field("fields", 4)),
        },
        has_all_fields=F.col("field_count") == FEED_FIELD_COUNT,
    )


def parse_feed_quantities(lines: DataFrame) -> DataFrame:
    """Parse feed lines for jobs that do not need the price. Quantity is the last field; extra fields may precede it."""
    return _parse(
        lines,
        "\t",
        texts={"product_id": 0, "product_name": 2},
        numbers={"quantity": parse_integer(get_field("fields", -1))},
        has_all_fields=F.col("field_count") >= FEED_FIELD_COUNT,
    )


def parse_feed_for_all_jobs(lines: DataFrame) -> DataFrame:
    """Parse feed lines like `parse_feed_quantities`, also adding the remaining fields and `sale_time`.

    `is_complete` holds the result of the stricter `parse_feed` validation. The raw `line` is kept only where it fails.
    """
    parsed = _parse(
        with_columns_evaluated_once(lines, sale_time=event_time("line")),
        "\t",
        texts={"product_id": 0, "sold_at": 1, "product_name": 2},
        numbers={
            "unit_price": _parse_price(3),
            "quantity": parse_integer(get_field("fields", -1)),
        },
        has_all_fields=F.col("field_count") == FEED_FIELD_COUNT,
    ).withColumnRenamed(WELL_FORMED, "is_complete")
    has_quantity = (F.col("field_count") >= FEED_FIELD_COUNT) & F.col(
        "quantity"
    ).isNotNull()
    return parsed.withColumns(
        {
            WELL_FORMED: has_quantity,
            "line": F.when(~F.col("is_complete"), F.col("line")),
        }
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse export lines. A well-formed line has exactly four fields and a parseable quantity and price."""
    return _parse(
        lines,
        ",",
        texts={"sold_at": 0, "product_name": 1},
        numbers={
            "quantity": parse_decimal(get_field("fields", 2), 12, 3),
            "unit_price": _parse_price(3),
        },
        has_all_fields=F.col("field_count") == EXPORT_FIELD_COUNT,
    )


def read_offered_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read `product_id` from each line of the tab-separated offers files. Other fields are not validated."""
    return read_lines(spark, path).select(
        F.substring_index("line", "\t", 1).alias("product_id")
    )


def with_sale_time(sales: DataFrame) -> DataFrame:
    """Add `sale_time` and `sale_date`. Both are null when `sold_at` contains no valid timestamp."""
    return with_columns_evaluated_once(
        sales, sale_time=event_time("sold_at")
    ).withColumn("sale_date", utc_date("sale_time"))


def filter_valid_sale_times(sales: DataFrame) -> DataFrame:
    """Add `sale_time` and `sale_date`, and drop sales without a valid timestamp."""
    return with_sale_time(sales).filter("sale_time IS NOT NULL")


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Add `sale_day`, the nullable partition column for stored sales. Duplicates of a sale get the same value."""
    return sales.withColumn("sale_day", leading_date("sold_at"))


def _parse_price(index: int) -> Column:
    return parse_decimal(get_field("fields", index), 12, 2)


def _parse(
    lines: DataFrame,
    separator: str,
    texts: dict[str, int],
    numbers: dict[str, Column],
    has_all_fields: Column,
) -> DataFrame:
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, fields=split_fields("line", separator)),
        **numbers,
    )
    string_cols = {name: get_field("fields", index) for name, index in texts.items()}
    has_valid_numbers = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in numbers))
    return (
        parsed.withColumns({**string_cols, "field_count": F.size("fields")})
        .withColumn(WELL_FORMED, has_all_fields & has_valid_numbers)
        .drop("fields")
    )
