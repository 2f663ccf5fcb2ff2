"""Examples of reusable transforms and of applying plain Python functions through the UDF operators."""

import unicodedata
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.custom import (
    flat_map_rows,
    map_rows,
    map_with_side_input,
    reduce_by_key,
)
from tallyline.plans.text.counts import count_words
from tallyline.sources.tables import read_table


def composed(name: str | None) -> str | None:
    """Normalise a name to Unicode NFC so that precomposed and decomposed accents compare equal."""
    return None if name is None else unicodedata.normalize("NFC", name)


def unusual_characters(line: str, above: int) -> Iterator[tuple[str, int]]:
    """Yield `(character, count)` for each distinct character in `line` with a code point greater than `above`."""
    yield from Counter(
        character for character in line if ord(character) > above
    ).items()


def most_frequent(histogram: Iterator[tuple[int, int]]) -> tuple[int, int]:
    """Return the `(value, count)` pair with the highest count in an ascending histogram, taking the first on ties."""
    return max(histogram, key=lambda pair: pair[1])


def offers_above(histogram: list[tuple[int, int]], discount: int) -> int:
    """Count the offers in a `(discount, count)` histogram whose discount exceeds `discount`."""
    return sum(
        count for offer_discount, count in histogram if offer_discount > discount
    )


def map_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ID and NFC-normalised product name of each sale."""
    sales = read_table(spark, data_dir, "sale_records")
    return map_rows(
        sales, composed, ["product_name"], "composed_name", "string"
    ).select("product_id", "composed_name")


def flat_map_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-ASCII character per line of the winery lists."""
    lines = read_table(spark, data_dir, "winery_lines")
    schema = "symbol string, count bigint"
    return flat_map_rows(
        lines,
        unusual_characters,
        ["line"],
        schema,
        ["file_id", "line_no"],
        {"above": 127},
    )


def group_reduce_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sale quantity for each product, taking the smallest on ties."""
    sales = read_table(spark, data_dir, "sale_records").dropna(subset=["quantity"])
    return reduce_by_key(
        sales,
        most_frequent,
        ["product_id"],
        ["quantity"],
        "quantity bigint, sale_count bigint",
    )


def side_input_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer with a discount of 1 to 100 percent, add the number of such offers with a higher discount."""
    offers = read_table(spark, data_dir, "offers").filter("discount BETWEEN 1 AND 100")
    histogram = offers.groupBy("discount").count()
    return map_with_side_input(
        offers, offers_above, histogram, ["discount"], "better_offers", "bigint"
    )


def composite_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per winery list using the transform shared by all text jobs."""
    return read_table(spark, data_dir, "winery_lines").transform(
        count_words, per=["file_id"]
    )
