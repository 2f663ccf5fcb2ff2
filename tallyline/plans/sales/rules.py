"""Sales jobs that run plain Python functions through the custom map, filter and reduce operators."""

import re
import unicodedata
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyline.operators.custom import filter_rows, map_rows, reduce_by_key

_NOT_ASCII = re.compile(r"[^\x00-\x7f]+")
_SLUG_WORD = re.compile("[a-z0-9]+")


def slugify(name: str | None) -> str | None:
    """Convert a name to a lowercase, hyphen-separated ASCII slug: 'Café Mug | 2' becomes 'cafe-mug-2'."""
    if name is None:
        return None
    ascii_name = (
        name
        if name.isascii()
        else _NOT_ASCII.sub("", unicodedata.normalize("NFKD", name))
    )
    return "-".join(_SLUG_WORD.findall(ascii_name.lower()))


def product_slugs(sales: DataFrame) -> DataFrame:
    """Add a `slug` of the product name and drop sales where it is null or empty."""
    return filter_rows(
        map_rows(sales, slugify, ["product_name"], "slug", "string"), bool, ["slug"]
    )


def median_unit_price(
    levels: Iterator[tuple[Decimal, int, int]], sale_count: int, units: int
) -> tuple[int, int, Decimal]:
    """Return total sales, total units and the weighted median price from ascending `(price, sales, units)` tuples."""
    price, _, cumulative_units = next(levels)
    while 2 * cumulative_units < units:
        price, _, units_at_price = next(levels)
        cumulative_units += units_at_price
    return sale_count, units, price


def median_prices(sales: DataFrame) -> DataFrame:
    """Compute the quantity-weighted median price per product, excluding returns and zero-quantity sales."""
    return reduce_by_key(
        sales.dropna(subset=["product_id", "unit_price"]).filter("quantity > 0"),
        median_unit_price,
        keys=["product_id"],
        values=["unit_price"],
        sums=["quantity"],
        with_totals=True,
        schema="sale_count bigint, units bigint, median_price decimal(12,2)",
    )
