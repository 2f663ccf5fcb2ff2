"""Splitting delimited lines into fields and rendering fields as lines."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line on the literal `separator`, keeping empty fields. Quotes are treated as ordinary characters."""
    # Escape only regex metacharacters, so a one-character separator stays on Java's regex-free fast path.
    return F.split(line, re.sub(r"[\\^$.|?*+()\[\]{}]", r"\\\g<0>", separator))


def get_field(fields: ColumnOrName, index: int) -> Column:
    """Return the field at a zero-based index, or null if out of range. Negative indices count from the end."""
    return F.try_element_at(fields, F.lit(index + 1 if index >= 0 else index))


def join_fields(columns: Sequence[ColumnOrName], separator: str = ",") -> Column:
    """Join string columns without quoting. Nulls become empty fields, whereas `concat_ws` would skip them."""
    return F.array_join(F.array(*columns), separator, "")


def csv_field(text: ColumnOrName, separator: str = ",") -> Column:
    """Format `text` as a CSV field.

    If it contains the separator, a quote or a line break, it is quoted and embedded quotes are doubled.
    """
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    needs_quotes = reduce(
        or_,
        (as_column(text).contains(special) for special in (separator, '"', "\r", "\n")),
    )
    return F.when(needs_quotes, quoted).otherwise(as_column(text))


def format_list(values: ColumnOrName) -> Column:
    """Format a string array as `['a', 'b']`, or `[]` if it is empty."""
    formatted = F.concat(F.lit("['"), F.array_join(values, "', '"), F.lit("']"))
    return F.when(F.size(values) > 0, formatted).otherwise("[]")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
