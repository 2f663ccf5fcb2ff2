"""Text tokenisation, pattern matching and normalisation."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

# Word token patterns. Java's \w is ASCII only, so the Unicode pattern lists its categories explicitly.
UNICODE_WORD = r"[\p{L}\p{N}_']+"
ASCII_WORD = r"[A-Za-z']+"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def words(text: ColumnOrName, pattern: str = UNICODE_WORD) -> Column:
    """Tokenise `text` into words, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's default `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def matches_start(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches a prefix of `text`. Every alternative is anchored at the start."""
    return as_column(text).rlike(rf"\A(?:{pattern})")


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches all of `text`."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first regex match anywhere in `text`, or null if there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def count_occurrences(text: ColumnOrName, term: ColumnOrName) -> Column:
    """Count non-overlapping occurrences of the literal, non-empty `term` in `text`."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, term))
    return (removed_bytes / F.octet_length(term)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_fold(text: ColumnOrName) -> Column:
    """Apply NFKD normalisation, then remove non-ASCII characters: 'Café' becomes 'Cafe'.

    Spark has no normalisation function, so this uses an Arrow UDF. Apply it after aggregating where possible.
    """
    return F.arrow_udf(_ascii_fold_arrow, "string")(text)


def _ascii_fold_arrow(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7f]+", ""
    )
