"""Helpers for handling column arguments and evaluating expensive expressions only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that references it, so a regex or split would run once
    per predicate. Wrapping the columns in a single-row generator prevents this, because predicates on generator
    output are never pushed down.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))


def varies(value: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group has multiple distinct values. Cheaper than a distinct count."""
    return F.min(value) < F.max(value)
