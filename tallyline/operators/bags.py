"""Multiset (bag) operations on DataFrames: duplicates count, order is ignored, and comparisons are null-safe."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RowsDifferError(AssertionError):
    """Raised when two DataFrames that should contain the same rows differ."""


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_by_side(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key found in any side, with a row count column per side. Uses one shuffle and no join."""
    unioned = union_all(
        df.select(*keys, F.lit(index).alias("_side"))
        for index, df in enumerate(sides.values())
    )
    counts = (
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(sides)
    )
    return unioned.groupBy(*keys).agg(*counts)


def bag_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `side` ('missing' or 'unexpected') and `copies` (absolute difference)."""
    counts = count_by_side({"_expected": expected, "_actual": actual}, expected.columns)
    delta = F.col("_actual") - F.col("_expected")
    side = F.when(delta < 0, "missing").otherwise("unexpected")
    return counts.filter(delta != 0).select(
        *expected.columns, side.alias("side"), F.abs(delta).alias("copies")
    )


def assert_same_rows(
    expected: DataFrame, actual: DataFrame, max_examples: int = 10
) -> None:
    """Raise `RowsDifferError` with up to `max_examples` differences unless the DataFrames are equal as multisets."""
    differences = bag_diff(expected, actual).take(max_examples)
    if differences:
        raise RowsDifferError(
            f"Rows differ, for example: {[row.asDict() for row in differences]}"
        )


def distinct_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `incoming` that are not in `existing`.

    An anti join would send all duplicates of a row to one task. Map-side aggregation avoids that skew by combining
    duplicates on both sides before the shuffle.
    """
    counts = count_by_side(
        {"_known": existing, "_incoming": incoming}, incoming.columns
    )
    return counts.filter("_known = 0").select(*incoming.columns)
