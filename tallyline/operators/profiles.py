"""Descriptive statistics for columns and groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName
from tallyline.functions.numbers import finite_or_null, rounded_mean


def summary_stats(rows: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return one row with the `count`, `sum`, `min`, `max` and `mean` of the non-null values.

    `count` and `sum` are 0 if there are no such values.
    """
    return rows.agg(
        F.count(column).alias("count"),
        F.coalesce(F.sum(column), F.lit(0)).alias("sum"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        F.avg(column).alias("mean"),
    )


def group_means(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    places: int | None = None,
) -> DataFrame:
    """Return the mean of each column's finite values and the `row_count` per key.

    If `places` is given, means are rounded exactly to that many decimal places.
    """
    means = (
        F.avg(finite_or_null(name)) if places is None else rounded_mean(name, places)
        for name in columns
    )
    return (
        rows.groupBy(*keys).agg(*means, F.count("*")).toDF(*keys, *columns, "row_count")
    )


def column_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, exact distinct count and mode (the smallest value on ties).

    A single scan computes value counts for all columns in their native types. The statistics aggregate those counts.
    """
    source_col = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    value_counts = rows.groupingSets([[name] for name in columns], *columns).agg(
        source_col.alias("_owner"), F.count("*").alias("_rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    def build_profile(name: str) -> Column:
        is_current_col = F.col("_owner") == name
        value = F.col(name)
        mode = F.min(
            F.when(
                value.isNotNull(),
                F.struct((-F.col("_rows")).alias("rarity"), value.alias("value")),
            )
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            count_rows_where(is_current_col).alias("row_count"),
            count_rows_where(is_current_col & value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            mode["value"].cast("string").alias("top_value"),
            F.coalesce(-mode["rarity"], F.lit(0)).alias("top_count"),
        )

    return value_counts.agg(
        F.array(*map(build_profile, columns)).alias("profiles")
    ).select(F.inline("profiles"))
