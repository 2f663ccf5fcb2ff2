"""Gaps-and-islands operators for ordered rows.

A window partitioned only by key would sort all of a key's rows in one task. These operators split the ordering into
blocks, process each block separately, and then merge only the few rows at block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.times import DAY, period_number
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize


def validity_periods(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block_seconds: int = DAY,
) -> DataFrame:
    """Return the `valid_from` and `valid_to` of each period in which a key's value was unchanged.

    `valid_to` is null for the current value. `readings` must have one non-null value per key and timestamp.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("valid_from")
    runs = (
        readings.select(*keys, F.col(time_col).alias("valid_from"), value_col)
        .withColumn("_block", period_number("valid_from", block_seconds))
        .withColumn("_before", F.lag(value_col).over(block_window))
        .filter(~F.col("_before").eqNullSafe(F.col(value_col)))
        .withColumn("valid_to", F.lead("valid_from").over(block_window))
    )

    # The first and last runs of a key's blocks share a window partition. Interior runs are final and stay in their block.
    is_first = F.isnull("_before")
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy("valid_from")
    is_continuation = is_first & F.lag(value_col).over(boundary_window).eqNullSafe(
        F.col(value_col)
    )
    # A run that continues an earlier one marks a value change at its end, if at all. Other runs mark one at their start.
    next_change = F.expr("lead(_change) IGNORE NULLS").over(boundary_window)
    return (
        runs.withColumn(
            "_inner_block", F.when(~is_first & F.isnotnull("valid_to"), F.col("_block"))
        )
        .withColumn("_continues", is_continuation)
        .withColumn(
            "_change",
            F.when(F.col("_continues"), F.col("valid_to")).otherwise(
                F.col("valid_from")
            ),
        )
        .withColumn("valid_to", F.coalesce("valid_to", next_change))
        .filter("NOT _continues")
        .select(*keys, "valid_from", "valid_to", value_col)
    )


def forward_fill_gaps(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block_seconds: int = DAY,
) -> DataFrame:
    """Return only the readings with a null `value_col`, forward-filled with their key's last known value, if any.

    Keys and timestamps must not be null, and each (key, timestamp) pair must have at most one value. Only blocks
    containing a null value are sorted.
    """
    block_keys = [*keys, "_block"]
    is_gap = F.isnull(value_col)
    with_blocks = materialize(
        readings.withColumn("_block", period_number(time_col, block_seconds))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = (
        with_blocks.groupBy(*block_keys)
        .agg(
            F.max_by(value_col, F.when(~is_gap, F.col(time_col))).alias("_closing"),
            F.bool_or(is_gap).alias("_has_gap"),
        )
        .withColumn(
            "_opening", F.last("_closing", ignorenulls=True).over(preceding_window)
        )
        .filter("_has_gap")
    )
    latest_in_block = F.last(value_col, ignorenulls=True).over(
        Window.partitionBy(*block_keys).orderBy(time_col)
    )
    gaps = (
        with_blocks.join(initial_values, block_keys)
        .withColumn("_latest", latest_in_block)
        .filter(is_gap)
    )
    return gaps.withColumn(value_col, F.coalesce("_latest", "_opening")).select(
        *readings.columns
    )


def with_run_start(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    block_size: int = 10_000,
) -> DataFrame:
    """Add `output_col` with the first position of each row's run, in which positions increase by exactly 1.

    Keys and positions must not be null and together must uniquely identify a row.
    """
    position = F.col(position_col)
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(position_col)
    start_marker = F.when(
        ~F.lag(position_col).over(block_window).eqNullSafe(position - 1), position
    )
    block_runs = materialize(
        rows.withColumn("_block", position - F.pmod(position, F.lit(block_size)))
        .withColumn(output_col, start_marker)
        .withColumn(output_col, F.max(output_col).over(block_window))
    )

    # If a run reaches the end of its block, propagate its start to the next block and through any blocks it fully spans.
    next_block = F.col("_block") + block_size
    at_block_start = F.col(output_col) == F.col("_block")
    key_window = Window.partitionBy(*keys).orderBy("_block")
    spans_block = at_block_start & F.lag(next_block).over(key_window).eqNullSafe(
        F.col("_block")
    )
    propagated = (
        block_runs.filter(position + 1 == next_block)
        .withColumn("_own_start", F.when(~spans_block, F.col(output_col)))
        .withColumn("_carried", F.max("_own_start").over(key_window))
        .select(*keys, next_block.alias("_block"), "_carried")
    )
    run_start = F.coalesce(F.when(at_block_start, F.col("_carried")), F.col(output_col))
    return lookup_join(block_runs, propagated, block_keys, "left").select(
        *rows.columns, run_start.alias(output_col)
    )
