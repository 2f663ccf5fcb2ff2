"""Sliding event-time windows, aligned to the Unix epoch, with an inclusive start and an exclusive end."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName
from tallyline.functions.times import HOUR, format_iso_timestamp, period_start

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = HOUR // 2


def sliding_window(
    time_col: ColumnOrName, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> Column:
    """Return the `window` struct column, which emits a row once for each window containing its timestamp.

    Rows with a null timestamp belong to no window.
    """
    return F.window(time_col, f"{size} seconds", f"{slide} seconds")


def pane(
    time_col: ColumnOrName, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> Column:
    """Return the start of the timestamp's pane, a `gcd(size, slide)`-second interval that no window boundary splits.

    Pre-aggregating by pane replicates only the pane totals across overlapping windows, rather than every row.
    """
    return period_start(time_col, math.gcd(size, slide)).alias("pane")


def count_per_window(
    rows: DataFrame,
    time_col: ColumnOrName,
    size: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Return `window_start`, `window_end` and the row `count` for each non-empty window."""
    return sum_panes(rows.groupBy(pane(time_col, size, slide)).count(), size, slide)


def sum_panes(
    pane_counts: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Roll up a `count` per `pane` into window counts, giving the same output as `count_per_window`."""
    window_counts = pane_counts.groupBy(sliding_window("pane", size, slide)).agg(
        F.sum("count").alias("count")
    )
    return window_counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "count"
    )


def with_iso_bounds(windows: DataFrame) -> DataFrame:
    """Format `window_start` and `window_end` as ISO 8601 strings."""
    return windows.withColumns(
        {bound: format_iso_timestamp(bound) for bound in ("window_start", "window_end")}
    )
