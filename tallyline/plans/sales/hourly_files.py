"""Partition the raw sales files by event hour so that each hour can be reprocessed independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.times import HOUR, event_time, timestamp_literal, period_number
from tallyline.operators.windows import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    pane,
    sum_panes,
    with_iso_bounds,
)
from tallyline.sources.readers import read_numbered_lines
from tallyline.sources.writers import write_lines, write_table
from tallyline.workspace import log_metrics


def write_hourly_partitions(
    lines: DataFrame, output_folder: str, run_time: str = "now"
) -> DataFrame:
    """Write numbered lines to `lines/hour=<epoch hour>` and sliding-window counts to `counts` under `output_folder`.

    Lines without a valid timestamp are flagged `untimed` and use `run_time` in both outputs. Returns the written lines.
    """
    effective_time = F.coalesce("time", timestamp_literal(run_time))
    lines_with_hour = with_columns_evaluated_once(
        lines, time=event_time("line")
    ).select(
        *lines.columns,
        F.isnull("time").alias("untimed"),
        pane(effective_time, WINDOW_SECONDS, SLIDE_SECONDS),
        period_number(effective_time, HOUR).alias("hour"),
    )
    # Rebalance to avoid small files while still splitting skewed hours across tasks.
    written = write_table(
        lines_with_hour.hint("rebalance", "hour"),
        f"{output_folder}/lines",
        partition_by="hour",
    )
    window_counts = with_iso_bounds(
        sum_panes(written.groupBy("pane").count(), WINDOW_SECONDS, SLIDE_SECONDS)
    )
    write_lines(
        window_counts,
        f"{output_folder}/counts",
        F.concat_ws(",", "window_start", "window_end", "count"),
    )
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    return written.select("file_id", "line_no", hour_start, "untimed", "line")


def run_hourly_files(
    spark: SparkSession, input_path: str, output_folder: str, run_time: str = "now"
) -> dict:
    """Partition feed lines by event hour, falling back to `run_time` for lines without a valid timestamp."""
    written = write_hourly_partitions(
        read_numbered_lines(spark, input_path), output_folder, run_time
    )
    metrics = written.agg(
        F.count("*").alias("lines"), F.count_if("untimed").alias("untimed_lines")
    ).first()
    return log_metrics("hourly_files", **metrics.asDict())
