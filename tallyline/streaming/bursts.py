"""Sessionize each product's streaming sales into bursts separated by an inactivity gap.

Spark's session windows need a watermark, which drops late sales, and they sort all of a product's sales in one task.
Bursts are stored in a keyed table instead, so an arbitrarily late sale can extend a burst or merge two.
"""

from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.times import DAY, HOUR, period_number
from tallyline.operators.bags import union_all
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.sources.stored import REMOVED, KeyedTable
from tallyline.streaming.runner import StreamJob, foreach_batch_writer
from tallyline.workspace import materialize, run_with_metrics

BURST_SCHEMA = "product_id string, first_sale_time timestamp, last_sale_time timestamp, sale_count bigint, units bigint"
# Maximum number of date ranges in the read filter. Above this limit, the closest ranges are merged.
_MAX_RANGES = 16


def product_bursts(
    sales: DataFrame, folder: str, pause_seconds: int = HOUR // 2
) -> StreamJob:
    """Maintain bursts in `<folder>/bursts`. A gap of more than `pause_seconds` between sales starts a new burst."""
    schema = f"{BURST_SCHEMA}, only_day bigint"
    keys = ["product_id", "first_sale_time"]
    table = KeyedTable(
        sales.sparkSession, f"{folder}/bursts", schema, keys, sort_by="last_sale_time"
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        start_days = F.collect_set(period_number("first_sale_time", DAY))
        spans_df, metrics = run_with_metrics(
            _aggregate_spans(batch_df, pause_seconds), materialize, days=start_days
        )
        overlap_filter = burst_overlap_filter(list(metrics["days"]), pause_seconds)
        existing_df = table.read_near(
            _affected_days(spans_df, pause_seconds),
            ["product_id", "only_day"],
            overlap_filter,
        )
        table.upsert(
            batch_name,
            _compute_burst_changes(spans_df, existing_df, pause_seconds).withColumn(
                "only_day", _single_day_number()
            ),
        )

    valid_df = filter_valid_sale_times(sales.dropna(subset=["product_id"])).select(
        "product_id", "sale_time", "quantity"
    )
    return StreamJob(
        folder,
        {"bursts": foreach_batch_writer(valid_df, process_batch)},
        lambda: table.read().drop("only_day"),
    )


def burst_overlap_filter(days: list[int], pause_seconds: int) -> Column:
    """Build a Parquet pushdown range filter for bursts that could merge with spans starting on `days`.

    A very late sale adds only its own day to the scan, not every day since. A burst's start time is its key and its
    end time never decreases, so the filter is safe to apply before resolving row versions.
    """
    if not days:
        return F.lit(False)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted(days))
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    boundaries = [min(days), *chain(*largest_gaps), max(days)]
    predicate = F.lit(False)
    for first_day, last_day in zip(boundaries[::2], boundaries[1::2], strict=True):
        # A span can extend up to `pause_seconds` past the end of its start day.
        epoch_bounds = (
            first_day * DAY - pause_seconds,
            (last_day + 1) * DAY + 2 * pause_seconds,
        )
        start, end = (F.timestamp_seconds(F.lit(bound)) for bound in epoch_bounds)
        predicate |= (F.col("last_sale_time") >= start) & (
            F.col("first_sale_time") <= end
        )
    return predicate


def _single_day_number() -> Column:
    """Return the day number of a single-day burst, or null if the burst crosses midnight."""
    first_day, last_day = (
        period_number(col_name, DAY)
        for col_name in ("first_sale_time", "last_sale_time")
    )
    return F.when(first_day == last_day, first_day)


def _affected_days(spans_df: DataFrame, pause_seconds: int) -> DataFrame:
    """Return the (`product_id`, `only_day`) lookup keys of bursts that could merge with the given spans.

    Keying by product stops a late sale from fetching other products' bursts for that day. Every product also gets a
    null day, so the lookup matches a growing burst's latest version whenever it matches an older one.
    """
    first_day = F.floor((F.unix_seconds("first_sale_time") - pause_seconds) / DAY)
    last_day = F.floor((F.unix_seconds("last_sale_time") + pause_seconds) / DAY)
    days = F.array_append(F.sequence(first_day, last_day), F.lit(None).cast("long"))
    return spans_df.select("product_id", F.explode(days).alias("only_day")).distinct()


def _aggregate_spans(sales: DataFrame, pause_seconds: int) -> DataFrame:
    """Pre-aggregate each product's sales into tumbling windows of `pause_seconds`; such sales always share a burst."""
    spans_df = sales.groupBy(
        "product_id", period_number("sale_time", pause_seconds).alias("period")
    ).agg(
        F.min("sale_time").alias("first_sale_time"),
        F.max("sale_time").alias("last_sale_time"),
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
    )
    return spans_df.drop("period")


def _compute_burst_changes(
    spans_df: DataFrame, existing_df: DataFrame, pause_seconds: int
) -> DataFrame:
    """Return upserts for new or updated bursts, and tombstones for existing bursts that were merged into them."""
    existing_df = existing_df.select(*spans_df.columns)
    intervals_df = union_all(
        [
            spans_df.withColumn("is_new", F.lit(True)),
            existing_df.withColumn("is_new", F.lit(False)),
        ]
    )
    product_window = Window.partitionBy("product_id").orderBy(
        "first_sale_time", "is_new"
    )
    prev_end_time = F.max("last_sale_time").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = F.unix_seconds("first_sale_time") - F.unix_seconds(prev_end_time)
    burst_window = Window.partitionBy("product_id", "burst")
    return (
        intervals_df.withColumn(
            "begins", F.coalesce(gap_seconds > pause_seconds, F.lit(True))
        )
        .withColumn("burst", F.count_if("begins").over(product_window))
        .withColumns(
            {
                "last_sale_time": F.max("last_sale_time").over(burst_window),
                "sale_count": F.sum("sale_count").over(burst_window),
                "units": F.sum("units").over(burst_window),
                "is_changed": F.bool_or("is_new").over(burst_window),
            }
        )
        # The first interval represents the merged burst and supplies its key, so later existing rows become tombstones.
        .filter("is_changed AND (begins OR NOT is_new)")
        .withColumn(REMOVED, ~F.col("begins"))
    )
