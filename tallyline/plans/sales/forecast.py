"""Week-ahead forecasting of hourly sale counts from historical data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR, period_number
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.workspace import materialize, run_with_metrics, log_metrics

DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS


def hourly_counts(sales: DataFrame) -> DataFrame:
    """Return the sale `count` per `hour` (hours since the Unix epoch). Hours with no sales are omitted."""
    return (
        filter_valid_sale_times(sales)
        .groupBy(period_number("sale_time", HOUR).alias("hour"))
        .count()
    )


def forecast_week(counts: DataFrame, start_hour: int) -> DataFrame:
    """Return `predicted` counts for the week starting at `start_hour` (a midnight), using only earlier hours.

    The base estimate for each hour of the week is its historical median, which is robust to spikes and outages. As
    the sample is small, it is averaged with a smoothed estimate: the weekday's total, distributed by the hourly
    profile across all weekdays. Days with no sales are treated as missing, and weekdays with no history get no rows.
    """
    counts_by_day = (
        counts.filter(F.col("hour") < start_hour)
        .groupBy(F.floor(F.col("hour") / DAY_HOURS).alias("day"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.pmod("hour", F.lit(DAY_HOURS)), "count"))
            ).alias("counts")
        )
    )
    medians = (
        counts_by_day.withColumn(
            "clock", F.explode(F.sequence(F.lit(0), F.lit(DAY_HOURS - 1)))
        )
        .groupBy(
            F.pmod(F.col("day") - start_hour // DAY_HOURS, F.lit(7)).alias("weekday"),
            "clock",
        )
        .agg(
            F.median(F.coalesce(F.col("counts")[F.col("clock")], F.lit(0))).alias(
                "median"
            )
        )
        .withColumn("day_total", F.sum("median").over(Window.partitionBy("weekday")))
    )
    hour_of_day_window = Window.partitionBy("clock")
    hourly_share = F.try_divide(
        F.sum("median").over(hour_of_day_window),
        F.sum("day_total").over(hour_of_day_window),
    )
    return medians.select(
        (start_hour + F.col("weekday") * DAY_HOURS + F.col("clock")).alias("hour"),
        (
            (
                F.col("median")
                + F.col("day_total") * F.coalesce(hourly_share, F.lit(0.0))
            )
            / 2
        ).alias("predicted"),
    )


def backtest_last_week(sales: DataFrame) -> tuple[DataFrame, dict]:
    """Return actual and predicted hourly counts for the seven days ending on the latest sale date.

    Also returns the mean absolute error of the forecast and of a seasonal naive baseline (the previous week's counts).
    """
    next_midnight = (F.floor(F.max("hour") / DAY_HOURS) + 1) * DAY_HOURS
    counts, bounds = run_with_metrics(
        hourly_counts(sales),
        materialize,
        start=next_midnight - WEEK_HOURS,
        end=next_midnight,
    )
    start = bounds["start"] or 0
    end = bounds["end"] or 0

    def get_lagged_counts(output_col: str, lag_hours: int) -> DataFrame:
        shifted = counts.select(
            (F.col("hour") + lag_hours).alias("hour"), F.col("count").alias(output_col)
        )
        return shifted.filter(F.col("hour").between(start, end - 1))

    hours = sales.sparkSession.range(start, end, numPartitions=1).toDF("hour")
    for series in (
        get_lagged_counts("actual", 0),
        get_lagged_counts("before", WEEK_HOURS),
        forecast_week(counts, start),
    ):
        hours = hours.join(F.broadcast(series), "hour", "left")
    hours, errors = run_with_metrics(
        hours.fillna(0),
        materialize,
        forecast_error=F.avg(F.abs(F.col("predicted") - F.col("actual"))),
        week_before_error=F.avg(F.abs(F.col("before") - F.col("actual"))),
    )
    result = hours.select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "actual",
        "predicted",
    )
    return result, log_metrics("hourly_sales_forecast", **errors)
