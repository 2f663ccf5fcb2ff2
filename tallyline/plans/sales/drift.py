"""Detect distribution drift in price, quantity and revenue between a new feed and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.operators.bags import count_by_side, union_all
from tallyline.operators.ranking import running_totals
from tallyline.plans.sales.layouts import parse_feed
from tallyline.sources.malformed import WELL_FORMED
from tallyline.sources.readers import from_rows

MEASURES = ["unit_price", "quantity", "revenue"]
# The critical value of the Kolmogorov-Smirnov test at the 1% significance level.
CRITICAL_VALUE = 1.63


def detect_feed_drift(
    sales: DataFrame, feed_lines: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test per measure. Results are null if either sample has no valid rows.

    `distance` is the maximum difference between the two empirical CDFs, and `at_value` is the smallest value where it
    occurs. Rows are first counted per distinct value, then cumulative counts are computed over sorted ranges.
    """

    def unpivot_measures(df: DataFrame) -> DataFrame:
        revenue_df = df.dropna(subset=["unit_price", "quantity"]).withColumn(
            "revenue", line_revenue()
        )
        return revenue_df.unpivot([], MEASURES, "measure", "value")

    samples = {
        "a": unpivot_measures(sales),
        "b": unpivot_measures(parse_feed(feed_lines).filter(WELL_FORMED)),
    }
    value_counts = count_by_side(samples, ["measure", "value"])
    cumulative_counts = running_totals(
        value_counts, ["measure"], ["value"], a=F.col("a"), b=F.col("b")
    )
    # Scale both CDFs to a common denominator so their differences are integers and ties compare exactly.
    scaled_cdfs = [
        F.col(f"running_{sample}").cast("decimal(19,0)") * F.col(f"total_{other}")
        for sample, other in ("ab", "ba")
    ]
    cumulative_counts = cumulative_counts.withColumn(
        "widest",
        F.struct((-F.abs(scaled_cdfs[0] - scaled_cdfs[1])).alias("gap"), "value"),
    )

    all_measures = from_rows(
        sales.sparkSession, [(name,) for name in MEASURES], "measure string"
    )
    ks_stats = (
        union_all([cumulative_counts, all_measures], fill_missing=True)
        .groupBy("measure")
        .agg(
            F.coalesce(F.max("total_a"), F.lit(0)).alias("archive_rows"),
            F.coalesce(F.max("total_b"), F.lit(0)).alias("feed_rows"),
            F.min("widest").alias("widest"),
        )
    )
    size_product = F.expr("nullif(double(archive_rows) * feed_rows, 0)")
    distance = F.abs("widest.gap") / size_product
    return ks_stats.select(
        "measure",
        "archive_rows",
        "feed_rows",
        distance.alias("distance"),
        F.when(size_product > 0, F.col("widest.value").cast("double")).alias(
            "at_value"
        ),
        (
            distance
            > critical_value * F.sqrt(F.expr("archive_rows + feed_rows") / size_product)
        ).alias("drifted"),
    )
