"""Sketches for approximate distinct counts and frequent items."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

# 2^14 registers take 16 KiB and give a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of the total count.
_FREQUENT_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so that empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(as_column(column).isNotNull(), F.xxhash64(column)), _HLL_PRECISION
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Aggregate a group's HyperLogLog sketches into an estimated distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))


def frequent_values(rows: DataFrame, value_col: str, min_support: float) -> DataFrame:
    """Find the values whose relative frequency in a non-null column is at least `min_support`.

    The result has `value_col`, `estimated_count` and the exact `total` row count. There are no false negatives, no
    value below `min_support / 2` is returned, and the count error is at most `total * min_support / 4`. Only
    fixed-size sketches are shuffled, and they are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(_FREQUENT_ERROR_FACTOR / (min_support / 4))
    max_candidates = math.ceil(2 / min_support)
    partial_sketches = (
        rows.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{value_col}`, {num_counters}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that Spark does not attempt the merge in a partition with no sketches, which fails.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total"
    )
    frequent = estimates.filter(F.col("count") >= 0.75 * min_support * F.col("total"))
    return frequent.toDF(value_col, "estimated_count", "total")
