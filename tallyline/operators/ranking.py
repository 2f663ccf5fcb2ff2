"""Ranking, running totals and sampling without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group sorted by `order`, with a 1-based `rank` column.

    Spark applies the limit within each partition before the shuffle, but only for limits up to a threshold. For
    larger limits, this function does the same by ranking within the input partitions first.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows.withColumn("_part", F.spark_partition_id()), *groups, "_part"
        ).drop("_part", "rank")
    return take_top_n(rows, *groups).withColumn("rank", F.col("rank").cast("long"))


def sample_per_group(
    rows: DataFrame, groups: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per group uniformly. The result depends on `seed` and the unique `id_cols`, not row order."""
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), *id_cols)
    return top_per_group(rows, groups, [sample_hash, *id_cols], size).drop("rank")


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **measures: Column,
) -> DataFrame:
    """For each measure `x`, add `running_x` (its cumulative sum in `order`) and `total_x` (its group total).

    `order` must have no ties within a group, and `groups` may be empty. Rows are range-partitioned into partitions of
    similar size, so a large group spans many tasks. Only one subtotal per group and partition is summed across them.
    """
    # The struct makes the join null-safe. The literal is a placeholder for when `groups` is empty.
    join_keys = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(F.lit(0), *groups),
    }
    with_measures = rows.withColumns(
        {f"_{name}": measure for name, measure in measures.items()}
    )
    partitioned = materialize(
        with_measures.repartitionByRange(*groups, *order).withColumns(join_keys)
    )

    subtotals = partitioned.groupBy(*join_keys).agg(
        *(F.sum(f"_{name}").alias(name) for name in measures)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *join_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )

    # Assign each range partition to its own task. Hash partitioning would overload some tasks and leave others idle.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned, offsets = (
        df.repartitionById(num_partitions, "_slice") for df in (partitioned, offsets)
    )
    window = (
        Window.partitionBy(*join_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(f"_{name}").over(window)
        for name in measures
    }
    joined = partitioned.join(
        offsets.hint("shuffle_hash"), list(join_keys)
    ).withColumns(running_sums)
    return joined.select(
        *rows.columns, *running_sums, *(f"total_{name}" for name in measures)
    )


def with_rank(
    rows: DataFrame, groups: Sequence[str], value_col: str, output_col: str = "rank"
) -> DataFrame:
    """Add each row's rank within its group by descending `value_col`, handling ties like SQL `RANK`.

    Group keys and values must not be null.
    """
    value_counts = rows.groupBy(*groups, value_col).agg(F.count("*").alias("ties"))
    running_counts = running_totals(
        value_counts, groups, [F.desc(value_col)], ties=F.col("ties")
    )
    ranks = running_counts.select(
        *groups,
        value_col,
        (F.col("running_ties") - F.col("ties") + 1).alias(output_col),
    )
    return lookup_join(rows, ranks, [*groups, value_col])
