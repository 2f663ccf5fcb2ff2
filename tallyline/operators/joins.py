"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructType,
)

from tallyline.operators.sketches import frequent_values
from tallyline.workspace import materialize, run_with_metrics

_BYTES_PER_FIELD = 16
# Salt keys with at least this fraction of the rows. Adaptive query execution (AQE) handles milder skew.
_HOT_KEY_SHARE = 0.001
# Use several salts per partition's worth of rows to keep the load balanced when salts hash to the same partition.
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class MeasuredTable:
    """A checkpointed DataFrame with its uncompressed `size` in bytes and any additional metrics in `figures`."""

    rows: DataFrame
    size: int
    figures: dict[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, /, **aggregates: Column) -> "MeasuredTable":
        """Materialize `rows`, computing its size and the given `aggregates` in the same pass."""
        rows, metrics = run_with_metrics(
            rows, materialize, _size=F.sum(_row_size(rows.schema)), **aggregates
        )
        return cls(rows, metrics.pop("_size") or 0, metrics)

    def renamed(self, *names: str) -> "MeasuredTable":
        """Return a copy with the columns renamed to `names`."""
        return replace(self, rows=self.rows.toDF(*names))

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size == 0

    @property
    def is_small(self) -> bool:
        """Whether the table may be broadcast under `spark.sql.autoBroadcastJoinThreshold`."""
        return (
            self.is_empty
            or self.size <= self.rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MeasuredTable,
    keys: Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    The lookup table is materialized and measured first; pass a `MeasuredTable` to reuse that work across joins. A
    small table is broadcast so that `rows` is never shuffled, whereas AQE would switch to a broadcast only after
    starting the shuffle. A larger table uses a shuffle join that salts the hot keys of `rows`. If `rows` is known
    to have no hot keys, set `skewed=False` to skip the detection pass.
    """
    measured = lookup if isinstance(lookup, MeasuredTable) else MeasuredTable.of(lookup)
    if measured.is_small:
        return rows.join(F.broadcast(measured.rows), list(keys), how)
    if not skewed:
        return rows.join(measured.rows.hint("merge"), list(keys), how)
    return salted_join(rows, measured.rows, keys, how)


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose non-null join key exists in `right`.

    Duplicates in `rows` are preserved; duplicates in `right` have no effect.
    """
    return lookup_join(rows, right.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `rows` and replicates the matching `lookup` row for each salt.

    A single-pass sketch of the join keys finds up to 2,000 hot keys. Each gets salts in proportion to its row count.
    """
    num_salts = _salt_counts(
        rows, F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    )
    salted = rows.withColumn("_salt", F.pmod(_row_hash(rows.schema), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _salt_counts(rows: DataFrame, key_hash: Column) -> Column:
    """Return the salt count for each row's key, inlining the few hot-key hashes as literals to avoid extra joins."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_count = F.ceil(
        F.col("estimated_count") / F.col("total") * partitions * _SALTS_PER_PARTITION
    ).alias("salts")
    frequent = frequent_values(
        rows.select(key_hash.alias("hash")), "hash", _HOT_KEY_SHARE
    ).select("hash", salt_count)
    # Spark map lookups are linear, so put the hottest keys first. The `isin` check skips the lookup for other keys.
    hot_keys = sorted(
        frequent.filter("salts > 1").collect(), key=lambda key: -key.salts
    )
    if not hot_keys:
        return F.lit(1).cast("long")
    salts_by_hash = F.expr(
        f"map({', '.join(f'{key.hash}L, {key.salts}L' for key in hot_keys)})"
    )
    return F.when(
        key_hash.isin([key.hash for key in hot_keys]), salts_by_hash[key_hash]
    ).otherwise(1)


def _row_hash(schema: StructType) -> Column:
    """Return a row hash that is deterministic across task retries.

    It avoids randomness and columns subject to floating-point error. Adding the input partition ID distributes even
    exact duplicates across all salts.
    """
    hash_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    return F.hash(F.lit(0), *hash_cols).cast("long") + F.spark_partition_id()


def _row_size(schema: StructType) -> Column:
    size_exprs = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))
