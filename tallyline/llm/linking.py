"""Shared helpers for the two similarity joins: tiled pairwise comparison within buckets, and clustering of links.

Exact duplicates are first collapsed into equivalence classes, each with a `digest`, its smallest `id` and its number
of `copies`. A tile emits one row per linked class rather than per pair, so no output is quadratic in cluster size.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.graphs import connected_components
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize_and_release

# Takes the members of two blocks and a boolean matrix of candidate pairs, and returns the matrix of linked pairs.
Comparison = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]


def assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Hash-partition each bucket into blocks, and replicate each member to every `tile` (pair of blocks) it is in.

    A member occupies `block_fraction` of its `block`. Most buckets fit in one tile. A skewed bucket is split into as
    many as its size requires, and each pair of members is still compared in exactly one tile.
    """
    oversized_buckets = (
        members.groupBy(*bucket_cols)
        .agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated = lookup_join(members, oversized_buckets, bucket_cols, "left").select(
        *members.columns,
        F.pmod(F.xxhash64("digest"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner"),
    )
    tile = F.struct(
        *bucket_cols,
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    return replicated.select(*members.columns, "block", tile.alias("tile"))


def assign_components(
    df: DataFrame, classes: DataFrame, tiles: DataFrame, compare: Comparison
) -> DataFrame:
    """Add `n_links` and `component_id` to `df`, which must have an `id` and a nullable class `digest`.

    `compare` must report each linked pair of classes in exactly one tile. Exact duplicates link to each other.
    """
    schema = StructType(
        tiles.select("digest", "id", F.col("id").alias("root")).schema.fields
    ).add("links", "long")
    tile_links = materialize_and_release(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _link_tile(tile, compare), schema
        )
    )
    components = connected_components(
        tile_links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )

    duplicate_links = classes.filter("copies > 1").select(
        "digest", "id", (F.col("copies") - 1).alias("links")
    )
    linked = (
        tile_links.drop("root")
        .unionByName(duplicate_links)
        .groupBy("digest", "id")
        .agg(F.sum("links").alias("n_links"))
    )
    linked = linked.join(components.toDF("id", "component"), "id", "left")
    linked = linked.select(
        "digest", "n_links", F.coalesce("component", "id").alias("component_id")
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
    }
    return lookup_join(df, linked, ["digest"], "left").withColumns(singleton_defaults)


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], shape
) -> np.ndarray:
    """Return the intersection size of each left set with each right set. Each side is (values, set indices)."""
    counts = np.zeros(shape, np.int64)
    common = np.intersect1d(distinct(left[0]), distinct(right[0]), assume_unique=True)
    if not len(common):
        return counts
    coordinates = []
    for values, set_idx in (left, right):
        columns = np.searchsorted(common, values).clip(max=len(common) - 1)
        is_common = common[columns] == values
        coordinates.append((set_idx[is_common], columns[is_common]))
    # Multiply in chunks so that each indicator matrix takes at most 4 MiB.
    chunk_size = max((1 << 20) // max(shape), 1)
    for start in range(0, len(common), chunk_size):
        indicators = [
            np.zeros((n_sets, min(chunk_size, len(common) - start)), np.float32)
            for n_sets in shape
        ]
        for indicator, (set_idx, columns) in zip(indicators, coordinates, strict=True):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            indicator[set_idx[in_chunk], columns[in_chunk] - start] = 1
        counts += (indicators[0] @ indicators[1].T).astype(np.int64)
    return counts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` for 64-bit hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _link_tile(members: pa.Table, compare: Comparison) -> pa.Table:
    tile, members = members["tile"][0].as_py(), members.take(
        pc.sort_indices(members["id"])
    )
    left, right = (
        np.flatnonzero(members["block"].to_numpy() == tile[side])
        for side in ("low", "high")
    )
    pairs = (
        left[:, None] < right
        if tile["low"] == tile["high"]
        else np.ones((len(left), len(right)), bool)
    )
    if pairs.any():
        pairs = compare(members.take(left), members.take(right), pairs)
    src, dst = (
        side[idx] for side, idx in zip((left, right), np.nonzero(pairs), strict=True)
    )

    copies = members["copies"].to_numpy()
    link_counts = np.zeros(members.num_rows, np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = members["id"].take(_component_roots(members.num_rows, src, dst))
    return pa.table(
        {
            "digest": members["digest"],
            "id": members["id"],
            "root": roots,
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component. Node-to-root edges preserve connectivity."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
