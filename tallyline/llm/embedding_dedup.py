"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank the pivots in nearly the same order (Chávez, Figueroa and Navarro, "Effective proximity
retrieval by ordering permutations", 2008). Each vector's signature lists its nearest pivots by distance, and the
vector is added to the inverted lists of the first few. Two vectors in a list form a candidate pair if their signatures
share enough pivots, and are linked if their exact cosine similarity meets the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm import batches, vectors
from tallyline.llm.linking import assign_tiles, assign_components, intersection_sizes
from tallyline.workspace import materialize_and_release

# Multiplied by sqrt(row count) to get the pivot count. Balances nearest-pivot search against inverted list scans.
_PIVOTS_PER_ROOT = 6
_SIMILARITY_BATCH_SIZE = 1 << 21
_PRUNING_BATCH_SIZE = 256


def cluster_by_cosine(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    signature_size: int = 16,
    lists_per_vector: int = 7,
    min_shared: int = 3,
    max_pivots: int = 16_384,
    block_rows: int = 768,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `id_col`, `n_links`, `component_id` and `kept` for each input row.

    Rows are linked only if their double-precision cosine similarity is at least `threshold`. `component_id` is the
    smallest id in a row's connected component, and `kept` flags the rows with that id. Identical vectors are always
    linked. Others are compared if they share one of their `lists_per_vector` nearest pivots and `min_shared` of their
    `signature_size` nearest. The defaults give over 99% recall at a similarity of 0.95; lower thresholds need more
    lists. Pivots are a sample of at most `max_pivots` rows, but every row is indexed, and long lists are split into
    blocks of `block_rows`.

    A row is never linked if its id is null, or its vector is null, zero, not of the most common dimension or has a
    null or non-finite element. Duplicate rows are linked to each other, and an id that is the smallest for several
    distinct vectors merges their components. Other columns are dropped.
    """
    df = vectors.select_id_and_vector(embeddings_df, id_col, vector_col)
    dimension, count = vectors.most_common_dimension(df)
    digest = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    df = df.withColumn("digest", F.when(vectors.is_valid(dimension), digest))
    valid_df = df.filter(vectors.is_valid(dimension))

    pivots = _choose_pivots(
        valid_df,
        count,
        min(math.ceil(_PIVOTS_PER_ROOT * math.sqrt(count)), max_pivots),
        threshold,
    )
    aggregations = [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    ]
    unique_df = valid_df.groupBy("digest").agg(*aggregations)
    unique_df = materialize_and_release(
        unique_df.withColumn(
            "nearest", _nearest_pivots(unique_df, pivots, signature_size)
        )
    )

    postings_df = unique_df.withColumn(
        "lists", F.slice("nearest", 1, lists_per_vector)
    ).withColumn("pivot", F.explode("lists"))
    tiles_df = assign_tiles(postings_df, ["pivot"], F.lit(1 / block_rows))
    components_df = assign_components(
        df.drop("vector"),
        unique_df,
        tiles_df,
        partial(_verify_pairs, threshold=threshold, min_shared=min_shared),
    )
    is_representative = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return components_df.select(
        F.col("id").alias(id_col), "n_links", "component_id", is_representative
    )


def _choose_pivots(
    valid_df: DataFrame, count: int, wanted: int, threshold: float
) -> np.ndarray:
    """Sample pivots by hash, then prune any within twice the threshold angle (at most 45 degrees) of an earlier pivot.

    Without pruning, a large cluster of near-duplicates would supply many pivots, and noise would determine their order.
    """
    hashed_df = valid_df.select(
        (F.col("digest.high") / 2.0**64 + 0.5).alias("lot"), "vector"
    )
    sample = (
        hashed_df.filter(F.col("lot") * count <= 2 * wanted)
        .distinct()
        .orderBy("lot")
        .limit(wanted)
        .toArrow()
    )
    if not sample.num_rows:
        sample = hashed_df.orderBy("lot").limit(1).toArrow()
    if not sample.num_rows:
        return np.empty((0, 0))
    candidates = vectors.as_unit_vectors(sample["vector"])
    max_cosine = math.cos(min(2 * math.acos(threshold), math.pi / 4))
    keep_mask = np.ones(len(candidates), bool)
    for start in range(0, len(candidates), _PRUNING_BATCH_SIZE):
        close_mask = (
            candidates[start : start + _PRUNING_BATCH_SIZE]
            @ candidates[: start + _PRUNING_BATCH_SIZE].T
            > max_cosine
        )
        for i, is_close in enumerate(close_mask, start):
            keep_mask[i] = not (is_close[:i] & keep_mask[:i]).any()
    return candidates[keep_mask].astype(np.float32)


def _nearest_pivots(df: DataFrame, pivots: np.ndarray, signature_size: int) -> Column:
    """Return the indices of the pivots nearest to each row's `vector`, in order of increasing distance."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)
    k = min(signature_size, len(pivots))
    step = _SIMILARITY_BATCH_SIZE // (len(pivots) + 1) + 1

    def rank_pivots(chunk: pa.Array) -> np.ndarray:
        distances = (
            -vectors.as_unit_vectors(chunk).astype(np.float32)
            @ broadcast_pivots.value.T
        )
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        return np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(distances, nearest, 1), axis=1), 1
        )

    @F.arrow_udf("array<int>")
    def nearest_pivots(vector_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vector_batches:
            nearest = np.concatenate(
                [
                    rank_pivots(batch[start : start + step])
                    for start in range(0, len(batch), step)
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * k, nearest.ravel().astype(np.int32)
            )

    return nearest_pivots("vector")


def _verify_pairs(
    left: pa.Table,
    right: pa.Table,
    pairs: np.ndarray,
    threshold: float,
    min_shared: int,
) -> np.ndarray:
    """Return a mask of the candidate pairs that share enough pivots and meet the cosine threshold.

    To avoid duplicates, each pair is reported only by the lowest-numbered inverted list containing both vectors.
    """

    def get_earlier_lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        list_ids, row_indices = batches.flatten_lists(table["lists"])
        is_earlier = list_ids < table["pivot"][0].as_py()
        return list_ids[is_earlier], row_indices[is_earlier]

    shared_counts = intersection_sizes(
        batches.flatten_lists(left["nearest"]),
        batches.flatten_lists(right["nearest"]),
        pairs.shape,
    )
    pairs = pairs & (shared_counts >= min(min_shared, len(left["nearest"][0])))
    pairs &= (
        intersection_sizes(
            get_earlier_lists(left), get_earlier_lists(right), pairs.shape
        )
        == 0
    )
    if pairs.any():
        left_idx = np.flatnonzero(pairs.any(axis=1))
        right_idx = np.flatnonzero(pairs.any(axis=0))
        cosines = (
            vectors.as_unit_vectors(left["vector"].take(left_idx))
            @ vectors.as_unit_vectors(right["vector"].take(right_idx)).T
        )
        pairs[np.ix_(left_idx, right_idx)] &= cosines >= threshold
    return pairs
