"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets into equivalence classes, with one row per class.
2. Join the classes on their sketch keys within set-size bands. Only keys and ids are shuffled.
3. Bucket keys by anchor (the smallest class id with that key), so two long documents that share thousands of keys
   are still compared only once. Shingles are fetched only for bucket members.
4. In bounded tiles, filter the pairs that share a key by size and Hamming distance, then verify them exactly.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm import batches
from tallyline.llm.linking import assign_tiles, assign_components, intersection_sizes
from tallyline.llm.parity_sketches import SketchScheme, shingle_sets
from tallyline.operators.bloom import flag_possible_members, filter_possible_members
from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.workspace import materialize, materialize_and_release

BLOCK_SHINGLES = 1 << 18
# Fixed overhead added to each member's size. This also bounds the members per block, and so the pairs per tile.
_MEMBER_SHINGLES = 256
_SKETCH_WORDS_PER_BATCH = 1 << 17


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning `id_col`, `n_shingles`, `component_id` and `n_links` for each input row.

    Text is split on ASCII whitespace and A-Z are lowercased. A document's shingle set is its distinct n-grams of
    `shingle_words` words; a shorter document is a single shingle. Two rows are linked if their Jaccard similarity is
    at least `threshold` (inclusive), with no false negatives. `n_links` is the row's number of links, and
    `component_id` is the smallest id in its connected component.

    Null or blank text has an empty set and no links. A row with a null id has no links and a null component.
    Duplicate rows link to each other, and an id that is the smallest for several texts merges their components.
    Other columns are dropped. `block_shingles` bounds task memory without affecting results. Counting links is
    quadratic in the number of distinct near-duplicates in a cluster, and is spread over as many tasks as needed.
    """
    clusters = _build_clusters(
        docs, shingle_words, threshold, block_shingles, id_col, text_col
    )
    return clusters.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_jaccard` component, plus all unlinked rows.

    All columns are preserved. A Bloom filter lets nearly all unlinked rows skip the shuffle.
    """
    join_keys = ["id", "text_hash"]
    clusters = _build_clusters(
        docs, shingle_words, threshold, BLOCK_SHINGLES, id_col, text_col
    ).filter("n_links > 0")
    linked = MeasuredTable.of(
        clusters.select(*join_keys, F.expr("id = component_id AS is_first")).distinct()
    )

    text_hash = F.xxhash64(batches.text_or_empty(text_col)).alias("text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_hash)
    flagged = flag_possible_members(rows, ["id"], linked.rows, "suspect")
    candidates = lookup_join(flagged.filter("suspect"), linked, join_keys, "left")
    unlinked = (
        flagged.filter("NOT suspect")
        .select("row")
        .union(candidates.filter("is_first IS NULL").select("row"))
    )
    return unlinked.union(
        candidates.filter("is_first").dropDuplicates(join_keys).select("row")
    ).select("row.*")


def _build_clusters(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    batches.use_small_batches(docs.sparkSession)
    scheme = SketchScheme(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(
        F.col(id_col).alias("id"), batches.text_or_empty(text_col).alias("text")
    )
    fingerprint_schema = f"id {texts.dtypes[0][1]}, size bigint, digest binary"

    add_sketch_keys = partial(
        _with_sketch_keys, shingle_words=shingle_words, scheme=scheme
    )
    bands_schema = "visits array<struct<band: bigint, is_home: boolean, spare: bigint, keys: array<bigint>>>"
    sketched = texts.mapInArrow(
        add_sketch_keys, f"{fingerprint_schema}, {bands_schema}"
    ).filter("digest IS NOT NULL")
    class_aggs = [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
    ]
    classes = materialize_and_release(
        sketched.groupBy("digest").agg(*class_aggs, F.first("visits").alias("visits"))
    )
    members = materialize_and_release(_bucket_members(classes))

    # Recomputing shingles is cheaper than storing every set, which would take twice the space of the corpus.
    flagged = flag_possible_members(texts, ["id"], members, "wanted").withColumn(
        "text_hash", F.xxhash64("text")
    )
    add_shingles = partial(_with_requested_shingles, shingle_words=shingle_words)
    rows = materialize(
        flagged.mapInArrow(
            add_shingles, f"{fingerprint_schema}, text_hash bigint, shingles binary"
        )
    )
    class_shingles = (
        rows.filter("shingles IS NOT NULL")
        .select("digest", "shingles")
        .dropDuplicates(["digest"])
    )

    tiles = assign_tiles(
        members, ["band", "anchor"], (F.col("size") + _MEMBER_SHINGLES) / block_shingles
    )
    return assign_components(
        rows.drop("shingles"),
        classes,
        tiles.join(class_shingles, "digest"),
        partial(_verify_pairs, scheme=scheme),
    )


def _fingerprint_sets(ids: pa.Array, sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """Return each row's id, set size and 128-bit digest. The digest is null for a null id or an empty set."""
    has_id = ids.is_valid().to_pylist()
    digests = [
        xxhash.xxh3_128_digest(s) if valid and len(s) else None
        for valid, s in zip(has_id, sets, strict=True)
    ]
    return {
        "id": ids,
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(digests, pa.binary()),
    }


def _with_sketch_keys(
    parts: Iterator[pa.RecordBatch], shingle_words: int, scheme: SketchScheme
) -> Iterator[pa.RecordBatch]:
    def build_band_entries(shingles: np.ndarray) -> list[tuple]:
        bands = scheme.bands(len(shingles)) if len(shingles) else []
        return [
            (
                band,
                band == bands[-1],
                scheme.spare_keys(band),
                scheme.keys(shingles, band),
            )
            for band in bands
        ]

    entry_type = pa.struct(
        {
            "band": pa.int64(),
            "is_home": pa.bool_(),
            "spare": pa.int64(),
            "keys": pa.list_(pa.int64()),
        }
    )
    batches.release_memory()
    for batch in parts:
        for rows, sets in shingle_sets(batch["text"], shingle_words):
            band_entries = pa.array(
                list(map(build_band_entries, sets)), pa.list_(entry_type)
            )
            yield pa.record_batch(
                {**_fingerprint_sets(batch["id"][rows], sets), "visits": band_entries}
            )


def _with_requested_shingles(
    parts: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    batches.release_memory()
    for batch in parts:
        for rows, sets in shingle_sets(batch["text"], shingle_words):
            flagged_sets = zip(batch["wanted"][rows].to_pylist(), sets, strict=True)
            shingles = pa.array(
                [
                    s.tobytes() if is_requested else None
                    for is_requested, s in flagged_sets
                ],
                pa.binary(),
            )
            fingerprints = _fingerprint_sets(batch["id"][rows], sets)
            yield pa.record_batch(
                {
                    **fingerprints,
                    "text_hash": batch["text_hash"][rows],
                    "shingles": shingles,
                }
            )


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Return one row per class, band and anchor, with the class's keys for that anchor and for smaller anchors."""
    class_cols = ["digest", "id", "copies", "size"]
    postings = (
        classes.select(*class_cols, F.inline("visits"))
        .withColumn("key", F.explode("keys"))
        .drop("keys")
    )
    key_aggs = [
        F.count("*").alias("holders"),
        F.min(F.when(F.col("is_home"), F.col("id"))).alias("anchor"),
    ]
    shared_keys = materialize_and_release(
        postings.groupBy("key")
        .agg(*key_aggs)
        .filter("holders > 1 AND anchor IS NOT NULL")
    )

    matched = lookup_join(
        filter_possible_members(postings, ["key"], shared_keys), shared_keys, ["key"]
    )
    keys_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "key", "anchor"))
    ).alias("held")
    band_entries = (
        matched.groupBy(*class_cols, "band", "is_home", "spare")
        .agg(keys_by_frequency)
        .filter("size(held) > spare")
    )
    # Prefix filter: drop the most frequent keys, so a document that only shares a passage with others gets no bucket.
    band_entries = band_entries.withColumn(
        "held", F.slice("held", 1, (F.size("held") - F.col("spare")).cast("int"))
    )
    return band_entries.withColumn(
        "anchor", F.explode(F.array_distinct("held.anchor"))
    ).select(
        *class_cols,
        "band",
        "is_home",
        "anchor",
        F.filter("held", lambda posting: posting["anchor"] == F.col("anchor"))[
            "key"
        ].alias("keys"),
        F.filter("held", lambda posting: posting["anchor"] < F.col("anchor"))[
            "key"
        ].alias("earlier_keys"),
    )


def _verify_pairs(
    left: pa.Table, right: pa.Table, pairs: np.ndarray, scheme: SketchScheme
) -> np.ndarray:
    """Return a mask of the linked pairs. Each is reported once, under the smallest anchor where it shares a key."""

    def have_shared_key(keys_col: str) -> np.ndarray:
        return (
            intersection_sizes(
                batches.flatten_lists(left[keys_col]),
                batches.flatten_lists(right[keys_col]),
                pairs.shape,
            )
            > 0
        )

    left_sizes = left["size"].to_numpy()[:, None]
    right_sizes = right["size"].to_numpy()
    max_diff = scheme.max_difference(np.minimum(left_sizes, right_sizes))
    pairs = pairs & (left["is_home"].to_numpy()[:, None] | right["is_home"].to_numpy())
    pairs &= (
        (np.abs(left_sizes - right_sizes) <= max_diff)
        & have_shared_key("keys")
        & ~have_shared_key("earlier_keys")
    )
    if not pairs.any():
        return pairs

    band = left["band"][0].as_py()
    sets = [
        [np.frombuffer(value, np.uint64) for value in side["shingles"].to_pylist()]
        for side in (left, right)
    ]
    left_sketches, right_sketches = (
        np.array([scheme.sketch(s, band) for s in side]) for side in sets
    )
    left_idx, right_idx = np.nonzero(pairs)
    batch_size = max(_SKETCH_WORDS_PER_BATCH // left_sketches.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch_idx = (
            left_idx[start : start + batch_size],
            right_idx[start : start + batch_size],
        )
        pairs[batch_idx] = (
            np.bitwise_count(
                left_sketches[batch_idx[0]] ^ right_sketches[batch_idx[1]]
            ).sum(axis=1)
            <= max_diff[batch_idx]
        )
    if not pairs.any():
        return pairs

    def flatten_candidate_sets(
        side: list[np.ndarray], axis: int
    ) -> tuple[np.ndarray, np.ndarray]:
        members = np.flatnonzero(pairs.any(axis=axis))
        return np.concatenate([side[m] for m in members]), np.repeat(
            members, [len(side[m]) for m in members]
        )

    intersection = intersection_sizes(
        flatten_candidate_sets(sets[0], 1),
        flatten_candidate_sets(sets[1], 0),
        pairs.shape,
    )
    union = left_sizes + right_sizes - intersection
    return pairs & (
        intersection * scheme.threshold.denominator
        >= union * scheme.threshold.numerator
    )
