"""A blocked Bloom filter stored as a DataFrame, built with an aggregation and probed with a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize

# Four keys per 64-bit block, each setting six bits, give a false positive rate of about 0.4%.
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 6
# Maximum number of blocks in a broadcast pre-filter (an 8 MiB bitset).
MAX_SCREEN_BLOCKS = 1 << 20
# A broadcast row takes several times the memory of a block, so store a page of blocks per row to amortise the overhead.
_BLOCKS_PER_PAGE = 64


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys, about two bytes per key, as rows of `block_count`, `block` and `bits`.

    All bits for a key fall in one block, so the filter can be partitioned across a cluster like any other DataFrame.
    """
    keys = rows.filter(F.col(key).isNotNull())
    block_count = (
        keys.agg(F.approx_count_distinct(key)).first()[0] // _KEYS_PER_BLOCK + 1
    )
    blocks = keys.groupBy(_block(key, block_count).alias("block")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return blocks.select(
        F.lit(block_count).cast("long").alias("block_count"), "block", "bits"
    )


def apply_bloom_filter(rows: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
    """Return rows whose key may be in the filter. False positives are possible, but false negatives are not."""
    first_block = blocks.select("block_count").first()
    if first_block is None:
        return rows.filter(F.lit(False))
    probes = rows.filter(F.col(key).isNotNull()).withColumns(
        {"block": _block(key, first_block["block_count"]), "mask": _bit_mask(key)}
    )
    return (
        lookup_join(probes, blocks.drop("block_count"), ["block"])
        .filter("bits & mask = mask")
        .select(*rows.columns)
    )


def flag_possible_members(
    rows: DataFrame, keys: Sequence[str], members: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true for rows whose `keys` occur in `members`, plus some false positives.

    Use this to pre-filter an exact join without shuffling `rows`. The filter is broadcast and capped at
    `MAX_SCREEN_BLOCKS` blocks, so the false positive rate rises beyond a few million members. Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    hashes = members.select(key_hash)
    block_count = min(hashes.count() // _KEYS_PER_BLOCK + 1, MAX_SCREEN_BLOCKS)
    block = _block("_key", block_count).cast("int")
    mask = _bit_mask("_key")
    page_and_slot = [
        F.floor(block / _BLOCKS_PER_PAGE).alias("_page"),
        (block % _BLOCKS_PER_PAGE).alias("_slot"),
    ]
    blocks = hashes.groupBy(*page_and_slot).agg(F.bit_or(mask).alias("_bits"))
    pages = blocks.groupBy("_page").agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", "_bits"))).alias("_bits")
    )
    bits_by_slot = F.transform(
        F.sequence(F.lit(0), F.lit(_BLOCKS_PER_PAGE - 1)),
        lambda slot: F.col("_bits")[slot],
    )
    pages = materialize(pages.withColumn("_bits", bits_by_slot))
    probed = (
        rows.select("*", key_hash)
        .select("*", *page_and_slot)
        .join(F.broadcast(pages), "_page", "left")
    )
    return probed.select(
        *rows.columns,
        F.get("_bits", "_slot").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col),
    )


def filter_possible_members(
    rows: DataFrame, keys: Sequence[str], members: DataFrame
) -> DataFrame:
    """Return the rows flagged by `flag_possible_members`."""
    return (
        flag_possible_members(rows, keys, members, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def _block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_mask(key: str) -> Column:
    # Each six-bit slice of a second hash selects one of the block's 64 bits.
    bit_positions = (
        f"shiftright(xxhash64('bits', `{key}`), {6 * index}) & 63"
        for index in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in bit_positions)
    )
