"""Conversion of text and lists between Spark, Arrow and NumPy, in batches that bound memory use per task."""

import ctypes
import gc
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = ord(" ")
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already sets a limit. This does not affect results.

    Each running task holds several off-heap copies of a batch, and Spark's default allows 64 MB for each.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "2m")


def release_memory() -> None:
    """Return memory freed by earlier tasks to the OS. The Python worker's allocators would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def text_or_empty(text_col: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `max_bytes` of text, not counting each slice's last row."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    yield from map(slice, boundaries, boundaries[1:])
    # Workers are reused across tasks, and Arrow would otherwise retain the memory allocated for these slices.
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets. The input must not contain nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and boundary offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list elements and the index of each element's parent list."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def normalise_words(
    texts: pa.Array, keep_digits: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts and return their bytes and offsets, as in `flatten_bytes`.

    Each text is lowercased and padded with one space on each side. Runs of ASCII non-letters collapse to a single
    space, but digits are preserved if `keep_digits` is set.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = flatten_bytes(padded)
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    if keep_digits:
        in_word |= (data >= ord("0")) & (data <= ord("9"))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(in_word, data, SPACE)[keep_mask], offsets - dropped_before


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash with full avalanche, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
