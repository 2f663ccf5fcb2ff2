"""Shingle sets, and parity sketches that give a lower bound on the symmetric difference of two sets.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming distance of their
sketches is at most the size of their symmetric difference. If that is at most `d`, then at most `d` of the sketches'
64-bit parts differ, and by the pigeonhole principle an equi-join on parts finds the pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyline.llm import batches
from tallyline.llm.linking import distinct

_SLICE_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield row slices, each with the sorted, distinct 64-bit shingle hashes of every text in the slice."""
    for row_slice in batches.slice_by_bytes(texts, _SLICE_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts[row_slice]))
        encoded = tokens.flatten().dictionary_encode()
        vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            encoded.indices.to_numpy()[is_word]
        ]
        offsets = batches.lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        yield row_slice, [
            _hash_shingles(hashes, shingle_words)
            for hashes in np.split(word_hashes, offsets[1:-1])
        ]


def _hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - shingle_words, 0) + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return distinct(batches.splitmix64(hashes))


@dataclass(frozen=True)
class SketchScheme:
    """Sketch sizing that guarantees no false negatives at a Jaccard similarity of `threshold` or above.

    Band `b` is the primary band for sets with 2^b to 2^(b+1) - 1 shingles, and all its sketches have the same length.
    A pair is matched in the primary band of its smaller set, so the larger set may be replicated to that band.
    """

    threshold: Fraction

    def bands(self, size: int) -> range:
        """Return the bands that a non-empty set is assigned to. The last one is its primary band."""
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        return range(min_match_size.bit_length() - 1, size.bit_length())

    def max_difference(self, smaller_size):
        """Return the largest symmetric difference at which a set of this size still matches one at least as large."""
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def spare_keys(self, band: int) -> int:
        """Return how many of its most frequent keys a set may drop. Matching sets share at least one more than this."""
        return 1 + self.max_difference(1 << band) // 4

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute the parity sketch of a sorted shingle set, as an array of 64-bit parts."""
        return _range_xor(_bit_masks(shingles), self._part_bounds(shingles, band))

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return join keys for the densest parts of a sketch; sparse parts would match by chance.

        Both sets rank equal parts in the same order, so it is enough to emit the number of keys that can differ, plus
        `spare_keys`, plus one. Each key also includes an XOR checksum of its shingles' full hashes, to distinguish
        different shingles that flip the same bits.
        """
        bounds = self._part_bounds(shingles, band)
        densest = np.argsort(bounds[:-1] - bounds[1:], kind="stable")[
            : self._key_count(len(shingles), band)
        ]
        salts = (densest << 6 | band).astype(np.uint64) * _ODD_MULTIPLIER
        parts = _range_xor(_bit_masks(shingles), bounds)[densest]
        checksums = _range_xor(shingles, bounds)[densest]
        return (batches.splitmix64(parts + salts) ^ checksums).view(np.int64)

    def _key_count(self, size: int, band: int) -> int:
        return (
            self.max_difference(min(size, (2 << band) - 1)) + self.spare_keys(band) + 1
        )

    def _part_bounds(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return part offsets into `shingles`. There are 25% more parts than keys, so the densest can be selected."""
        num_parts = self._key_count(2 << band, band) * 5 // 4
        part_ids = (shingles >> 32) * np.uint64(num_parts) >> 32
        return batches.lengths_to_offsets(
            np.bincount(part_ids.view(np.int64), minlength=num_parts)
        )


def _bit_masks(shingles: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (shingles & np.uint64(63))


def _range_xor(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    return prefix_xor[bounds[1:]] ^ prefix_xor[bounds[:-1]]
