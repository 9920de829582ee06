"""Vectorized 64-bit hashing of words and word n-grams.

A word is a lowercased sequence of Unicode letters, marks and digits in any script.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrhythm.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, raw_bytes
from roadrhythm.operators.numerics import mix_hash64

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_NON_ASCII_SEPARATOR = r"[^\pL\pM\pN\x00-\x7f]"
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class HashedWords(Ragged):
    """Word hashes for each text. ``heads`` holds the first eight bytes of each word."""

    heads: np.ndarray

    def stems(self, num_bytes: int) -> np.ndarray:
        """Hash the first ``num_bytes`` bytes of each word so that inflected forms share a hash."""
        return (self.heads & _PREFIX_MASKS[num_bytes]) * HASH_MULTIPLIER


def hash_words(texts: pa.Array) -> HashedWords:
    """Split each text into words and hash them, preserving word order."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    # Padding terminates each text's last word and keeps eight-byte reads in bounds.
    text_bytes = raw_bytes(
        pc.binary_join_element_wise(normalized.cast(pa.string()), " " * 8, "")
    )
    boundaries = np.flatnonzero(
        np.diff(_IS_WORD_BYTE.take(text_bytes.values), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = np.ndarray(
        max(len(text_bytes.values) - 7, 0), "<u8", text_bytes.values, strides=(1,)
    )

    heads = windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix_hash64(heads)
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, chunk_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
    tails = (
        windows[starts[word_indices] + byte_offsets]
        & _PREFIX_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    tails = mix_hash64(tails + byte_offsets.astype(np.uint64) * HASH_MULTIPLIER)
    hashes[long_words] += Ragged(tails, sizes_to_offsets(chunk_counts)).sums()
    return HashedWords(hashes, np.searchsorted(starts, text_bytes.offsets), heads)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's word shingles.

    A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
    """
    words = hash_words(texts)
    starts = sizes_to_offsets(words.sizes + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = shingles * HASH_MULTIPLIER + padded[shift : shift + len(shingles)]
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    return Ragged(
        mix_hash64(shingles[concat_ranges(starts[:-1], counts)]),
        sizes_to_offsets(counts),
    ).tally()[0]
