"""Compute 64-bit hashes of the words and word shingles in a block of texts."""

import string

import numpy as np
import pyarrow as pa

from platescore.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_TABLE = build_normalization_table(string.whitespace)
PUNCTUATION_TABLE = build_normalization_table(string.whitespace + string.punctuation)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd numbers. Multiplying by any of them permutes the 64-bit integers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO) | 1


def hash_words(
    texts: pa.Array, normalization_table: bytes = WHITESPACE_TABLE
) -> Ragged:
    """Hash the words of each text, preserving word order."""
    joined = b" ".join(
        [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
    ).translate(normalization_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(run_start_mask(in_word))[1:]
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.view(np.uint64)
        excess_bits = 64 - 8 * np.minimum(remaining_bytes, 8)
        return splitmix64(
            (uint64_view[positions] << excess_bits) + remaining_bytes * _GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, num_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return Ragged(
        hashes,
        np.searchsorted(starts, lengths_to_offsets(Ragged.of_bytes(texts).lengths + 1)),
    )


def compute_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = hash_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    combined = sum(
        padded[i : i - width] * multiplier
        for i, multiplier in enumerate(odd_multipliers(width))
    )
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged(
        splitmix64(combined[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
    for hashes in shingles:
        hashes.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(distinct_mask)
