"""Word shingle sets, MinHash values and b-bit MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from instep.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    find_run_starts,
    mix64,
)
from instep.llm.texts import PackedTexts

SHINGLE_WORDS = 5


def compute_shingle_sets(
    column: pa.Array, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    ASCII case is ignored. A text under ``size`` words has one shingle, or none if it has no words.
    """
    words, offsets = PackedTexts.utf8(pc.ascii_lower(column)).word_hashes()
    counts = np.diff(offsets)
    # Zero-pad each text so that short texts still form a full shingle.
    starts = offsets[:-1] + size * np.arange(len(counts))
    padded = np.zeros(len(words) + size * (len(counts) + 1), np.uint64)
    padded[ranges(starts, counts)] = words
    hashes = np.zeros(len(padded) - size, np.uint64)
    for i in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[i : i + len(hashes)]
    counts = np.maximum(counts - size + 1, counts > 0)
    hashes = mix64(hashes[ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_idx = find_run_starts(hashes, lengths_to_row_indices(counts))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return a row of ``num_perm`` MinHash values per set, one for each 32-bit permutation."""
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_idx]
    values = shingles.astype(np.uint32)
    seeds = mix64(np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN_RATIO_64).view(
        np.uint32
    )
    minima = np.empty((num_perm, len(nonempty_idx)), np.uint32)
    permuted = np.empty_like(values)
    for row, xor_mask, multiplier in zip(
        minima, seeds[::2], seeds[1::2] | np.uint32(1)
    ):
        np.bitwise_xor(values, xor_mask, out=permuted)
        permuted *= multiplier
        np.minimum.reduceat(permuted, starts, out=row)
    minhashes = np.zeros((len(offsets) - 1, num_perm), np.uint32)
    minhashes[nonempty_idx] = minima.T
    return minhashes


def pack_low_bits(minhashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Pack the low bit planes of MinHash values into uint64 signatures shaped (sets, bits, words).

    Values are rehashed first because a product's low bits barely depend on the permutation.
    """
    low_bytes = mix64(minhashes.astype(np.uint64)).astype(np.uint8)
    planes = low_bytes[:, None, :] >> np.arange(num_bits, dtype=np.uint8)[:, None] & 1
    return np.packbits(planes, axis=2).view(np.uint64)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from packed signatures, correcting for chance collisions."""
    num_bits, num_words = left.shape[-2:]
    mismatches = np.zeros(
        np.broadcast_shapes(left.shape[:-2], right.shape[:-2]), np.int32
    )
    for word in range(num_words):
        diff_mask = left[..., 0, word] ^ right[..., 0, word]
        for bit in range(1, num_bits):
            diff_mask |= left[..., bit, word] ^ right[..., bit, word]
        mismatches += np.bitwise_count(diff_mask)
    return 1 - mismatches / (64 * num_words * (1 - 0.5**num_bits))
