"""Bit-sliced Hamming distances between the fingerprints in a bucket, 64 at a time.

Fingerprints are transposed into bit planes: a *block* of 64 becomes 64 words, where word ``b``
holds bit ``b`` of each fingerprint. One bitwise operation then updates 64 distances, one in each
*lane* of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_EARLY_EXIT_INTERVAL = 8


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return, for each fingerprint, the lowest index in its connected component.

    Buckets are contiguous, and ``bucket_ends[i]`` is the exclusive end of the bucket containing
    index ``i``. Two fingerprints in the same bucket share an edge if their Hamming distance is at
    most ``radius``.
    """
    roots = np.arange(len(fingerprints))
    for left, right in _iter_edges(fingerprints, bucket_ends, radius):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _iter_edges(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose fingerprints are within ``radius`` of each other.

    Each iteration compares every fingerprint with the next block of later entries in its bucket.
    """
    planes = _to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    cursors = indices + 1
    while (is_active := cursors < bucket_ends[indices]).any():
        indices = indices[is_active]
        cursors = cursors[is_active]
        blocks = cursors // LANES
        block_ends = (blocks + 1) * LANES
        n_skip_low = (cursors % LANES).astype(np.uint64)
        n_skip_high = np.maximum(block_ends - bucket_ends[indices], 0).astype(np.uint64)
        lane_masks = (_ALL_LANES_MASK << n_skip_low) & (_ALL_LANES_MASK >> n_skip_high)
        probe_idx, lane_masks = _match_within_radius(
            planes, fingerprints[indices], blocks, lane_masks, radius
        )
        match_idx, lane = np.nonzero(unpack_bits(lane_masks))
        yield indices[probe_idx[match_idx]], blocks[probe_idx[match_idx]] * LANES + lane
        cursors = block_ends


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by ``lane_masks``.

    Returns the indices of the probes that have a match, and a mask of the matching lanes for each.

    The distance counters are also bit-sliced, one word per binary digit. They are biased to
    overflow as soon as the distance exceeds ``radius``, which clears that lane from the mask.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full_like(probes, _ALL_LANES_MASK * (bias >> d & 1)) for d in range(n_digits)
    ]
    probe_idx = np.arange(len(probes))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -((probes >> b) & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once, with a single carry into the twos digit.
        parity = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & parity)
        counters[0] ^= parity
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _EARLY_EXIT_INTERVAL == 0:
            active_idx = np.flatnonzero(lane_masks)
            state = (probe_idx, probes, blocks, lane_masks, *counters)
            probe_idx, probes, blocks, lane_masks, *counters = (
                arr[active_idx] for arr in state
            )
            if not active_idx.size:
                break
    return probe_idx, lane_masks


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    byte_view = words.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(byte_view, bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and then by block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )
