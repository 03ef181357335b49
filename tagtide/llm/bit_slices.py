"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, 64 at a time.

Fingerprints are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of
fingerprints ``64w`` to ``64w + 63``, one per lane. Distances from one fingerprint to such a block
are also bit-sliced, with one word per counter bit, so a few bitwise operations update all 64.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

LANES = 64
# Number of (fingerprint, block) pairs compared per batch, which bounds memory usage.
COMPARISONS_AT_ONCE = 1 << 15

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = ((padded >> np.uint64(bit)).astype(np.uint8) & 1 for bit in range(64))
    return np.stack(
        [np.packbits(plane, bitorder="little").view("<u8") for plane in bits]
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j`` of same-bucket fingerprints within Hamming distance ``radius``.

    Bucket ``k`` spans ``bounds[k]:bounds[k + 1]``. Pairs are yielded in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    block_counts = (bucket_ends - 1) // LANES - indices // LANES + 1
    offsets = np.cumsum(block_counts) - block_counts
    batch_starts = np.unique(offsets // COMPARISONS_AT_ONCE, return_index=True)[1]
    for start, end in pairwise([*batch_starts, len(indices)]):
        probes = np.repeat(indices[start:end], block_counts[start:end])
        blocks = (
            probes // LANES
            + np.arange(len(probes))
            - (offsets[probes] - offsets[start])
        )
        masks = _lane_mask_from(probes + 1 - blocks * LANES)
        masks &= ~_lane_mask_from(bucket_ends[probes] - blocks * LANES)
        probes, blocks, masks = _filter_lanes_by_radius(
            radius, fingerprints, planes, probes, blocks, masks
        )
        hits = np.flatnonzero(
            np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little")
        )
        yield probes[hits // LANES], blocks[hits // LANES] * LANES + hits % LANES


def _filter_lanes_by_radius(
    radius: int,
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes more than ``radius`` bits from their probe, and drop blocks with no active lanes.

    The counters are biased so they overflow exactly when a distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(masks), _ALL_LANES_MASK * np.uint64(bias >> n & 1))
        for n in range(width)
    ]
    values = fingerprints[probes]
    for bit in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[b][blocks] ^ (values >> b & 1) * _ALL_LANES_MASK
            for b in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once; only the carry propagates to higher bits.
        half_sum = diff_lo ^ diff_hi
        counter_bits[0], carry = counter_bits[0] ^ half_sum, (diff_lo & diff_hi) | (
            counter_bits[0] & half_sum
        )
        for n in range(1, width):
            counter_bits[n], carry = counter_bits[n] ^ carry, counter_bits[n] & carry
        masks = masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(masks)
            state = probes, values, blocks, masks, *counter_bits
            probes, values, blocks, masks, *counter_bits = (
                array[active] for array in state
            )
    return probes, blocks, masks


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES_MASK << np.clip(start_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(start_lane < LANES, shifted, np.uint64(0))
