"""Vectorized, seeded hashes and permutations for integer arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

FEISTEL_ROUNDS = 8


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each seed gives a different bijection."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN_GAMMA % 2**64
    )
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def permute(
    values: np.ndarray,
    size: np.ndarray | int,
    key: np.ndarray | int,
    inverse: bool = False,
) -> np.ndarray:
    """Map values through the pseudorandom permutation of ``[0, size)`` selected by ``key``.

    A Feistel network permutes the smallest domain with an even bit width that covers ``size``.
    Out-of-range results are permuted again (cycle walking), fewer than four times on average.
    There is no lookup table, so any task can map any value. Size and key may vary per value.
    """
    if np.any((values < 0) | (values >= size)):
        raise ValueError("a number lies outside the permuted range")
    sizes = np.broadcast_to(size, values.shape).astype(np.uint64)
    keys = mix64(np.broadcast_to(key, values.shape))
    powers_of_four = np.uint64(1) << np.arange(2, 64, 2, dtype=np.uint64)
    half_bits = (np.searchsorted(powers_of_four, sizes) + 1).astype(np.uint64)
    result = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        result[pending] = _apply_feistel(
            result[pending], half_bits[pending], keys[pending], inverse
        )
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _apply_feistel(
    values: np.ndarray, half_bits: np.ndarray, keys: np.ndarray, inverse: bool
) -> np.ndarray:
    """Apply one Feistel pass to ``half_bits``-bit halves. Reversing the round order inverts it."""
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    left, right = values >> half_bits, values & mask
    for round_index in range(FEISTEL_ROUNDS)[:: -1 if inverse else 1]:
        left, right = right, left ^ (mix64(right ^ keys, round_index) & mask)
    return (right << half_bits) | left
