"""Keyed permutation of an integer range of any size, without a lookup table.

A Feistel network permutes integers of an even bit width. Out-of-range outputs are fed back through
the network, a technique known as cycle-walking (Black and Rogaway, 2002). The network's domain is
less than four times the range size, so this takes fewer than four iterations on average.
"""

import numpy as np

from lodgewind.llm.arrays import mix64
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

LAYERS = 8


def permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the keyed permutation of [0, size), or its inverse, to each index."""
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    half_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = mix64(
        mix64(np.full(LAYERS, key % 2**64, np.uint64))
        + np.arange(1, LAYERS + 1, dtype="u8")
    )

    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & half_mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & half_mask)
        # Swap the halves at the end so that reversing the round keys inverts the network.
        result[pending] = right << half_bits | left
        pending = pending[result[pending] >= size]
    return result.view(np.int64)
