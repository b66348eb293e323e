"""Hilbert curve indexing: points with nearby indices are always nearby in space."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates in ``[0, 2**bits - 1]``.

    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    if coordinates.shape[1] * bits > 63:
        raise ValueError("dimensions times bits must not exceed 63")
    axes = coordinates.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits

    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level) & 1
    # The interleaved bits are the Gray code of the index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
