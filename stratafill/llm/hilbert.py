"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below ``2 ** bits``. The index must fit in 63 bits."""
    axes = coords.T.astype(np.int64, order="C")
    # Starting from the most significant bit, invert or swap the lower bits to match their sub-cube's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= low_mask * is_bit_set | swap_mask
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
