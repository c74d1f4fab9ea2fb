"""Hilbert curve indexing."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``cells``, with ``bits`` bits per coordinate.

    Consecutive indices map to adjacent cells. Dimensions times bits must not exceed 63. Uses the
    algorithm from J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            reflect = (axis & mask) != 0
            swap = np.where(reflect, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(reflect, mask - 1, swap)
            axis ^= swap

    gray_code = np.bitwise_xor.accumulate(axes, axis=0)
    last_axis = gray_code[-1].copy()
    for mask in bit_masks:
        gray_code ^= np.where(last_axis & mask, mask - 1, 0)

    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in gray_code:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys
