"""Hashed character n-gram counts of byte arrays, the basis of small character language models."""

from __future__ import annotations

import numpy as np

# Cells of the count table of each n-gram length.
CELLS = 1 << 16


def gram_cells(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Table cell of the ``length`` bytes that end at each position.

    ``bounds`` are the starts and the end of the texts in ``data``; what comes before a text
    counts as spaces, so neighbours never change a text's cells.
    """
    code = np.zeros(len(data), dtype=np.uint64)
    for back in range(length):
        before = np.full(len(data), 32, dtype=np.uint64)
        before[back:] = data[: len(data) - back]
        for k in range(back):
            at = bounds[:-1] + k
            before[at[at < len(data)]] = 32
        code = code * np.uint64(0x100000001B3) + before + np.uint64(1)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
