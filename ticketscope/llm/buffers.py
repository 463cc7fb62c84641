"""Texts as the UTF-8 buffers that Arrow hands over, so NumPy works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20  # texts that are worked on together; a longer text is a piece of its own


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, edges): consecutive texts, their bytes end to end, and where each begins and ends.

    Null texts count as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(edges, edges[row] + most, "right")) - 1)
        yield slice(row, end), data[edges[row] : edges[end]], edges[row : end + 1] - edges[row]
        row = end


def spaced_punctuation(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with spaces in place of curly quotes, long dashes and the like (U+2010 to U+203F)."""
    at = np.flatnonzero(data[:-2] == 0xE2)
    at = at[(data[at + 1] == 0x80) & (data[at + 2] >= 0x90)]
    if len(at):
        data = data.copy()
        data[(at[:, None] + np.arange(3)).ravel()] = 32
    return data


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of `values` between each pair of consecutive edges, 0 where there are none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[edges[1:]] - total[edges[:-1]]
