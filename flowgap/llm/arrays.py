"""Help for functions that run over Arrow batches: vectors as NumPy matrices, and memory given back after each partition."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows of ``width``, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` over the batches of a partition, after which free memory goes back to the system.

    Workers are reused for other tasks. What the allocators keep for later would otherwise add up with the
    needs of whatever runs beside them on the same machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run
