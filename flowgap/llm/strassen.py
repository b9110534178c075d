"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

# Tiles with a side of this length or less are multiplied directly.
DIRECT = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices of any shape.

    Only additions, subtractions and products of integers are used, so an entry is exact whenever it fits
    into 64 bits itself, even where a sum on the way does not.
    """
    halvings = max(-(-min(*a.shape, b.shape[1]) // DIRECT) - 1, 0).bit_length()
    unit = 1 << halvings
    rows, inner, columns = (-(-size // unit) * unit for size in (*a.shape, b.shape[1]))
    return _product(_padded(a, rows, inner), _padded(b, inner, columns), halvings)[: a.shape[0], : b.shape[1]]


def _padded(a: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """``a`` with zeros added below and to the right."""
    if a.shape == (rows, columns):
        return a
    padded = np.zeros((rows, columns), np.int64, order="F" if a.flags.f_contiguous else "C")
    padded[: a.shape[0], : a.shape[1]] = a
    return padded


def _product(a: np.ndarray, b: np.ndarray, halvings: int) -> np.ndarray:
    if not halvings:
        return a @ b
    (a11, a12), (a21, a22) = _quarters(a)
    (b11, b12), (b21, b22) = _quarters(b)
    result = np.empty((a.shape[0], b.shape[1]), np.int64)
    (c11, c12), (c21, c22) = _quarters(result)
    # Seven products instead of eight; each is added where it belongs before the next one is made.
    both = _product(a11 + a22, b11 + b22, halvings - 1)
    c11[:], c22[:] = both, both
    left = _product(a21 + a22, b11, halvings - 1)
    c21[:] = left
    c22 -= left
    right = _product(a11, b12 - b22, halvings - 1)
    c12[:] = right
    c22 += right
    low = _product(a22, b21 - b11, halvings - 1)
    c11 += low
    c21 += low
    top = _product(a11 + a12, b22, halvings - 1)
    c11 -= top
    c12 += top
    c22 += _product(a21 - a11, b11 + b12, halvings - 1)
    c11 += _product(a12 - a22, b21 + b22, halvings - 1)
    return result


def _quarters(a: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    row, column = a.shape[0] // 2, a.shape[1] // 2
    return (a[:row, :column], a[:row, column:]), (a[row:, :column], a[row:, column:])
