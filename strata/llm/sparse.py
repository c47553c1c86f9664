"""Sparse matrices in compressed rows, as far as alignments need them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """A matrix of counts: row i holds ``value[first[i]:first[i + 1]]`` in the columns of the same range."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    def row(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def incidence(row: np.ndarray, column: np.ndarray, height: int, width: int) -> Rows:
    """A matrix with ones at the given places, whose rows are in order."""
    return Rows(np.searchsorted(row, np.arange(height + 1)), column, np.ones(len(column), np.int64), width)


def transposed(m: Rows) -> Rows:
    order = np.argsort(m.column, kind="stable")
    return Rows(np.searchsorted(m.column[order], np.arange(m.width + 1)), m.row()[order], m.value[order], len(m.first) - 1)


def product(a: Rows, b: Rows) -> Rows:
    """a times b, row by row: each row of the result adds up those rows of b that a's row names."""
    size = np.diff(b.first)[a.column]
    total = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(b.first[a.column] - total[:-1], size) + np.arange(total[-1])
    place = np.repeat(a.row(), size) * b.width + b.column[at]
    value = np.repeat(a.value, size) * b.value[at]
    if len(place) and (place[1:] < place[:-1]).any():
        order = np.argsort(place, kind="stable")
        place, value = place[order], value[order]
    fresh = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.zeros(0, np.int64)
    place = place[fresh]
    return Rows(np.searchsorted(place, np.arange(len(a.first)) * b.width), place % max(b.width, 1), np.add.reduceat(value, fresh) if len(fresh) else value, b.width)
