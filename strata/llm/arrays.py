"""Sums of fixed-size numpy arrays over all partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame


def sum_arrays(rows: DataFrame, part: Callable[[Iterator], np.ndarray], depth: int = 3, add: np.ufunc = np.add) -> np.ndarray:
    """Add up the array that ``part`` makes of each partition's rows, or combine them by ``add``. The array's size must not
    depend on the data. Executors combine the arrays in ``depth`` levels, so that the driver receives
    only a few of them however many partitions there are."""
    parts = rows.rdd
    if not parts.getNumPartitions():
        return part(iter(()))
    return parts.mapPartitions(lambda it: [part(it)]).treeReduce(add, depth)
