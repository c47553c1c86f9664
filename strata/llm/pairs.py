"""Texts of candidate pairs, moving only those that occur in a pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import sum_arrays

FILTER_BITS = 1 << 23   # a filter of fixed size: with very many pairs it lets more texts pass, never fewer


def needed_texts(rows: DataFrame, texts: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``texts``, which has ``key, text``, whose key occurs in one of the non-null long columns ``keys`` of ``rows``, and a few others."""
    def marks(rows) -> np.ndarray:
        bits = np.zeros(FILTER_BITS, bool)
        for row in rows:
            bits[[key % FILTER_BITS for key in row]] = True
        return np.packbits(bits)

    wanted = rows.sparkSession.sparkContext.broadcast(sum_arrays(rows.select(*keys), marks, add=np.bitwise_or))

    def needed(batches):
        for batch in batches:
            spot = np.asarray(batch.column("key")) % FILTER_BITS
            yield batch.filter(pa.array((wanted.value[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8)) & 1 == 1))

    return texts.mapInArrow(needed, "key long, text string")


def with_texts(pairs: DataFrame, texts: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Add ``text_a`` and ``text_b`` to pairs of non-null long keys; ``texts`` has ``key, text``. A key with several texts gives a
    row for each."""
    found = needed_texts(pairs, texts, a, b)
    side = lambda key, name: found.select(F.col("key").alias(key), F.col("text").alias(name))
    return pairs.join(side(a, "text_a"), a).join(side(b, "text_b"), b)
