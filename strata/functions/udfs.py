"""The user-defined function surface: a vectorized scalar function, a table function and per-partition processing. Built-in expressions are used wherever they exist;
these are for logic callers plug in themselves, and all exchange Arrow batches, not rows.
The Spark function objects are created on first use, once a session exists."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf


def java_string_hash(s: str) -> int:
    """Java's ``String.hashCode`` (UTF-16 code units, 32-bit wrap-around)."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h & 0x80000000 else h


def _times_wrapped(values: pd.Series, factor: pd.Series) -> pd.Series:
    out = [None if v is None else ((java_string_hash(v) * int(f) + (1 << 31)) % (1 << 32)) - (1 << 31)
           for v, f in zip(values, factor)]
    return pd.Series(out, dtype="Int64")


class SplitWords:
    """Table function: one row per word of a text with its length (``LATERAL split_words(...)``)."""

    def eval(self, text: str | None, sep: str = " "):
        if text is None:
            return
        for w in text.split(sep):
            if w:
                yield w, len(w)


@cache
def _functions() -> dict:
    return {
        "string_hash": pandas_udf(_times_wrapped, "long"),
        "split_words": udtf(SplitWords, returnType="word string, length int"),
    }


def string_hash(col: str | Column, factor: int = 10) -> Column:
    """A string's Java hash code times ``factor``, wrapping at 32 bits (vectorized UDF)."""
    c = F.col(col) if isinstance(col, str) else col
    return _functions()["string_hash"](c, F.lit(factor))


def register(spark: SparkSession) -> None:
    """Make the functions callable from SQL."""
    fns = _functions()
    spark.udf.register("string_hash", fns["string_hash"])
    spark.udtf.register("split_words", fns["split_words"])


def map_partitions(df: DataFrame, fn: Callable, schema: str, setup: Callable[[], object] | None = None) -> DataFrame:
    """Run ``fn`` over each partition's Arrow batches; ``setup`` runs once per partition (open a
    client, load a model) and its result is passed to ``fn`` as a second argument when given."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for b in batches:
            yield fn(b, state) if setup else fn(b)
    return df.mapInPandas(run, schema)
