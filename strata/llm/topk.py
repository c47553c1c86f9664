"""Exact top-k inner products by a uniform threshold in three phases.

The components of the vectors fall into segments; within a block of candidates each segment ranks them by its
part of the score. First, the best of every segment's list get their whole score, and the k-th best over all
blocks is a safe cutoff. Second, a candidate that reaches the cutoff must reach an equal share of it in one
segment at least; every block collects those entries. Third, only they are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.vectors import matrix, usable
from strata.session import load_table, materialize

SEGMENTS = 4
BLOCK = 8192    # rows of candidates, and of queries, that meet in one task, about
CHUNK = 256     # queries scored at once


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    Components x count as floor(scale * x), so scores are whole numbers. Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id. A row is no candidate for itself; a repeated row is one for its copies. Rows with a null id or a vector that is null, empty or holds null or non-finite
    components take no part, and vectors of different lengths don't meet. With fewer than ``k`` candidates all are returned.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("vector")))
    rows = materialize(rows.withColumn("width", F.size("vector")), "whole-vectors")
    count, asking = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0))).first()
    right, left = max(1, -(-count // BLOCK)), max(1, -(-asking // BLOCK))
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select(*(F.col(c).alias(f"its_{c}") for c in ("row", "id", "vector")), F.col("width").alias("wide"),
                             own(right).alias("right_block"), every(left).alias("left_block"))

    def cells(queries: DataFrame):
        queries = queries.select("row", "id", "vector", "cutoff", "width", own(left).alias("left"), every(right).alias("right"))
        return queries.groupBy("width", "left", "right").cogroup(candidates.groupBy("wide", "left_block", "right_block"))

    queries = rows.where("asks").withColumn("cutoff", F.lit(float("-inf")))
    lists = cells(queries).applyInArrow(_score_lists(k), "row long, score double")
    place = Window.partitionBy("row").orderBy(F.desc("score"))
    cutoff = lists.withColumn("place", F.row_number().over(place)).where(F.col("place") == k).select("row", F.col("score").alias("cutoff"))
    cutoff = materialize(cutoff, "cutoffs")
    queries = queries.drop("cutoff").join(cutoff, "row", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    best = cells(queries).applyInArrow(_resolve(k), "row long, query_id long, vec_id long, score long")
    place = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _parts(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Each segment's part of the scores, queries by candidates."""
    cuts = np.linspace(0, queries.shape[1], min(SEGMENTS, queries.shape[1]) + 1).astype(int)
    return [queries[:, a:b] @ candidates[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]


def _chunks(asked: pa.Table, there: pa.Table):
    """Chunks of queries with their parts of the scores; a query's own row is put below all others."""
    if not len(asked) or not len(there):
        return
    queries, candidates = matrix(asked.column("vector")), matrix(there.column("its_vector"))
    rows, own = np.asarray(there.column("its_row")), np.asarray(asked.column("row"))
    for begin in range(0, len(queries), CHUNK):
        some = slice(begin, begin + CHUNK)
        parts = _parts(queries[some], candidates)
        itself = own[some, None] == rows[None]
        for part in parts:
            part[itself] = -np.inf
        yield some, parts


def _score_lists(k: int):
    def run(asked: pa.Table, there: pa.Table) -> pa.Table:
        rows, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for some, parts in _chunks(asked, there):
            most = min(k, len(there))
            listed = np.concatenate([np.argpartition(-part, most - 1, axis=1)[:, :most] for part in parts], axis=1)
            listed.sort(axis=1)
            total = sum(np.take_along_axis(part, listed, 1) for part in parts)
            total[:, 1:][listed[:, 1:] == listed[:, :-1]] = -np.inf  # in several lists
            total = -np.sort(-total, axis=1)[:, :k]
            row = np.repeat(np.asarray(asked.column("row"))[some], total.shape[1])
            real = np.isfinite(total.ravel())
            rows.append(row[real])
            scores.append(total.ravel()[real])
        return pa.table({"row": np.concatenate(rows), "score": np.concatenate(scores)})
    return run


def _resolve(k: int):
    def run(asked: pa.Table, there: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        ids = np.asarray(there.column("its_id"))
        for some, parts in _chunks(asked, there):
            cutoff = np.asarray(asked.column("cutoff"))[some, None]
            enough = np.logical_or.reduce([part >= cutoff / len(parts) for part in parts]) & np.isfinite(parts[0])
            query, entry = np.nonzero(enough)
            total = sum(part[query, entry] for part in parts)
            good = total >= cutoff[query, 0]
            query, entry, total = query[good], entry[good], total[good]
            order = np.lexsort((ids[entry], -total, query))
            query, entry, total = query[order], entry[order], total[order]
            first = np.searchsorted(query, query)
            keep = np.arange(len(query)) - first < k
            query, entry, total = query[keep], entry[keep], total[keep]
            out.append(np.stack([np.asarray(asked.column("row"))[some][query], np.asarray(asked.column("id"))[some][query], ids[entry], total.astype(np.int64)]))
        return pa.table(dict(zip(["row", "query_id", "vec_id", "score"], np.concatenate(out, axis=1))))
    return run


def closest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding."""
    return top_k(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
