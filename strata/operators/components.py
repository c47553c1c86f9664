"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


LINKS = 1 << 20         # links that one task joins up at a time


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an undirected graph with the smallest node that it reaches.

    ``links`` holds pairs of numbers, texts or other plain ids of one type; order, repeats and self-links do not matter, links with a null end
    are ignored. Returns ``node, component``, one row per node that has a link to another node.

    Every task first joins up its own links, of which it takes a bounded number at a time. Where one task can't hold all, two more
    steps follow, until the links stop changing: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Stars form in a number of passes that grows with
    the logarithm of a component's size. Minima combine on the map side and the joins carry two ids
    a row, so a component of any size is spread over many tasks.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct())
    edges = materialize(edges, "links")
    known = _fingerprint(edges)
    while True:
        tasks = -(-known[0] // LINKS)
        edges = materialize(edges.coalesce(max(tasks, 1)).mapInArrow(_stars(LINKS), edges.schema), "links")
        if tasks <= 1:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.where("u > v").unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = _fingerprint(edges)
        if now == known:
            break
        known = now
    ends = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _stars(most: int):
    """Links each node of up to ``most`` links with the smallest one that these reach."""
    def joined(links: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes = pa.chunked_array([*links["u"].chunks, *links["v"].chunks]).unique()
        nodes = nodes.take(pc.array_sort_indices(nodes))
        u, v = (pc.index_in(links[c], nodes).to_numpy() for c in "uv")
        label = np.arange(len(nodes))
        while len(apart := np.flatnonzero(label[u] != label[v])):
            x, y = label[u[apart]], label[v[apart]]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
        held = np.flatnonzero(label != np.arange(len(nodes)))
        yield from pa.table([nodes.take(pa.array(held)), nodes.take(pa.array(label[held]))], ["u", "v"]).to_batches(10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            while rows + batch.num_rows > most:
                yield from joined(pa.Table.from_batches([*waiting, batch.slice(0, most - rows)]))
                waiting, batch, rows = [], batch.slice(most - rows), 0
            waiting.append(batch)
            rows += batch.num_rows
        if rows:
            yield from joined(pa.Table.from_batches(waiting))
    return run


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u") % 1_000_003)).first())
