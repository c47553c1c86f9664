"""Approximate nearest neighbours by cosine, on a neighbour graph built by NN-descent.

Neighbours of neighbours are likely neighbours. Starting from vectors that fall on the same side of
random planes, every pass lets the neighbours of each vector meet and improves their lists; the work grows
with the number of vectors, not with its square. A query walks the graph greedily from the vectors it is
linked to. Equal vectors are one node, however many rows hold them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.vectors import matrix, usable
from strata.session import load_table, materialize

DEGREE = 20     # neighbours that a node keeps
TABLES = 12     # sets of random planes for the first lists
CROWD = 2048    # vectors that meet on the same side of all planes, about
PASSES = 2
OFFERS = 8      # closest others that a node is offered where it meets them
BEAM = 160      # best nodes that a search keeps
AHEAD = 40      # nodes whose neighbours it looks at in one step
STEPS = 6


def _pairs(rows: np.ndarray, units: np.ndarray, worst: np.ndarray, most: int) -> dict[str, np.ndarray]:
    """Groups of vectors meet: for each vector the ``most`` closest others of its group that beat its worst neighbour so
    far. ``rows`` and ``worst`` are groups by members, a row of -1 is an empty place; ``units`` has the components as well."""
    near = units @ units.transpose(0, 2, 1)
    near[np.broadcast_to((rows < 0)[:, None, :], near.shape)] = -np.inf
    near[:, np.arange(rows.shape[1]), np.arange(rows.shape[1])] = -np.inf
    most = min(most, rows.shape[1] - 1)
    best = np.argpartition(-near, max(most - 1, 0), axis=2)[:, :, :most]
    value = np.take_along_axis(near, best, 2)
    good = (value > worst[:, :, None]) & (rows >= 0)[:, :, None]
    group, member, _ = np.nonzero(good)
    return {"node": rows[group, member], "other": rows[group, best[good]], "near": value[good].astype(np.float64)}


def _unpack(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width)


def _crowd(table: pa.Table) -> pa.Table:
    rows = np.asarray(table.column("place_of"))
    units = _unpack(table.column("unit"), len(table.column("unit")[0].as_py()) // 4)
    found = _pairs(np.arange(len(rows))[None], units[None], np.full((1, len(rows)), -2.0), DEGREE)
    return pa.table({"node": rows[found["node"]], "other": rows[found["other"]], "near": found["near"]})


def _meet(batches):
    """The same for the few members that each row of a batch lists."""
    for batch in batches:
        for begin in range(0, len(batch), 256):
            members = batch.column("members").slice(begin, 256)
            size, flat = np.diff(np.asarray(members.offsets)), members.flatten()
            if not len(flat):
                continue
            units = _unpack(flat.field("unit"), len(flat.field("unit")[0].as_py()) // 4)
            spot = np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
            index, worst = np.full((len(size), size.max()), -1), np.zeros((len(size), size.max()))
            vectors = np.zeros((*index.shape, units.shape[1]), np.float32)
            index[spot], worst[spot], vectors[spot] = np.arange(len(flat)), np.asarray(flat.field("worst")), units
            found, ids = _pairs(index, vectors, worst, OFFERS), np.asarray(flat.field("node"))
            yield pa.RecordBatch.from_pydict({"node": ids[found["node"]], "other": ids[found["other"]], "near": found["near"]})


def _closest(links: DataFrame) -> DataFrame:
    """The best DEGREE links of each node."""
    links = links.groupBy("node", "other").agg(F.max("near").alias("near"))
    place = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    return links.withColumn("place", F.row_number().over(place)).where(F.col("place") <= DEGREE)


def neighbour_graph(nodes: DataFrame, passes: int = PASSES, seed: int = 7) -> DataFrame:
    """Links ``node, other, near, place`` from each node to its closest others, best first.

    ``nodes`` has distinct ``node`` ids and ``unit``: vectors of length one and equal width, as bytes of 32-bit floats.
    """
    width, count = nodes.agg(F.max(F.length("unit")), F.count("*")).first()
    bits = max(0, round(np.log2(max(count, 2) / CROWD)))
    planes = np.random.default_rng(seed).normal(size=(TABLES, (width or 4) // 4, bits)).astype(np.float32)

    def sides(batches):
        for batch in batches:
            if len(batch):
                units = _unpack(batch.column("unit"), planes.shape[1])
                for table in range(TABLES):
                    side = (units @ planes[table] > 0) @ (1 << np.arange(bits)) * TABLES + table
                    yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("unit"), pa.array(side)], ["node", "unit", "side"])

    # A crowded side is split at random, differently in each table, so that no task compares more than a few times CROWD vectors.
    met = materialize(nodes.mapInArrow(sides, "node long, unit binary, side long"), "sides")
    crowds = met.groupBy("side").agg(F.ceil(F.count("*") / (1.5 * CROWD)).alias("parts"))
    met = met.join(crowds, "side").withColumn("part", F.pmod(F.xxhash64("node", "side"), F.col("parts")))
    link = "node long, other long, near double"
    graph = materialize(_closest(met.withColumnRenamed("node", "place_of").groupBy("side", "part").applyInArrow(_crowd, link)), "graph")
    for _ in range(passes):
        # At each node, those it links to and some that link to it meet.
        back = graph.select(F.col("other").alias("at"), "node", F.row_number().over(
            Window.partitionBy("other").orderBy(F.desc("near"), "node")).alias("place")).where(F.col("place") <= DEGREE)
        meet = graph.select(F.col("node").alias("at"), F.col("other").alias("node")).unionByName(back.drop("place")).distinct()
        worst = graph.groupBy("node").agg(F.min("near").alias("worst"), F.count("*").alias("n"))
        carried = nodes.join(worst, "node", "left").select("node", "unit", F.when(F.col("n") >= DEGREE, F.col("worst")).otherwise(-2.0).alias("worst"))
        met = meet.join(carried, "node").groupBy("at").agg(F.collect_list(F.struct("node", "unit", "worst")).alias("members"))
        found = met.select("members").mapInArrow(_meet, link)
        graph = materialize(_closest(graph.select("node", "other", "near").unionByName(found)), "graph")
    return graph


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Walk the graph from each query's own node and return the best nodes: ``query, node, near``.

    Every step looks at the neighbours of the closest nodes not looked at yet, and keeps the BEAM best nodes
    seen; it ends when the closest have all been looked at.
    """
    # A node keeps its own links, and of those that lead to it the nearest.
    own = graph.select("node", "other", F.lit(0).alias("back"), (-F.col("near")).alias("far"))
    back = graph.where(F.col("place") <= DEGREE // 2).select(F.col("other").alias("node"), F.col("node").alias("other"), F.lit(1).alias("back"), (-F.col("near")).alias("far"))
    edges = own.unionByName(back).groupBy("node", "other").agg(F.min(F.struct("back", "far")).alias("order"))
    hot = Window.partitionBy("node").orderBy("order", "other")
    edges = materialize(edges.withColumn("n", F.row_number().over(hot)).where(F.col("n") <= 2 * DEGREE).select("node", "other"), "edges")
    asked = materialize(queries.join(nodes, "node").select(F.col("node").alias("query"), F.col("unit").alias("asked")), "asked")

    def score(batches):
        for batch in batches:
            if len(batch):
                wide = len(batch.column("unit")[0].as_py()) // 4
                near = np.einsum("ij,ij->i", _unpack(batch.column("unit"), wide), _unpack(batch.column("asked"), wide))
                yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(near.astype(np.float64))], ["query", "node", "near"])

    beam = asked.select("query", F.col("query").alias("node"), F.lit(2.0).alias("near"), F.lit(False).alias("done"))
    for _ in range(STEPS):
        place = F.row_number().over(Window.partitionBy("query", "done").orderBy(F.desc("near"), "node"))
        beam = beam.withColumn("next", ~F.col("done") & (place <= AHEAD))
        fresh = (beam.where("next").join(edges, "node").select("query", F.col("other").alias("node")).distinct()
                 .join(beam.select("query", "node"), ["query", "node"], "anti"))
        fresh = fresh.join(nodes, "node").join(asked, "query").select("query", "node", "unit", "asked")
        fresh = fresh.mapInArrow(score, "query long, node long, near double").withColumn("done", F.lit(False))
        beam = beam.select("query", "node", "near", (F.col("done") | F.col("next")).alias("done")).unionByName(fresh)
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "node"))
        beam = materialize(beam.withColumn("best", best).where(F.col("best") <= BEAM).drop("best"), "beam")
        if beam.where("not done").isEmpty():
            break
    return beam.select("query", "node", "near")


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine found for every row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    Scores are worked out in double precision on the original vectors; ties go to the smaller id. A row is no candidate for
    itself. Rows with a null id or a vector that is null, empty, zero or holds null or non-finite components take no part; all
    others must have the same length. A repeated id counts as one row. With at most ``k`` candidates all are returned.
    """
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                    F.transform(F.col(vector_col), lambda x: x.cast("double")).alias("vector")))
    rows = rows.withColumn("length", length(F.col("vector"))).where("length > 0").dropDuplicates(["id"])
    # Rows with equal vectors share a node, named by the smallest id; it keeps as many ids as a result can need.
    rows = materialize(rows.withColumn("digest", F.xxhash64("vector")).withColumn("other_digest", F.hash("vector")), "vectors")
    digest = ["digest", "other_digest"]
    place = F.row_number().over(Window.partitionBy(*digest).orderBy("id"))
    kept = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    named = kept.groupBy(*digest).agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"),
                                      F.first("vector").alias("vector"), F.first("length").alias("length"))

    def halves(batches):
        for batch in batches:
            if len(batch):
                v = matrix(batch.column("vector"))
                unit = (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([u.tobytes() for u in unit], pa.binary())], ["node", "unit"])

    named = materialize(named, "distinct-vectors")
    nodes = materialize(named.select("node", "vector").mapInArrow(halves, "node long, unit binary"), "units")
    asking = rows.where("asks").select("id", *digest).join(named.select("node", *digest), digest).select(F.col("id").alias("query_id"), "node")
    asking = materialize(asking, "queries")
    found = search(neighbour_graph(nodes), nodes, asking.select("node").distinct())
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "node"))
    found = found.withColumn("place", place).where(F.col("place") <= 4 * k)
    side = lambda name: named.select(F.col("node").alias(name), F.col("vector").alias(f"{name}_vector"), F.col("length").alias(f"{name}_length"), F.col("ids").alias(f"{name}_ids"))
    product = F.aggregate(F.zip_with("query_vector", "other_vector", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    exact = (found.select("query", F.col("node").alias("other")).join(side("query").drop("query_ids"), "query").join(side("other"), "other")
             .select("query", F.explode("other_ids").alias("vec_id"), (product / (F.col("query_length") * F.col("other_length"))).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    exact = exact.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.join(exact, asking.node == exact["query"]).where("vec_id != query_id").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine for every fiftieth one."""
    return nearest(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
