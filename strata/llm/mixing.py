"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often it should occur in the mix. Of all rates that meet the targets, entropy
balancing takes those closest to leaving every word as it is; they are exponentials of a few
multipliers, which Newton's method finds from sums over the documents. Whole copies then replace the
rates, such that each source's words stay at its target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ranking import with_rank
from strata.session import load_table, materialize

WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: Sequence[str | None], weights: Sequence[float] = (5, 2, 1)) -> list[float]:
    """The given weights in turn, for as many sources as there are."""
    return [weights[i % len(weights)] for i in range(len(sources))]


def token_targets(sizes: Sequence[float], weights: Sequence[float], most: float) -> np.ndarray:
    """Share the sum of all sizes by weight. No source gets over ``most`` times its size; what it can't take
    goes to the others by weight, until none is above."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free = np.zeros(len(sizes)), sizes > 0
    while free.any():
        rest = sizes.sum() - out[~free].sum()
        share = np.where(free, rest * weights / weights[free].sum(), 0)
        above = free & (share > most * sizes)
        out = np.where(free, share, out)
        if not above.any():
            break
        out[above] = most * sizes[above]
        free &= ~above
    return out


def balance(cells: DataFrame, targets: dict[str | None, float], steps: int = 50) -> dict[str | None, float]:
    """Multipliers whose exponentials, as rates, make each source's words meet its target.

    Newton's method on the convex dual: each step sums the words under the present rates over all
    documents. ``cells`` has ``source, size, n``. A step is held to one unit, so that it never overshoots far.
    """
    spark, multiplier = cells.sparkSession, dict.fromkeys(targets, 0.0)
    for _ in range(steps):
        now = spark.createDataFrame(list(multiplier.items()), "source string, multiplier double")
        sums = (cells.join(F.broadcast(now), cells.source.eqNullSafe(now.source)).drop(now.source)
                .groupBy("source").agg(F.sum(F.col("size") * F.col("n") * F.exp("multiplier")).alias("words")).collect())
        off = 0.0
        for row in sums:
            if row.words and targets[row.source] > 0:
                step = (targets[row.source] - row.words) / row.words
                multiplier[row.source] += min(1.0, max(-1.0, step))
                off = max(off, abs(step))
        if off < 1e-10:
            break
    return multiplier


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]] = cyclic_weights, most: int = 3,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Copies of each document such that the sources' words come near their targets.

    ``weigh`` gets the sources in code-point order, null last, and gives their weights. Returns one row per input row: ``id, size, source, source_size, target,
    copies, taken``; size counts words, a null or empty text has none and is taken once. No document is copied more than
    ``most`` times. Repeated rows count as often as they occur. Runs over equal rows agree. Sources are few enough to list: one row each reaches the driver.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text_col).alias("digest"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    cells = materialize(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    totals = {r.source: int(r.words) for r in cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    names = sorted((s for s in totals if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in totals)
    targets = dict(zip(names, token_targets([totals[s] for s in names], weigh(names), most).tolist()))
    multiplier = balance(cells, targets)
    facts = docs.sparkSession.createDataFrame(
        [(s, totals[s], targets[s], float(np.exp(multiplier[s]))) for s in names], "source string, source_size long, target double, rate double")

    # Null sources are marked, since a join on them would find nothing.
    marked = lambda df: df.withColumn("key", F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), "source")))
    rates = F.broadcast(marked(facts).drop("source"))

    def whole_copies(cell: pd.DataFrame) -> pd.DataFrame:
        """For each size, longest first, how many documents get one copy more than the others."""
        cell = cell.sort_values("size", ascending=False)
        base, more, owed = [], [], 0.0
        for size, n, rate in zip(cell["size"], cell["n"], cell["rate"]):
            low = min(int(rate + 1e-7), most)
            owed += max(rate - low, 0) * n * size
            extra = min(max(round(owed / size), 0), n) if size and low < most else 0
            owed -= extra * size
            base.append(low if size else 1)
            more.append(extra)
        return cell.assign(base=base, more=more)[["key", "size", "base", "more"]]

    plan = marked(cells).join(rates, "key").select("key", "size", "n", "rate")
    plan = plan.groupBy("key").applyInPandas(whole_copies, "key string, size long, base long, more long")
    ranked = with_rank(marked(rows), ["key", "size"], ["id", "digest"])
    copies = F.col("base") + F.when(F.col("rank") < F.col("more"), 1).otherwise(0)
    return (ranked.join(plan, ["key", "size"]).join(rates, "key")
            .select("id", "size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every row as often as ``mix`` says, which takes the same options."""
    rows = docs.withColumn("_key", F.xxhash64(F.col(id_col), text_col))
    copies = mix(rows, id_col="_key", text_col=text_col, **options).groupBy(F.col("id").alias("_key")).agg(F.sum("copies").alias("_copies"))
    return (rows.join(copies.where("_copies > 0"), "_key").dropDuplicates(["_key"])
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_key", "_copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with sources weighing 5, 2 and 1 in turn."""
    return mix(load_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
