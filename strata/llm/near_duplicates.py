"""Documents whose sets of word n-grams are nearly equal, found with adaptive multi-match prefixes.

All documents order their shingles alike, rare ones first. Two documents that reach the similarity
must share a shingle within the first few of each: the prefix. A document whose prefix would meet many
others takes a longer one, and then correspondingly more shared shingles are asked for before its pairs
are verified on the texts.

Groups of copies never become all their pairs. Texts with equal sets count as one. In every bucket of
documents that share a prefix shingle each is first compared with its centre, the one that has the fewest shingles of its own; only
documents that are still unconnected after that are paired with one another, once for each centre
that they have in common, where a few bits of their sets leave it possible that they link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.llm.arrays import sum_arrays
from strata.operators.components import connected_components
from strata.llm.pairs import with_texts
from strata.session import load_table, materialize

SKETCH = 1 << 20        # counters of the shingle frequency sketch
BUCKET = 256            # documents of a frequent shingle that meet in one bucket, about
LONGER = (1, 2, 4, 8, 16)   # shared shingles that a prefix may ask for, each one more makes it one longer
MET = 0.3               # other documents that a rare shingle is taken to meet, on average
WORK = 10               # verifying a pair costs as much as so many more entries
PARITY = 8              # 64-bit words of a set's parity bits


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, size: int = w.SHINGLE) -> DataFrame:
    """Group documents by links between near duplicates.

    Two documents link when 100 * |shared shingles| >= percent * |shingles of either|, over their sets of
    ``size``-word shingles. Returns one row per input row: ``id, n_shingles, component`` where component is
    the smallest id reachable by links. A null, empty or blank text has no shingles and links with
    nothing; a text of fewer words is one shingle. Repeated rows are linked copies. A null id
    takes part, and is its component's label only where no member has an id. An empty table gives an
    empty result. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = materialize(docs.mapInArrow(_sets(size), "id long, n long, key long, parity array<long>, load binary"), "shingle-sets")
    sets = scanned.where("load is null").drop("load")
    rows = sets.select("id", "n", "key")
    heat = frequency_excess(scanned.where("load is not null").select("load"))
    tokens = docs.mapInArrow(_prefixes(docs.sparkSession.sparkContext.broadcast(heat), percent, size),
                             "token long, salt int, key long, need int, n int")
    # A set that several tasks have seen came several times. Buckets of one document and one salt link nothing.
    bucket = Window.partitionBy("token", "salt")
    tokens = tokens.repartition("token", "salt").distinct()
    met = tokens.select("*", F.min("key").over(bucket).alias("low"), F.max("key").over(bucket).alias("high"))
    met = materialize(met.where("low != high or salt >= 0").drop("low", "high"), "shared-shingles")
    # Prefix shingles that no other set has can't be shared: the others are the most that a set shares with any other.
    most = (met.groupBy("key").agg(F.count("*").alias("met"), F.first("n").alias("n"), F.first("need").alias("need"))
            .select("key", F.expr(f"(n * {percent} + 99) div 100 - need + met").alias("most"), "n").where(f"100 * most >= {percent} * n").drop("n"))
    shared = met.join(most, "key")
    # Every bucket's members with its most central one, which has the fewest shingles of its own.
    centre = F.struct((F.col("n") - F.col("most")).alias("own"), "key", "n", "most")
    shared = materialize(shared.select("*", F.min(centre).over(bucket).alias("pivot")), "shared-shingles")
    heads = shared.where("salt >= 0").select("token", "pivot").distinct()
    least = heads.groupBy("token").agg(F.min("pivot").alias("least"))
    can_link = lambda a, b: f"{100 + percent} * least({a}most, {b}most) >= {percent} * ({a}n + {b}n)"
    first = (shared.where(can_link("", "pivot.")).select(F.col("key").alias("a"), F.col("pivot.key").alias("b"), "need")
             .unionByName(heads.join(least, "token").where(can_link("pivot.", "least.")).select(F.col("pivot.key").alias("a"), F.col("least.key").alias("b"), F.lit(1).alias("need")))
             .where("a != b").groupBy("a", "b").agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need").select("a", "b"))
    classes = sets.where("n > 0").groupBy("key").agg(F.min(F.struct(F.col("id").isNull(), "id")).alias("x"), F.min("n").alias("n"), F.min("parity").alias("parity"))
    classes = materialize(classes.select("key", F.col("x.id").alias("id"), "n", "parity"), "shingle-classes")
    links = materialize(_verified(first, classes, docs, percent, size), "near-links")

    # Pairs that share a prefix shingle and are not yet connected. Near copies share very many of them, mostly in buckets with the same
    # centre, so they meet once for each centre.
    centres = (shared.join(least, "token", "left").select(F.coalesce("least.key", "pivot.key").alias("centre"), "key", "n", "most").distinct())
    group = connected_components(links)
    open_ = centres.join(group, centres.key == group.node, "left").select("centre", "key", "n", "most", F.coalesce("component", "key").alias("component"))
    mixed = (open_.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("centre"))
    open_ = materialize(open_.join(mixed, "centre").join(classes.select("key", "parity"), "key"), "open-sets")
    left, right = (open_.select("centre", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "most", "parity", "component"))) for side in "ab")
    can_link = f"{100 + percent} * least(most_a, most_b) >= {percent} * (n_a + n_b) and {_near(percent)}"
    rest = (left.join(right, "centre").where(f"key_a < key_b and component_a != component_b and {can_link}")
            .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())
    rest = rest.join(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), ["a", "b"], "anti")
    more = materialize(_verified(rest, classes, docs, percent, size), "near-links")
    group = materialize(connected_components(links.unionByName(more)), "near-groups")

    grouped = classes.join(group, classes.key == group.node, "left").select("key", "id", F.coalesce("component", "key").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("smallest"))
    label = grouped.join(smallest, "component").select("key", "smallest")
    return (rows.join(label, "key", "left")
            .select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component")))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, the same for equal sets whatever the order."""
    return w.mix(_sums(w.mix(values ^ np.uint64(0x5851F42D4C957F2D)), first)).view(np.int64)


def _parity(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its shingles falls on each of a few hundred bits. Sets differ in at least as
    many shingles as their parities in bits, which rules out most pairs without their texts."""
    bits = PARITY * 64
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    odd = np.bincount(owner * bits + (values >> np.uint64(40)).astype(np.int64) % bits, minlength=(len(first) - 1) * bits) & 1
    packed = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(packed) + 1, PARITY, dtype=np.int32)), pa.array(packed))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load, names = np.zeros(SKETCH, np.int32), ["id", "n", "key", "parity", "load"]
        for batch in batches:
            for block in w.blocks(batch):
                values, first = w.shingle_sets(block.column("text"), size)
                load += np.bincount(values & np.uint64(SKETCH - 1), minlength=SKETCH).astype(np.int32)
                key = _keys(values, first)
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(first)), pa.array(key), _parity(values, first),
                                                  pa.nulls(len(key), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.nulls(1, pa.list_(pa.int64())), pa.array([load.tobytes()], pa.binary())], names)
    return run


def frequency_excess(loads: DataFrame) -> np.ndarray:
    """Estimated documents beyond the usual that each counter's shingles occur in; 0 for rare shingles."""
    def part(rows) -> np.ndarray:
        total = np.zeros(SKETCH, np.float32)
        for row in rows:
            total += np.frombuffer(row.load, np.int32)
        return total

    total = sum_arrays(loads, part)
    usual = np.median(total)
    return np.where(total > usual + 4 * np.sqrt(usual) + 4, total - usual, 0).astype(np.float32)


def frequency_ranks(excess: np.ndarray) -> np.ndarray:
    """Leading bits for each counter's shingles: zero for rare ones, more the more frequent they are."""
    return np.where(excess > 0, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint64) << np.uint64(57)


def in_order(values: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Shingle hashes as numbers whose order is that of all documents: rare ones first, then by hash."""
    return (values >> np.uint64(7)) | rank[values & np.uint64(SKETCH - 1)]


def _prefixes(heat, percent: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        excess = heat.value
        rank = frequency_ranks(excess)
        for batch in batches:
            for block in w.blocks(batch):
                values, first = w.shingle_sets(block.column("text"), size)
                key = _keys(values, first)
                fresh = [i for i, (k, n) in enumerate(zip(key.tolist(), np.diff(first).tolist()))
                         if n and not (k in seen or seen.add(k))]
                values = in_order(values, rank)
                spots = values  # the order that all documents share: rare first, then by hash
                for i in fresh:
                    spots[first[i]:first[i + 1]].sort()
                # The order's leading bits give the excess back, so that equal shingles agree on their salts.
                about = np.where(spots >> np.uint64(57) > 0, np.exp2((spots >> np.uint64(57)).astype(np.float64)), 0)
                total = np.concatenate([[0], np.cumsum(about + MET)])
                i = np.asarray(fresh, np.int64)
                n = first[i + 1] - first[i]
                least = (n * percent + 99) // 100
                cost = [WORK * (total[first[i] + np.minimum(n, n - least + more)] - total[first[i]]) / more + more for more in LONGER]
                need = np.minimum(np.array(LONGER)[np.argmin(cost, axis=0)], least) if len(i) else n
                length = n - least + need
                at = np.repeat(first[i] - np.concatenate([[0], np.cumsum(length)[:-1]]) if len(i) else i, length) + np.arange(length.sum())
                owner = np.repeat(key[i], length)
                salts = (about[at] / BUCKET).astype(np.int64)
                salt = np.where(salts > 1, (w.mix(owner.view(np.uint64)) % np.maximum(salts, 1).astype(np.uint64)).astype(np.int64), -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spots[at].view(np.int64)), pa.array(salt.astype(np.int32)), pa.array(owner), pa.array(np.repeat(need, length).astype(np.int32)), pa.array(np.repeat(n, length).astype(np.int32))],
                    ["token", "salt", "key", "need", "n"])
    return run


def _near(percent: int) -> str:
    """What sizes and parities say of a pair that links: it differs in at most (100 - percent) / (100 + percent) of both sizes together."""
    differ = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY))
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) and {100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)"


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Those pairs of set keys whose texts reach the similarity. Only texts that occur in a pair are moved."""
    side = lambda s: classes.select(F.col("key").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "parity")))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.where(_near(percent))
    pairs = materialize(pairs.select("a", "b", "id_a", "id_b"), "candidate-pairs")

    filled = pairs.withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("id_a", "id_b")})
    both = with_texts(filled, docs.select(F.coalesce("id", F.lit(-1)).alias("key"), "text"), "id_a", "id_b").select("a", "b", "text_a", "text_b")

    def verify(batches):
        for batch in batches:
            for block in w.blocks(batch, "text_a"):
                sets = [w.shingle_sets(block.column(f"text_{s}"), size) for s in "ab"]
                ids = [np.asarray(block.column(s)) for s in "ab"]
                good = np.logical_and(*(ids[s] == _keys(*sets[s]) for s in (0, 1)))
                for i in np.flatnonzero(good):
                    x, y = (v[f[i]:f[i + 1]] for v, f in sets)
                    shared = np.isin(x, y, assume_unique=True).sum()
                    good[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
                yield pa.RecordBatch.from_arrays([block.column("a"), block.column("b")], ["a", "b"]).filter(pa.array(good))

    return both.mapInArrow(verify, "a long, b long").distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, and every row that has none; repeated rows count as copies."""
    rows = docs.withColumn("_key", F.xxhash64(F.col(id_col), text_col))
    found = near_duplicates(rows.select("_key", text_col), "_key", text_col, percent)
    kept = found.where("id = component").select(F.col("id").alias("_key")).distinct()
    return rows.join(kept, "_key").dropDuplicates(["_key"]).drop("_key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its 5-word shingle set and the smallest id among its near duplicates."""
    found = near_duplicates(load_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
