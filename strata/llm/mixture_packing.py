"""Training sequences that all hold the sources in the same proportions, by deficit round-robin.

Each source is a queue of tokens. In every round it gets credit for its share of one sequence and sends as many tokens;
a source whose share is too small for a useful piece saves its credit for later rounds. As a queue never
waits for another, the round in which a token leaves follows from its place in the queue alone. So nobody has to
play the rounds one after the other: running totals over queues and rounds, both worked out in parts, give each
token its sequence, and credit carries over from one sequence and partition to the next by itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.operators.keys import join_on_keys
from strata.session import load_table, materialize

END_ID = 1
LEAST = 64      # tokens that a source saves up for before it sends a piece
SPREAD = 4096   # parts of each queue whose tokens are counted on their own
ROUNDS = 1024   # rounds whose pieces are placed together


def encoded_documents(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, source_col: str, end_id: int) -> DataFrame:
    """Token ids of every row, with ``end_id`` after them: ``row, id, source, n, ids``; ids has 2 or 4 bytes a token."""
    def run(batches):
        from strata.llm.word_tokens import word_encoder
        encoder = word_encoder(vocabulary)
        kind = "<u2" if len(encoder.last) <= 1 << 16 else "<u4"
        for batch in batches:
            for block in w.blocks(batch):
                ids, first = encoder.encode(block.column("text"))
                ids = np.insert(ids, first[1:], end_id).astype(kind)
                first = first + np.arange(len(first))
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(first * ids.itemsize), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([block.column("id"), block.column("source"), pa.array(np.diff(first)), packed.cast(pa.binary())],
                                                 ["id", "source", "n", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(source_col).cast("string").alias("source"))
    found = rows.mapInArrow(run, "id long, source string, n long, ids binary")
    return materialize(found.select(F.monotonically_increasing_id().alias("row"), "*"), "token-ids")


def queued_pieces(rows: DataFrame, length: int, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pieces of every row's tokens with the round in which they leave: ``row, start, size, round, turn, place``.

    ``rows`` has ``row, source, n``. Weights are for all sources; without them each weighs as many tokens as it has, so that
    all queues end together. Within a round, pieces leave by ``turn`` and ``place``.
    """
    parts = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(SPREAD)))
    queue = Window.partitionBy("source")
    sizes = (parts.groupBy("source", "part").agg(F.sum("n").alias("tokens"))
             .select("source", "part", F.sum("tokens").over(queue).alias("weight"),
                     F.coalesce(F.sum("tokens").over(queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    if weights is None:
        total = rows.agg(F.sum("n")).first()[0] or 1
    else:
        total = sum(weights.values())
        given = F.create_map(*(F.lit(x) for s, v in weights.items() if s is not None for x in (s, float(v)))) if set(weights) - {None} else None
        known = F.lit(None) if given is None else F.when(F.col("source").isNotNull(), given[F.coalesce("source", F.lit(""))])
        sizes = sizes.withColumn("weight", F.coalesce(known, F.lit(weights.get(None))))
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    quantum = F.col("weight") * float(length) / float(total)
    placed = (join_on_keys(parts, sizes, ["source", "part"])
              .withColumn("head", F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
              .withColumn("saved", F.greatest(F.ceil(LEAST / quantum), F.lit(1)))   # rounds between two pieces
              .withColumn("credit", quantum * F.col("saved")))
    # Piece k takes the queue's tokens from floor(k * credit) on. One more on either side is tried, for rounding.
    turns = F.explode(F.sequence(F.greatest(F.floor(F.col("head") / F.col("credit")) - 1, F.lit(0)), F.floor((F.col("head") + F.col("n")) / F.col("credit")) + 1))
    cut = lambda k: F.floor(k * F.col("credit"))
    return (placed.select("row", "n", "head", "saved", "credit", "source", turns.alias("k"))
            .withColumn("from", F.greatest(cut(F.col("k")), F.col("head"))).withColumn("to", F.least(cut(F.col("k") + 1), F.col("head") + F.col("n")))
            .where("from < to")
            .select("row", (F.col("from") - F.col("head")).alias("start"), (F.col("to") - F.col("from")).alias("size"),
                    # Sources that save up start at different points, so that they don't all send in the same round.
                    ((F.col("k") + 1) * F.col("saved") - F.pmod(F.xxhash64("source"), "saved")).alias("round"),
                    F.xxhash64("source").alias("turn"), F.col("from").alias("place")))


def tail_sequences(full: int, rest: int, length: int) -> Column:
    """Sequences for the ``rest`` of tokens after ``full`` whole ones: each as long as a power of two, so none needs padding."""
    begin, parts = full * length, []
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            parts.append(F.struct(F.lit(full + len(parts)).cast("long").alias("number"), F.lit(begin).cast("long").alias("low"), F.lit(begin + (1 << bit)).cast("long").alias("high")))
            begin += 1 << bit
    return F.array(*parts) if parts else F.expr("cast(array() as array<struct<number: long, low: long, high: long>>)")


def pack_mixture(docs: DataFrame, vocabulary: str, length: int = 2048, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pack all tokens of all rows into sequences of ``length`` that hold the sources by weight as long as these last.

    Returns ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` per piece and, if asked for, its ``ids``. All sequences are
    full but a few last ones, whose lengths are powers of two. Weights must be positive and name every source, null included;
    without them each source has its share of all tokens. A null or empty text is its end alone. Repeated rows
    are packed each time. An empty table gives no rows. Other columns are ignored.
    """
    rows = encoded_documents(docs, vocabulary, id_col, text_col, source_col, end_id)
    pieces = materialize(queued_pieces(rows.select("row", "source", "n"), length, weights).withColumn("block", F.floor(F.col("round") / ROUNDS)), "queued-pieces")
    total = pieces.agg(F.sum("size")).first()[0] or 0
    full = total // length
    before = (pieces.groupBy("block").agg(F.sum("size").alias("tokens"))
              .select("block", F.coalesce(F.sum("tokens").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    inside = Window.partitionBy("block").orderBy("round", "turn", "place", "row").rowsBetween(Window.unboundedPreceding, 0)
    lined = pieces.join(before, "block").withColumn("high", F.col("before") + F.sum("size").over(inside)).withColumn("low", F.col("high") - F.col("size"))
    whole = F.when(F.col("low") < full * length, F.expr(
        f"transform(sequence(low div {length}, (least(high, {full * length}L) - 1) div {length}), s -> struct(s as number, s * {length} as low, (s + 1) * {length} as high))"))
    tail = F.filter(tail_sequences(full, total % length, length), lambda t: (t.low < F.col("high")) & (t.high > F.col("low")))
    empty = F.expr("cast(array() as array<struct<number: long, low: long, high: long>>)")
    cut = lined.select("row", "start", "low", "high", F.explode(F.concat(F.coalesce(whole, empty), tail)).alias("s"))
    begin, end = F.greatest("low", "s.low"), F.least("high", "s.high")
    slots = cut.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("start") + begin - F.col("low")).alias("start"), (end - begin).alias("length"), F.col("s.number").alias("sequence_id"), (begin - F.col("s.low")).alias("offset"))).alias("slots"))

    names = ["start", "length", "sequence_id", "offset"]

    def slices(batches):
        for batch in batches:
            slots = batch.column("slots")
            owner, flat = pc.list_parent_indices(slots), slots.flatten()
            start, size = np.asarray(flat.field("start")), np.asarray(flat.field("length"))
            ids = batch.column("ids")
            crc, taken, last = [], [], None
            for i, a, n in zip(np.asarray(owner).tolist(), start.tolist(), size.tolist()):
                if i != last:
                    raw, last = ids[i].as_buffer(), i
                    tokens = np.frombuffer(raw, "<u2" if raw.size == 2 * batch.column("n")[i].as_py() else "<u4")
                piece = tokens[a:a + n].astype("<u4")
                crc.append(zlib.crc32(piece))
                taken.append(piece if with_ids else None)
            columns = [batch.column("id").take(owner), *(flat.field(c) for c in names), pa.array(crc, pa.int64()), batch.column("n").take(owner)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*taken, np.zeros(0, "<u4")]).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["id", *names, "ids_crc32", "doc_tokens"] + ["ids"] * with_ids)

    out = rows.select("row", "id", "n", "ids").join(slots, "row").drop("row").mapInArrow(
        slices, "id long, start long, length long, sequence_id long, offset long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)
    return out.select("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids)


def mixed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens that mirror the sources of the whole table. The vocabulary file
    may be named by argument; otherwise it is word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_mixture(load_table(spark, data_dir, "documents"), vocabulary, with_ids=False).withColumnRenamed("id", "doc_id")
