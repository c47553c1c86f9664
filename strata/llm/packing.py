"""Documents packed into training sequences of a fixed length, planned on the histogram of lengths.

Best-fit packing only needs to know how many pieces there are of each length, so the plan takes a table of
at most one count per length, however many documents there are. Each planned run gives slots to
the pieces of one length; the pieces take them by their rank within the length.
"""

from __future__ import annotations

import bisect
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.llm.ranking import with_rank
from strata.session import load_table, materialize

END_ID = 2


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Cut each document's token ids, and ``end_id`` after them, into pieces of at most ``length``.

    Only the first piece of a document may be shorter than ``length``. Returns ``id, piece, start, length, ids_crc32``
    and, if asked for, ``ids`` as an array. A null or empty text gives one piece that holds the end. A
    repeated row gives its pieces again. An empty table gives none.
    """
    def run(batches):
        from strata.llm.tokens import Encoder
        encoder = Encoder(vocabulary, special=True)
        for batch in batches:
            for block in w.blocks(batch):
                ids, first = encoder.encode(block.column("text"))
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                size = np.diff(first)
                count = -(-size // length)
                owner = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                short = size - (count - 1) * length
                start = np.where(piece > 0, short[owner] + (piece - 1) * length, 0)
                long = np.where(piece > 0, length, short[owner])
                begin = (first[owner] + start).tolist()
                raw = memoryview(ids).cast("B")
                columns = [block.column("id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(long),
                           pa.array([zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(begin, long.tolist())], pa.int64())]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first[owner] + start, len(ids)).astype(np.int32)), pa.array(ids.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def plan_runs(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts. Each run ``(size, rank, until, sequence, each, offset)`` gives the pieces of one size
    with ranks from ``rank`` to ``until`` their slots: ``each`` of them per sequence, from ``sequence`` on, the first at ``offset``."""
    room: dict[int, list[tuple[int, int]]] = {}  # space left -> (first sequence, number of sequences)
    spaces: list[int] = []
    runs, opened = [], 0

    def keep(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in room:
                room[space] = []
                bisect.insort(spaces, space)
            room[space].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect.bisect_left(spaces, size)
            if at < len(spaces):
                space = spaces[at]
                first, n = room[space].pop()
                if not room[space]:
                    del room[space], spaces[at]
            else:
                space, first, n = length, opened, -(-left // (length // size))
                opened += n
            each = min(space // size, left)
            used = min(n, left // each)
            runs.append((size, rank, rank + used * each, first, each, length - space))
            rank, left = rank + used * each, left - used * each
            keep(space - each * size, first, used)
            keep(space, first + used, n - used)
    return runs


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets run without gaps from 0.

    ``pieces`` needs ``id, piece, start, length, ids_crc32``, with lengths from 1 to ``length``; other columns are kept.
    """
    pieces = materialize(pieces, "pieces")
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_runs(counts, length), "length long, low long, high long, first long, each long, begin long")
    ranked = with_rank(pieces, ["length"], ["id", "piece", "start", "ids_crc32"])
    # At most a few runs per length: small enough for every task.
    return (ranked.join(F.broadcast(runs), "length").where("rank >= low and rank < high")
            .select(*pieces.columns, F.expr("first + (rank - low) div each").alias("sequence_id"),
                    F.expr("begin + (rank - low) % each * length").alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens. The vocabulary file may be named by argument;
    otherwise it is byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(load_table(spark, data_dir, "documents"), vocabulary, with_ids=False)).withColumnRenamed("id", "doc_id")
