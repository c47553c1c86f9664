"""Passages that repeat, nearly or exactly, across documents.

Whatever small changes a repeated passage has, some stretch of it is unbroken. In every stretch of that length the smallest run of a
few words is an anchor, so two documents with a passage in common have an anchor in common. Anchors are the compact windows of a text:
the nodes of the Cartesian tree over its runs' hashes that span such a stretch. Runs are ordered rare ones first, so a common line
gives anchors only where a whole stretch lies in it.

Only anchors that another document has too are looked at further. Each document meets the smallest one with the same anchor, and its words
decide. Anchors outside the passages found so meet the smallest document once more. All documents that are left with the same smallest one
after that are compared with one another; their texts are moved to where they meet, not once for each pair.
Common anchors do so together with the next anchor some way on, since a line that very many documents share is no passage yet.
Unbroken passages are always found; one with changes can be missed where all its unbroken stretches are common text and the smallest document
with the same anchor holds something else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.llm.near_duplicates import BUCKET, SKETCH, frequency_excess, frequency_ranks, in_order
from strata.llm.pairs import needed_texts, with_texts
from strata.session import load_table, materialize

RUN = 8                 # words of an anchor
APART = 18              # words from a common anchor to the one that it is taken together with, at least
BLOCK = 1 << 19         # bytes of text that a task works on at once
MEET = 1 << 20          # bytes of text that are compared all against all at once
GAP = 2 * w.SHINGLE     # shingles that a small change may put out of step
SPANS = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("first", pa.bool_()), ("other", pa.int64())])


class Minima:
    """Smallest values of all stretches of a text block, from tables of those whose length is a power of two up to ``least``."""

    def __init__(self, values: np.ndarray, least: int):
        self.bits, self.least, self.size = np.uint64(len(values).bit_length()), least, len(values)
        # A value carries its place in the low bits; zeros around the block end every stretch.
        placed = values >> self.bits << self.bits | np.arange(len(values), dtype=np.uint64)
        self.edge = 2 * least
        self.tables = [np.pad(np.maximum(placed, np.uint64(1)), self.edge)]
        while 2 << len(self.tables) - 1 <= least:
            step = 1 << len(self.tables) - 1
            self.tables.append(np.minimum(self.tables[-1][:-step], self.tables[-1][step:]))

    def smallest(self, begin: np.ndarray | slice, length: int) -> np.ndarray:
        """Smallest placed value of each stretch of ``length``, at most ``least``."""
        level = length.bit_length() - 1
        table, step = self.tables[level], length - (1 << level)
        return np.minimum(table[begin + self.edge], table[begin + self.edge + step])

    def compact_windows(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes of the texts' Cartesian trees that span at least ``least`` places: place of the smallest value, and the places before
        it and from it on, each at most ``least``. These are the values that are smallest in some stretch of that length."""
        begin = np.arange(max(self.size - self.least + 1, 0))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        begin = begin[text[begin] == text[begin + self.least - 1]]
        lowest = np.zeros(self.size, bool)
        lowest[(self.smallest(begin, self.least) & ((np.uint64(1) << self.bits) - np.uint64(1))).astype(np.int64)] = True
        at = np.flatnonzero(lowest)
        value, left, right = self.tables[0][at + self.edge], at + self.edge, at + self.edge + 1
        for level in range(len(self.tables) - 1, -1, -1):
            table, step = self.tables[level], 1 << level
            left = left - step * (table[left - step] > value)
            right = right + step * (table[right] > value)
        before = np.minimum(at + self.edge - left, at - first[text[at]])
        after = np.minimum(right - at - self.edge, first[text[at] + 1] - at)
        return at, np.minimum(before, self.least), np.minimum(after, self.least)


def _unbroken(least: int) -> int:
    """Words of the longest unbroken stretch that a passage of ``least`` shingles or more surely has, if four in five of them are shared
    and every change costs one less than a shingle has words, or more."""
    cost = 5 * (w.SHINGLE - 1)
    return w.SHINGLE - 1 + min(least, *(-(-4 * max(least, cost * changes) // (5 * (changes + 1))) for changes in range(1, least // cost + 2)))


def _anchors(excess, min_words: int):
    stretch = _unbroken(min_words - w.SHINGLE + 1)
    run_words = min(RUN, stretch)

    def run(batches):
        rank = frequency_ranks(excess.value)
        for batch in batches:
            for block in w.blocks(batch, most=BLOCK):
                found = w.words(block.column("text"))
                values, first = w.shingles(found, run_words)
                parts = (excess.value[values & np.uint64(SKETCH - 1)] / BUCKET).astype(np.int64) + 1
                at, _, _ = Minima(in_order(values, rank), stretch - run_words + 1).compact_windows(first)
                text = np.searchsorted(first, at, "right") - 1
                long = np.diff(found.first)[text] >= min_words
                at, text = at[long], text[long]
                key = np.asarray(block.column("key"))[text]
                # Documents of a common anchor are spread over several parts.
                common = excess.value[values[at] & np.uint64(SKETCH - 1)] > BUCKET
                salt = np.where(common, w.mix(key.view(np.uint64)) % parts[at].astype(np.uint64) + np.uint64(1), np.uint64(0))
                later = np.searchsorted(at, at + APART)
                there = np.minimum(later, max(len(at) - 1, 0))
                paired = common & (later < len(at)) & (text[there] == text)
                pair = w.mix(values[at] + w.mix(values[at[there]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.mix(values[at] + salt).view(np.int64)), pa.array(common), pa.array(pair.view(np.int64), mask=~paired), block.column("id").take(pa.array(text)), pa.array(key),
                     pa.array((at - first[text]).astype(np.int32))], ["anchor", "common", "pair", "id", "key", "at"])
    return run


def _matching_spans(mine: np.ndarray, others: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of ``mine`` of at least ``least`` shingles of which four in five occur in ``others``: begin, end."""
    place = np.flatnonzero(np.isin(mine, others))
    out = []
    for gap in (GAP, 1):  # where small changes are too many, only what is unbroken
        if not len(place):
            break
        cut = np.flatnonzero(np.diff(place) > gap)
        for a, b in zip(np.append(0, cut + 1), np.append(cut, len(place) - 1)):
            begin, end = int(place[a]), int(place[b]) + 1
            if end - begin >= least and b - a + 1 >= 0.8 * (end - begin) and not any(x < end and begin < y for x, y in out):
                out.append((begin, end))
    return out


def _whole_blocks(batches, most: int):
    """Tables of rows that follow one another, with about ``most`` bytes of text each, none of which ends within a ``block``."""
    waiting, size = [], 0
    for batch in batches:
        block = np.asarray(batch.column("block"))
        begin = 0
        for cut in [*(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]:
            if waiting and size > most and waiting[-1].column("block")[-1].as_py() != block[begin]:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
            waiting.append(batch.slice(begin, cut - begin))
            size += pc.sum(pc.binary_length(waiting[-1].column("text"))).as_py() or 0
            begin = cut
    if waiting:
        yield pa.Table.from_batches(waiting)


def _all_compared(open_: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Passages that any two documents of one ``centre`` share; ``open_`` has ``centre, id, key``.

    Every document is moved once for each centre, not for each pair. Where a centre's texts are too many for a task, they are dealt into parts of
    bounded size, and each two parts meet in a block of their own."""
    open_ = materialize(open_, "open-documents")
    found = needed_texts(open_, texts, "key")
    sized = open_.join(found.select("key", F.octet_length("text").alias("size")).distinct(), "key")
    parts = sized.groupBy("centre").agg(F.ceil(F.sum("size") / MEET).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = (open_.join(parts, "centre").withColumn("part", F.expr("cast(pmod(xxhash64(key), greatest(parts, 1)) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, greatest(parts, 1) - 1)")))
             .select("id", "key", "part", F.xxhash64("centre", F.least("part", "other"), F.greatest("part", "other")).alias("block"), (F.col("part") == F.col("other")).alias("alone")))

    def compare(batches):
        for table in _whole_blocks(batches, BLOCK):
            block, part, alone = (table[c].to_numpy() for c in ("block", "part", "alone"))
            ids, keys = table["id"].to_pylist(), table["key"].to_pylist()
            values, first = w.shingles(w.words(pa.concat_arrays(table["text"].chunks)))
            owner = np.repeat(np.arange(len(keys)), np.diff(first))
            # Shingles of different blocks never match. Each counts once for a text.
            marked = w.mix(values + w.mix(block.view(np.uint64))[owner])
            order = np.lexsort((owner, marked))
            order = order[np.append(True, (np.diff(marked[order]) != 0) | (np.diff(owner[order]) != 0))[:len(order)]]
            listed, held = marked[order], owner[order]
            rows = []
            for i in range(len(keys)):
                mine, times = np.unique(marked[first[i]:first[i + 1]], return_counts=True)
                low, high = np.searchsorted(listed, mine, "left"), np.searchsorted(listed, mine, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                for j in np.flatnonzero(np.bincount(held[at], np.repeat(times, count), len(keys)) >= 0.8 * least).tolist():
                    before = (ids[j] is not None, ids[j] or 0, keys[j]) < (ids[i] is not None, ids[i] or 0, keys[i])
                    if before and (alone[i] or part[i] != part[j]):
                        x, y = values[first[i]:first[i + 1]], values[first[j]:first[j + 1]]
                        if spans := _matching_spans(x, y, least):
                            rows += [(keys[i], s, e - s + w.SHINGLE - 1, False, ids[j]) for s, e in spans]
                            rows += [(keys[j], s, e - s + w.SHINGLE - 1, True, ids[i]) for s, e in _matching_spans(y, x, least)]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(SPANS.names, zip(*rows))), schema=SPANS)

    moved = dealt.join(found.dropDuplicates(["key"]), "key").repartition("block").sortWithinPartitions("block")
    spans = moved.select("block", "part", "alone", "id", "key", "text").mapInArrow(compare, "key long, start int, length int, first boolean, other long")
    return spans.groupBy("key", "start", "other").agg(F.max("length").alias("length"), F.min("first").alias("first"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that another document has too, up to small changes: ``key, spans, others``.

    ``key`` names a row by its id and text; ``spans`` are ``start, length`` in words, and ``first`` where no document with a smaller id was found to hold
    the passage; ``others`` are ids of documents that share one. Only documents with such passages are returned, repeated rows once. Texts that are null or shorter have none, and neither has an empty table. A null id comes before all others.
    """
    least = min_words - w.SHINGLE + 1
    run_words = min(RUN, _unbroken(least))
    docs = keyed(docs, id_col, text_col)

    def loads(batches):
        load = np.zeros(SKETCH, np.int32)
        for batch in batches:
            for block in w.blocks(batch, most=BLOCK):
                load += np.bincount(w.shingles(w.words(block.column("text")), run_words)[0] & np.uint64(SKETCH - 1), minlength=SKETCH).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([load.tobytes()], pa.binary())], ["load"])

    excess = docs.sparkSession.sparkContext.broadcast(frequency_excess(docs.select("text").mapInArrow(loads, "load binary")))
    found = docs.mapInArrow(_anchors(excess, min_words), "anchor long, common boolean, pair long, id long, key long, at int")
    same = Window.partitionBy("anchor")
    found = found.select("*", F.min(F.struct("id", "key")).over(same).alias("head"), F.min("key").over(same).alias("low"), F.max("key").over(same).alias("high"))
    found = materialize(found.where("low != high or pair is not null").drop("low", "high"), "shared-anchors")

    def compare(batches):
        for batch in batches:
            # Both sides' texts are bounded, and one that is in many pairs is read once.
            for block in (block for part in w.blocks(batch, "text_a", BLOCK) for block in w.blocks(part, "text_b", BLOCK)):
                texts = [pa.concat_arrays([block.column(f"text_{s}")]).dictionary_encode() for s in "ab"]
                (a, in_a), (b, in_b) = (w.shingles(w.words(t.dictionary)) for t in texts)
                at_a, at_b = (t.indices.to_pylist() for t in texts)
                rows = []
                for i, (key, head, own, other) in enumerate(zip(*(block.column(c).to_pylist() for c in ("key", "head", "id", "head_id")))):
                    x, y = a[in_a[at_a[i]]:in_a[at_a[i] + 1]], b[in_b[at_b[i]]:in_b[at_b[i] + 1]]
                    spans = _matching_spans(x, y, least)
                    if spans:
                        rows += [(key, s, e - s + w.SHINGLE - 1, False, other) for s, e in spans]
                        rows += [(head, s, e - s + w.SHINGLE - 1, True, own) for s, e in _matching_spans(y, x, least)]
                yield pa.RecordBatch.from_pydict(dict(zip(("key", "start", "length", "first", "other"), zip(*rows))), schema=SPANS) if rows else pa.RecordBatch.from_pylist([], schema=SPANS)

    def compared(pairs: DataFrame) -> DataFrame:
        spans = with_texts(pairs, docs.select("key", "text"), "key", "head").mapInArrow(compare, "key long, start int, length int, first boolean, other long")
        return materialize(spans.groupBy("key", "start", "other").agg(F.max("length").alias("length"), F.min("first").alias("first")), "passages")

    def outside(anchors: DataFrame, spans: DataFrame) -> DataFrame:
        """Anchors that lie in no passage that a document with a smaller id is known to hold."""
        known = spans.where("not first").groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("known"))
        inside = F.expr(f"coalesce(exists(known, s -> at >= s.start and at + {run_words} <= s.start + s.length), false)")
        return anchors.join(known, "key", "left").where(~inside).drop("known")

    def with_heads(pairs: DataFrame) -> DataFrame:
        return pairs.where("key != head.key").groupBy("key", F.col("head.key").alias("head")).agg(F.first("id").alias("id"), F.first("head.id").alias("head_id"))

    met = materialize(with_heads(found), "passage-pairs")
    spans = compared(met)

    left = outside(found.where("pair is not null or not common and key != head.key"), spans)
    left = materialize(left.select(F.coalesce("pair", "anchor").alias("group"), "id", "key", "at"), "open-anchors")
    heads = (left.groupBy("group").agg(F.min(F.struct("id", "key")).alias("head"), F.max("key").alias("high"), F.min("key").alias("low"))
             .where("low != high").select("group", "head"))
    left = left.join(heads, "group").where("key != head.key")
    pairs = materialize(with_heads(left).join(met, ["key", "head"], "left_anti"), "passage-pairs")
    new = compared(pairs)
    spans = spans.unionByName(new)

    left = outside(left, new).select(F.col("head.key").alias("centre"), "id", "key").distinct()
    spans = spans.unionByName(materialize(_all_compared(left, docs.select("key", "text"), least), "passages"))
    spans = spans.groupBy("key", "start").agg(F.max("length").alias("length"), F.min("first").alias("first"), F.min("other").alias("other"))
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "first"))).alias("spans"), F.sort_array(F.collect_set("other")).alias("others"))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, id, text`` of every row; the key follows from the other two."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col).cast("long"), text).alias("key"), F.col(id_col).cast("long").alias("id"), text.alias("text"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The rows without the passages that a document with a smaller id holds. All else stays as it is; a text may become empty."""
    found = repeated_passages(docs, id_col, text_col, min_words).select("key", F.filter("spans", lambda s: ~s.first).alias("_spans"))
    key = F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    joined = docs.withColumn("_key", key).join(found.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")

    def cut(batches):
        for batch in batches:
            at, names = batch.schema.get_field_index(text_col), [n for n in batch.schema.names if n != "_spans"]
            for block in w.blocks(batch, text_col):
                texts, listed = block.column(at), block.column("_spans").to_pylist()
                found = w.words(texts)
                _, offsets = w.bytes_of(texts)
                out = texts.to_pylist()
                for i, spans in enumerate(listed):
                    if spans:
                        keep, data = np.ones(offsets[i + 1] - offsets[i], bool), found.data[offsets[i]:offsets[i + 1]]
                        for s in spans:
                            a = found.first[i] + s["start"]
                            keep[found.start[a] - offsets[i]:found.end[a + s["length"] - 1] - offsets[i]] = False
                        out[i] = data[keep].tobytes().decode()
                columns = [pa.array(out, pa.string()) if n == text_col else block.column(n) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names)
    return joined.mapInArrow(cut, docs.schema)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one, with the passages' places and the other documents."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return (keyed(docs).select("key", F.col("id").alias("doc_id")).join(repeated_passages(docs), "key")
            .select("doc_id", "spans", F.col("others").alias("other_doc_ids")))
