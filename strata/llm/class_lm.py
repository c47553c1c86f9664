"""A class-based bigram language model that scores every document.

Exchange clustering puts words into classes so that the classes of neighbouring words predict each
other. The probability of a word is that of its class after the class before it, times that of the
word within its class; both are smoothed, so unseen words and pairs keep some probability.

The most frequent words move between classes one by one. All others move together with the words of
the same ending, which also gives unseen words a class. Counts cover every word of every training
text; only tables of fixed size (classes, frequent words) are held in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.llm.arrays import sum_arrays
from strata.session import load_table, materialize

END = 1                 # stands for the end of a text, where a word has its hash
GROUPS = 2048           # groups of words by ending
SINGLE = 8192           # most words that change class on their own
FREQUENT = 1 << 18      # most words whose counts are sent to every task
CHUNK = 1 << 21         # words counted at once
PRIOR = 20.0            # strength of the class frequencies against the counted class pairs


@dataclass
class ClassModel:
    """Classes of units (frequent words, then ending groups) and the log10 tables to score with."""

    classes: np.ndarray     # unit -> class; unit 0 is the end of a text
    step: np.ndarray        # class before, class -> log10 probability
    within: np.ndarray      # class -> log10 of what (count + 1) is divided by


def score_documents(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text",
                    classes: int = 64, passes: int = 6) -> DataFrame:
    """Train on the rows where the boolean column expression ``held_out`` is false (or null) and score all.

    Returns one row per input row: ``id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    perplexity``. Tokens are the lower-cased words and one end; scores are log10 probabilities of the
    text, ``base_score`` under single-word frequencies with one added to each count. A null or empty
    text has the end as its only token. Repeated rows are scored alike and count as often as they
    occur. Without any training row every word is unseen. An empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = rows.where("not held_out").select("text").mapInArrow(_count, "word long, n long, ending int")
    counts = materialize(counted.groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")), "word-counts")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    enough = _threshold(counts, FREQUENT)
    table = counts.where(F.col("n") >= enough).toPandas().sort_values("word")
    known = table["word"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    single = np.flatnonzero((known[1] >= _threshold(counts, SINGLE)) & (known[0] != END))
    single = single[np.lexsort((known[0][single], -known[1][single]))]
    unit = np.full(len(table), -1)
    unit[single] = 1 + np.arange(len(single))
    unit[known[0] == END] = 0
    context = rows.sparkSession.sparkContext
    lookup = context.broadcast((*known, unit, len(single) + 1))
    coded = materialize(rows.mapInArrow(_encode(lookup), "row long, id long, held_out boolean, n_tokens long, n_known long, logs double, "
                                                         "units binary, rare array<long>"), "word-units")

    # Distinct training words by unit, for the share that each class keeps for unseen words.
    kinds = np.ones(len(single) + 1 + GROUPS)
    kinds[len(single) + 1:] = 0
    for ending, n in counts.groupBy("ending").count().collect():
        kinds[len(single) + 1 + ending] += n
    np.subtract.at(kinds, len(single) + 1 + table["ending"].to_numpy()[unit >= 0], 1)
    model = context.broadcast(_exchange(coded.where("not held_out").select("units"), len(single) + 1, kinds, classes, passes))

    scored = coded.select("row", "id", "held_out", "n_tokens", "n_known", "logs", "units").mapInArrow(
        _score(model), "row long, id long, held_out boolean, n_tokens long, n_known long, logs double, steps double")
    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < enough).select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    return (scored.join(rare, "row", "left")
            .select("id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
                    (logs + F.col("steps")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def _threshold(counts: DataFrame, most: int) -> int:
    """The least count that at most ``most`` words reach, up to the steps of a histogram of fixed size."""
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    seen, least = 0, 1 << 62
    for row in sorted(steps.collect(), key=lambda r: -r.step):
        seen += row.words
        if seen > most:
            break
        least = row.least
    return least


def _count(batches):
    """Counts of the words of each part of the texts."""
    def out(hashes, endings):
        word, at, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(np.concatenate(endings)[at].astype(np.int32))], ["word", "n", "ending"])

    hashes, endings, size = [], [], 0
    for batch in batches:
        for block in w.blocks(batch):
            found = w.words(block.column("text"))
            hashes += [found.hash.view(np.int64), np.full(len(block), END)]
            endings += [w.endings(found, GROUPS), np.zeros(len(block), np.int64)]
            size += len(found.hash) + len(block)
            if size > CHUNK:
                yield out(hashes, endings)
                hashes, endings, size = [], [], 0
    if hashes:
        yield out(hashes, endings)


def _encode(lookup):
    """Each text as unit numbers, with the part of its word counts that is known here and its other words."""
    def run(batches):
        words, counts, units, singles = lookup.value
        for batch in batches:
            for block in w.blocks(batch):
                found = w.words(block.column("text"))
                n = np.diff(found.first)
                ends = found.first[1:] + np.arange(len(n))
                hashes = np.insert(found.hash.view(np.int64), found.first[1:], END)
                group = np.insert(w.endings(found, GROUPS), found.first[1:], 0)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                hit = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                unit = np.where(hit, units[at], -1) if len(words) else np.full(len(hashes), -1)
                unit = np.where(unit < 0, singles + group, unit)
                unit[ends] = 0
                unit = unit.astype(np.uint16)
                first = np.concatenate([[0], ends + 1])
                logs = np.where(hit, np.log10((counts[at] if len(words) else 0) + 1.0), 0.0)
                rare = np.flatnonzero(~hit & (hashes != END))
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), block.column("id").cast(pa.int64()), block.column("held_out"), pa.array(n + 1),
                     pa.array(np.add.reduceat(hit.astype(np.int64), first[:-1])), pa.array(np.add.reduceat(logs, first[:-1])),
                     pa.array([unit[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), pa.array(hashes[rare]))],
                    ["row", "id", "held_out", "n_tokens", "n_known", "logs", "units", "rare"])
    return run


def _exchange(texts: DataFrame, singles: int, kinds: np.ndarray, classes: int, passes: int) -> ClassModel:
    """Move every unit, pass by pass, to the class that raises the likelihood of the class pairs most."""
    units, own = len(kinds), classes  # the end of a text keeps a class of its own
    assigned = np.concatenate([[own], np.arange(singles - 1) % classes, np.arange(units - singles) % classes])

    def neighbours(now: np.ndarray):
        shape = units * (classes + 1)

        def part(rows) -> np.ndarray:
            total, chunk, size = np.zeros((2, shape), np.float32), [], 0

            def add():
                unit = np.concatenate(chunk).astype(np.int64)
                label = now[unit]
                total[0] += np.bincount(unit * (classes + 1) + np.concatenate([[own], label[:-1]]), minlength=shape)
                total[1] += np.bincount(unit[:-1] * (classes + 1) + label[1:], minlength=shape)
                total[1][label[0]] += 1  # the text before ended with unit 0

            for row in rows:
                chunk.append(np.frombuffer(row.units, np.uint16))
                size += len(chunk[-1])
                if size > CHUNK:
                    add()
                    chunk, size = [], 0
            if chunk:
                add()
            return total
        return sum_arrays(texts, part).astype(np.float64).reshape(2, units, classes + 1)

    def pairs(now, after):
        out = np.zeros((classes + 1, classes + 1))
        np.add.at(out, now, after)
        return out

    for _ in range(passes):
        before, after = neighbours(assigned)
        joint = pairs(assigned, after) + 0.1
        gain = np.log(joint * joint.sum() / np.outer(joint.sum(1), joint.sum(0)))
        best = (after @ gain.T + before @ gain)[:, :classes].argmax(1)
        seen = before.sum(1) > 0
        moved = np.where(seen, best, assigned)
        moved[0] = own
        if (moved == assigned).all():
            break
        assigned = moved
    before, after = neighbours(assigned)
    joint, size = pairs(assigned, after), np.bincount(assigned, before.sum(1), classes + 1)
    share = (size + 1) / (size + 1).sum()
    step = (joint + PRIOR * share) / (joint.sum(1, keepdims=True) + PRIOR)
    return ClassModel(assigned, np.log10(step), np.log10(size + np.bincount(assigned, kinds, classes + 1) + 1))


def _score(model):
    def run(batches):
        m = model.value
        for batch in batches:
            steps = []
            for text in batch.column("units"):
                label = m.classes[np.frombuffer(text.as_buffer(), np.uint16)]
                steps.append(m.step[np.concatenate([[m.classes[0]], label[:-1]]), label].sum() - m.within[label].sum())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(steps, pa.float64())], [*batch.schema.names[:-1], "steps"])
    return run


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one in seven documents is held out of training."""
    docs = load_table(spark, data_dir, "documents")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_documents(docs, held).withColumnRenamed("id", "doc_id")
