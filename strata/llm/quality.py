"""Quality classifier without hand-written labels for most documents.

Several rough labellers vote on each document, each right only most of the time and silent where it can't tell.
Expectation-maximisation estimates how often each is right from how they agree, which gives every
pattern of votes a probability. These probabilities train a linear scorer over hashed features of the text, and the
scorer alone decides, so that it also catches what no labeller looks for. There are two questions: is a text
junk, and is it abusive?
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.session import load_table, materialize

FEATURES = 1 << 18
CHUNK = 1 << 18                     # features summed at once
ROUNDS = 150                        # of gradient descent
# Common function words of English, German, French and Spanish.
FUNCTION_WORDS = {
    "en": "the of and to in is it that for with on as are was be by this from at or not",
    "de": "der die das und ist nicht ein eine mit von den zu auf für im sich auch als dem",
    "fr": "le la les des et est un une du dans que qui pour pas sur avec au par en ne",
    "es": "el los las del y es un una que en por con para no se al lo como más su"}
# English words of contempt, by kind: each kind is a labeller of its own.
INSULTS = ("idiot idiots moron morons imbecile loser losers clown clowns fool fools scum vermin trash garbage",
           "stupid pathetic worthless disgusting dumb ugly filthy vile hateful despicable")
QUESTIONS = ("junk", "abuse")


def _hashes(listed: str) -> np.ndarray:
    return np.sort(w.words(pa.array([listed])).hash)


def _share(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)


def _describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes of the labellers for each text (-1: silent), and its distinct hashed features with their ranges."""
    found = w.words(texts)
    data, first, n = found.data, found.first, np.diff(found.first)
    _, offsets = w.bytes_of(texts)
    distinct = np.diff(w.shingle_sets(found)[1])
    repeats = 1 - distinct / np.maximum(n - w.SHINGLE + 1, 1)
    marks = np.isin(data, np.frombuffer(b"!#$%&*+=@^_|~<>{}[]\\", np.uint8))
    symbols, capitals = _share(marks, offsets), _share((data >= 65) & (data <= 90), offsets)
    known = {k: _share(np.isin(found.hash, _hashes(v)), first) for k, v in FUNCTION_WORDS.items()}
    function = sum(known.values())
    odd_ends = _share(marks[found.end - 1] if len(data) else np.zeros(0, bool), first)
    english = known["en"] >= np.maximum(np.maximum(known["de"], known["fr"]), known["es"])
    silent = lambda vote, unless: np.where(unless, vote.astype(np.int64), -1)
    insults = [_share(np.isin(found.hash, _hashes(kind)), first) * n for kind in INSULTS]
    # Junk shows in different ways, so each labeller looks for several of them and every way has more than one to notice it.
    again, shouts = (repeats > 0.3) & (n >= 20), capitals > 0.3
    votes = np.stack([
        silent((symbols > 0.03) | again, n > 0), silent((odd_ends > 0.2) & (n >= 5) | shouts | again, n > 0), silent((function < 0.05) | shouts | again, n >= 20),
        *(silent(hits > 0, english & (n > 0)) for hits in insults), silent(sum(insults) > 1, english & (n > 0))], axis=1)

    # Words without the marks around them, and how the text scores on the measures above.
    bare = found.end - (marks | np.isin(data, np.frombuffer(b".,;:?\"')", np.uint8)))[found.end - 1] if len(data) else found.end
    plain = [(found.text_of_word(), w.hash_ranges(data, found.start, bare))]
    for i, measure in enumerate((symbols, capitals, repeats, function, odd_ends)):
        step = np.minimum((measure * 20).astype(np.int64), 19)
        plain.append((np.arange(len(n)), w.mix((1000 + 100 * i + step).astype(np.uint64))))
    pairs = np.unique(np.concatenate([o * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for o, h in plain]))
    return votes, pairs % FEATURES, np.searchsorted(pairs // FEATURES, np.arange(len(n) + 1))


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of "yes" for each pattern of votes (patterns by labellers; -1 is silent), by expectation-maximisation
    over how often each labeller says yes to a true yes and to a true no."""
    said, yes = votes >= 0, votes == 1
    right, wrong, prior = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.05), 0.1
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + np.where(said, np.where(yes, np.log(right / wrong), np.log((1 - right) / (1 - wrong))), 0).sum(1)
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        for share, rate in ((true, right), (1 - true, wrong)):
            weight = (counts * share)[:, None]
            rate[:] = ((weight * yes).sum(0) + 0.5) / ((weight * said).sum(0) + 1)
        # A labeller that said yes more often to a no would turn the question round.
        wrong = np.minimum(wrong, right * 0.9)
        prior = np.clip((counts * true).sum() / max(counts.sum(), 1), 0.001, 0.5)
    return true


def train_scorer(features: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer over hashed features, the last one constant; ``wanted`` are probabilities."""
    owner = np.repeat(np.arange(len(wanted), dtype=np.int32), np.diff(first))
    parts = [slice(i, i + CHUNK) for i in range(0, len(features), CHUNK)]  # bounds what is held besides the features
    total = lambda values: sum((np.bincount(features[p], values[owner[p]], FEATURES) for p in parts), np.zeros(FEATURES))
    yes, no = total(wanted) + 0.5, total(1 - wanted) + 0.5
    # How much each feature tells on its own; one that only a document or two have tells nothing about others.
    tells = np.abs(np.log(yes / yes.sum() * no.sum() / no)) * (yes + no >= 4)
    kept = tells[features] > 0.5
    features, owner = features[kept], owner[kept]
    sure = (2 * wanted - 1) ** 2  # a document that the labellers leave open teaches little
    weights, speed = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for _ in range(ROUNDS):
        now = weights[:-1] * tells
        score = weights[-1] + sum((np.bincount(owner[p], now[features[p]], len(wanted)) for p in parts), np.zeros(len(wanted)))
        gap = sure * (wanted - 1 / (1 + np.exp(-np.clip(score, -30, 30))))
        step = np.append(total(gap) * tells, gap.sum()) - 0.5 * weights
        speed += step * step
        weights += 0.3 * step / np.sqrt(speed + 1e-9)
    weights[:-1] *= tells
    return weights


def train(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
          labelled: int = 12_000, others: int = 3_000) -> np.ndarray:
    """Weights of the scorers of both questions.

    ``labels``, if given, has ``doc_id``, ``quality`` (0: junk) and ``toxic`` (1: abusive) for some documents; it votes as one more
    labeller. The labellers vote on all documents. The scorers learn from at most ``labelled`` labelled
    and ``others`` other documents, chosen by a hash of the id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 30))
    asked = np.zeros(0, np.int64)
    if labels is not None:
        labels = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int"), F.col("toxic").cast("int")).where("id is not null").dropDuplicates(["id"])
        share = labelled / max(labels.count(), labelled)
        asked = np.sort([r.id for r in labels.where(spot("id") < int(share * 0.9 * (1 << 30)) + 1).select("id").orderBy(spot("id"), "id").limit(labelled).collect()]).astype(np.int64)
    rest = int(others / max(docs.count(), others) * 0.9 * (1 << 30))
    chosen = spark.sparkContext.broadcast(asked)

    def vote(batches):
        for batch in batches:
            for block in w.blocks(batch):
                votes, features, first = _describe(block.column("text"))
                ids = np.asarray(block.column("id").fill_null(-1))
                take = np.isin(ids, chosen.value) | np.asarray(block.column("more"))
                listed = [features[a:b].astype(np.int32) if t else None for t, a, b in zip(take, first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(list(votes.astype(np.int32)), pa.list_(pa.int32())), pa.array(listed, pa.list_(pa.int32()))], ["id", "votes", "features"])

    voted = rows.withColumn("more", F.coalesce(spot("id") < rest, F.lit(False))).mapInArrow(vote, "id long, votes array<int>, features array<int>")
    if labels is not None:
        voted = materialize(voted, "votes").join(labels, "id", "left")
        human = F.array(F.coalesce(1 - F.col("quality"), F.lit(-1)), F.coalesce("toxic", F.lit(-1)))
    else:
        human = F.array(F.lit(-1), F.lit(-1))
    voted = materialize(voted.select(F.concat("votes", human).alias("votes"), "features"), "votes")
    patterns = voted.groupBy("votes").count().collect()  # at most three answers per labeller
    votes, counts = np.array([r.votes for r in patterns]).reshape(-1, 8), np.array([r["count"] for r in patterns], float)
    sample = voted.where("features is not null").orderBy(F.xxhash64("features")).limit(labelled + others).toArrow()
    if not len(sample):
        return np.zeros((2, FEATURES + 1))
    listed = sample.column("features").combine_chunks()
    features, first = np.asarray(listed.flatten()), np.concatenate([[0], np.cumsum(np.asarray(listed.value_lengths()))])
    out = []
    for labellers in ([0, 1, 2, 6], [3, 4, 5, 7]):
        true = {tuple(v): p for v, p in zip(votes.tolist(), label_model(votes[:, labellers], counts).tolist())}
        out.append(train_scorer(features, first, np.array([true[tuple(v)] for v in sample.column("votes").to_pylist()])))
    return np.array(out)


def classify(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``junk`` and ``abuse``, the scorers' probabilities, and ``keep``: whether both are below one half.

    A null or empty text says nothing worth keeping: it counts as junk. Repeated rows are scored alike; columns of these names are replaced.
    """
    docs = docs.drop(*QUESTIONS, "keep")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = docs.select("*", *(F.lit(0.0).alias(q) for q in QUESTIONS), F.lit(True).alias("keep")).schema

    def score(batches):
        for batch in batches:
            for block in w.blocks(batch, text_col):
                texts = block.column(text_col)
                _, features, first = _describe(texts)
                chance = []
                for weight in shared.value:
                    total = np.concatenate([[0], np.cumsum(weight[features])])
                    chance.append(1 / (1 + np.exp(-np.clip(total[first[1:]] - total[first[:-1]] + weight[-1], -30, 30))))
                chance[0][np.diff(w.words(texts).first) == 0] = 1.0
                yield pa.RecordBatch.from_arrays([*block.columns, *map(pa.array, chance), pa.array((chance[0] < 0.5) & (chance[1] < 0.5))],
                                                 [*block.schema.names, *QUESTIONS, "keep"])
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chances of being junk and of being abusive, and whether to keep it."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return classify(docs, train(docs, load_table(spark, data_dir, "labels"))).drop("text")
