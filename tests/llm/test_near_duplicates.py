"""Near duplicates against all pairs compared in plain Python."""

import random
import re

from strata.llm.near_duplicates import near_duplicates
from strata.session import materialize

# Invented words: the texts below are made up for these tests.
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("lon", "der", "fi", "gan", "pol")]


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, percent=80):
    sets = [shingle_set(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {}
    for (doc_id, _), x in zip(rows, label):
        if doc_id is not None:
            ids[x] = min(ids.get(x, doc_id), doc_id)
    return sorted(((i, len(s), ids.get(x)) for (i, _), s, x in zip(rows, sets, label)), key=repr)


def found(spark, rows, **options):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, token string, component int")
    return sorted((tuple(r) for r in near_duplicates(df, **options).collect()), key=repr)


def corpus(seed):
    rng, rows = random.Random(seed), []
    passage = rng.choices(VOCABULARY, k=60)
    for group in range(30):
        base = rng.choices(VOCABULARY, k=rng.choice([3, 5, 9, 40, 120, 300]))
        if group % 3 == 0:
            base += passage
        for copy in range(rng.choice([1, 1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
            rows.append((len(rows) + 100, "  ".join(words).capitalize() + "\n"))
    return rows


def test_equals_all_pairs(spark):
    for seed in (1, 2):
        assert found(spark, corpus(seed)) == components(corpus(seed))


def test_other_thresholds(spark):
    assert found(spark, corpus(3), percent=60) == components(corpus(3), 60)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One word"), (5, "one WORD"), (6, "word"), (7, "a b c d e f " * 9000),
            (8, "a b c d e f " * 9001), (9, "é è x"), (9, "é è x"), (9, "something else"), (None, "One word"), (None, "no id here")]
    assert found(spark, rows) == components(rows)
    assert found(spark, []) == []


def test_near_copies_meet_once_for_each_centre(spark, monkeypatch):
    rng, rows = random.Random(5), []
    base = [f"{rng.choice(VOCABULARY)}{i}" for i in range(150)]
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(150), 4):
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words)))
    written = {}

    def counted(df, name, *options):
        out = materialize(df, name, *options)
        written[name] = out.count()
        return out

    monkeypatch.setattr("strata.llm.near_duplicates.materialize", counted)
    assert found(spark, rows) == components(rows)
    assert 0 < sum(n for name, n in written.items() if name.startswith("open-")) <= 5 * len(rows)
