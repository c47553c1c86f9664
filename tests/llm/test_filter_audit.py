"""The filter audit against a plain run of every order over every document."""

import re
from collections import Counter
from itertools import permutations

from strata.llm.filter_audit import audit, failed_sets, shapley_values

# Invented texts: made up for these tests.
LONG = " ".join(f"word{i}" for i in range(200))
ROWS = [(1, LONG, "en", 0), (2, LONG, "de", 0), (3, None, None, 0), (4, "", "", 0), (5, "a " * 300, "en", 0), (6, "SHOUT " * 250, "en", 0),
        (7, LONG + " #", "en", 0), (7, LONG + " #", "en", 0), (8, "a\x0bb\tc d A", "de", 0), (None, LONG, "en", 0), (None, None, "en", 0),
        (9, "ÄÖ ab " * 90, "en", 0), (10, "a " * 300, "de", 0), (11, LONG.upper(), "de", 0), (12, "x y & " * 20000, "fr", 0), (0, "x " * 99, "fr", 0)]
LABELS = [(1, 1, 0), (2, 1, None), (5, 0, 1), (7, 1, 1), (7, None, 0), (10, None, 1), (99, 1, 1)]


def failures(row):
    key, text, words = row[0], row[1] or "", re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
    return {c for c, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, *_ in ROWS)}.items() if bad}


def by_hand():
    good, toxic = {1, 2, 7}, {5, 7, 10}
    docs = [(r[2] or "", failures(r), r[0]) for r in ROWS]
    shares, rows = Counter(), []
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                failing = [d for d in docs if d[0] == part and name in d[1]]
                left = [d for d in left if name not in d[1]]
                shares[part, name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in failing),
                             sum(d[2] in good for d in gone), sum(d[2] in toxic for d in gone)))
    return {(*r, shares[r[0], r[1][r[2] - 1]]) for r in rows}


def test_every_order_equals_a_plain_run(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, failed int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in audit(failed_sets(docs, labels)).collect()]
    assert len(got) == 600 * 4 and set(got) == by_hand()
    assert audit(failed_sets(docs.limit(0), labels)).count() == 0


def test_shares_are_exact_averages_over_orders():
    removed = [0, 3, 5, 7, 2, 5, 6, 8]
    want = [sum(removed[sum(1 << k for k in o[:o.index(i) + 1])] - removed[sum(1 << k for k in o[:o.index(i)])] for o in permutations(range(3))) for i in range(3)]
    assert [6 * x for x in shapley_values(removed, 3)] == want
