"""Token alignment against a plain comparison of both tokenizers over whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.alignment import BLOCKS_PER_FILE, align, aligned_blocks
from strata.llm.sparse import incidence, product, transposed

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Invented texts: made up for these tests.
ODD = [None, "", " ", "\n", "a ", " a  b\n\n\tc \x00", "x▁y fine", "naïve 🙂‍🔥 日本語のテキスト <|endoftext|> </s> <s>", "one two", "one two", "=" * 700, "Wörter   und\r\nmehr. ",
       "  　x", "é ﬁ Ａ １２３45", "dog " * 900]


def texts(count=60):
    rng = random.Random(7)
    return ODD + [" ".join("".join(rng.choices("abdeilmnorstuü", k=rng.randint(1, 11))) + rng.choice(["", "", ",", "."]) for _ in range(rng.choice([3, 40]))) for _ in range(count)]


def by_hand(rows):
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    found = []
    for text in rows:
        whole = (" " + (text or "")).encode()
        one = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in one.ids]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b_model.encode(text or "")]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(None)
            continue
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        groups, low = [], 0
        for end in sorted(ends[0] & ends[1]):
            inside = []
            for side in (a, b):
                stops = np.cumsum([len(x) for _, x in side])
                inside.append([i for (i, _), stop in zip(side, stops) if low < stop <= end])
            groups.append(inside)
            low = end
        found.append((len(a), len(b), groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    counts = Counter(pair for one in found if one for pair in set(one[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    out = []
    for one in found:
        if not one:
            out.append((0,) * 6 + ("",))
            continue
        n_a, n_b, groups, links = one
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest()))
    return out


def test_alignment_equals_whole_text_comparison(spark):
    rows = texts()
    got = align(spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, block int").repartition(3), BYTES, PIECES).collect()
    got = {r.id: tuple(r)[1:8] for r in got}
    want = by_hand(rows)
    assert len(got) == len(rows)
    for i, row in enumerate(want):
        assert got[i] == row, (i, rows[i] and rows[i][:60])
    assert align(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2, (7, 9)), rng.integers(0, 2, (5, 9))
    sparse = product(*(f(incidence(*np.nonzero(m), *m.shape)) for f, m in ((lambda x: x, a), (transposed, b))))
    dense = np.zeros((7, 5), int)
    dense[sparse.row(), sparse.column] = sparse.value
    assert (dense == a @ b.T).all()


def test_few_blocks_are_read_at_once(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 260_000) for i in range(12)], "doc_id long, text string").coalesce(1)
    files = aligned_blocks(docs, BYTES, PIECES).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 12 and max(r["count"] for r in files) <= BLOCKS_PER_FILE
