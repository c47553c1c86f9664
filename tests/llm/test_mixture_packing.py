"""Sequences by deficit round-robin: every token once, no padding, and every sequence in proportion."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.mixture_packing import pack_mixture

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts: made up for these tests.
ODD = [(1, None, "a"), (2, "", None), (3, " \t\n", "b"), (4, "one", "a"), (4, "one", "a"), (None, "It's <|endoftext|>x, né É́ 12", None), (5, "x y " * 9000, "é")]


def rows(seed=3, count=400):
    rng = random.Random(seed)
    sources = ["big"] * 12 + ["mid"] * 6 + ["tiny", None]
    return [(100 + i, " ".join(rng.choices(["apple", "tree,", "Çafé", "river"], k=rng.choice([1, 40, 200, 900]))), rng.choice(sources)) for i in range(count)]


def packed(spark, data, length, **options):
    return pack_mixture(spark.createDataFrame([(*r, 1, 2) for r in data], "doc_id long, text string, source string, row int, length int"), VOCABULARY, length, **options).toPandas()


@pytest.mark.parametrize("data", [ODD, ODD + rows()])
def test_every_token_has_one_place(spark, data):
    got = packed(spark, data, 256)
    model = Tokenizer.from_file(VOCABULARY)
    want = sorted((repr(i), tuple([*model.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, _ in data if i != 4)
    one = got[got.id != 4]
    texts = [(repr(None if i != i else int(i)), tuple(np.concatenate(g.sort_values("start").ids.tolist()).tolist())) for i, g in one.groupby("id", dropna=False)]
    assert sorted(texts) == want
    assert sum(got[got.id == 4].length) == 2 * len([*model.encode("one", add_special_tokens=False).ids, 1])
    assert all(zlib.crc32(np.array(p, "<u4")) == c and len(p) == n for p, c, n in zip(got.ids, got.ids_crc32, got.length))
    sizes = []
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        sizes.append(sequence.length.sum())
    assert all(n & (n - 1) == 0 and n <= 256 for n in sizes) and sum(n < 256 for n in sizes) < 9


def test_every_sequence_mirrors_the_sources(spark):
    data = rows(5, 900)
    source = {i: s or "" for i, _, s in data}
    got = packed(spark, data, 2048, with_ids=False)
    table = got.assign(source=got.id.map(source)).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    share = table.sum() / table.sum().sum()
    assert len(table) > 50 and (table[table.sum(axis=1) == 2048] / 2048 - share).abs().max().max() < 0.07


def test_given_weights_hold_until_a_source_ends(spark):
    data = [(i, "apple " * 500, "a" if i % 2 else None) for i in range(200)]
    got = packed(spark, data, 1024, weights={"a": 3, None: 1}, with_ids=False)
    share = got[(got.id % 2 == 1) & (got.sequence_id < 60)].length.sum() / (60 * 1024)
    assert abs(share - 0.75) < 0.02
    assert packed(spark, [], 64).empty
