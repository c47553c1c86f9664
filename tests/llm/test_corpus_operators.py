"""The corpus operators against brute force, exact round trips and rows that are out of the ordinary."""

import json
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, class_lm, html_text, mixing, neighbours, packing, passages, quality, topk
from strata.operators.components import connected_components
from strata.llm.tokens import Encoder
from strata.session import materialize

# Invented words: all texts below are made up for these tests.
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("lon", "der", "fi", "gan") for c in ("a", "es", "um", "or", "ti")]
SCHEMA = "doc_id long, text string, source string, size int, rank int"


def texts(count, seed=0):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.choice([1, 7, 30, 90]))) for _ in range(count)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, 2) for i, t, s in rows], SCHEMA)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD = [(1, None, "a"), (2, "", None), (3, " \t\n", "b"), (4, "one", "a"), (4, "one", "a"), (None, "Two words", None), (5, "x y " * 30000, "é")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (41, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(42)} | {i: 100 for i in range(100, 130)}


def test_token_ids_equal_the_tokenizer_and_pieces_pack_without_gaps(spark):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(vocabulary())
    rows = [(i, t, "a") for i, t in enumerate(texts(60))] + ODD + [(90, "a  b\n\n c d　e it's <|endoftext|> 12,3 🙂 ", "a"), (91, "<|endoftext|><|endoftext|>x<|endoftext|>  ", "a")]
    for ordinary in (True, False):
        model.encode_special_tokens = ordinary
        ids, first = Encoder(vocabulary(), special=not ordinary).encode(pa.array([t for _, t, _ in rows]))
        for i, (_, text, _) in enumerate(rows):
            assert ids[first[i]:first[i + 1]].tolist() == model.encode(text or "", add_special_tokens=False).ids
    got = packing.pack(packing.token_pieces(frame(spark, rows), vocabulary(), 64), 64).toPandas()
    assert got.length.sum() == len(ids) + len(rows) and got.length.between(1, 64).all()
    assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(got.ids, got.ids_crc32))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert got.sequence_id.nunique() <= 1.05 * math.ceil(got.length.sum() / 64)
    assert got[(got.piece > 0)].length.eq(64).all()


def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(3)
    rows = [(i, t, rng.choice("aaaaaaaabbc")) for i, t in enumerate(texts(400, 1))] + [(900, None, None), (901, "last one", None), (902, "", "b")]
    got = mixing.mix(frame(spark, rows)).toPandas()
    assert len(got) == len(rows) and got.taken.le(3 * got["size"]).all() and (got.taken == got.copies * got["size"]).all()
    assert got["size"].sum() == sum(len((t or "").split()) for _, t, _ in rows)
    for _, part in got.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 2
    assert mixing.token_targets([100, 10, 10], [5, 2, 1], 3).tolist() == [75.0, 30.0, 15.0]
    again = mixing.mix(frame(spark, rows[::-1]).repartition(5)).toPandas()
    assert got.sort_values(["id", "taken"]).taken.tolist() == again.sort_values(["id", "taken"]).taken.tolist()
    assert mixing.mix(frame(spark, rows).where("false")).count() == 0


def test_class_model_beats_single_words_on_held_out_texts(spark):
    rng, rows = random.Random(5), []
    for i in range(300):  # each kind of word is followed by the next kind
        kind = rng.randrange(4)
        rows.append((i + 10, " ".join(WORDS[20 * ((kind + j) % 4) + rng.randrange(20)] for j in range(40)), "a"))
    rows += ODD
    held = F.col("doc_id") % 7 == 2
    got = class_lm.score_documents(frame(spark, rows), held, classes=8).toPandas()
    train = [w for i, t, _ in rows if i is None or i % 7 != 2 for w in [*(t or "").lower().split(), None]]
    counts = {w: train.count(w) for w in set(train)}
    for row in got.itertuples():
        text = next(t for i, t, _ in rows if i == row.id or i is None and math.isnan(row.id))  # repeated ids have equal texts
        tokens = [*(text or "").lower().split(), None]
        want = sum(math.log10((counts.get(w, 0) + 1) / (len(train) + len(counts) + 1)) for w in tokens)
        assert row.n_tokens == len(tokens) and row.n_known == sum(w in counts for w in tokens)
        assert abs(row.base_score - want) < 1e-6 * max(1, -want) and row.train_tokens == len(train)
    held_rows = got[got.held_out & (got.n_tokens > 10)]
    assert len(held_rows) > 20 and held_rows.score.sum() > 0.9 * held_rows.base_score.sum()
    assert class_lm.score_documents(frame(spark, []), held).count() == 0


def vectors(spark, count, seed=2):
    rng = np.random.default_rng(seed)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(count, 8)) * 0.3)]
    rows += [(count + i, rows[7][1]) for i in range(9)] + [(5000, None), (5001, [1.0, None] + [0.0] * 6), (5002, [math.nan] * 8), (5003, [math.inf] + [0.0] * 7), (5004, [])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_top_products_are_exact_with_ties(spark):
    rows, df = vectors(spark, 300)
    good = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows[:-5]}
    got = topk.top_k(df, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    for query, part in got.groupby("query_id"):
        want = sorted((-int(v @ good[query]), i) for i, v in good.items() if i != query)[:5]
        assert [(-s, i) for s, i in zip(part.score, part.vec_id)] == want
    assert got.query_id.nunique() == sum(i % 50 == 0 for i in good)
    assert topk.top_k(df.limit(3), F.col("vec_id") == 0).count() == 2 and topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_mostly_the_nearest(spark):
    rows, df = vectors(spark, 1200)
    units = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v in rows[:-5]}
    got, hits = neighbours.nearest(df, F.col("vec_id") % 50 == 7).toPandas(), []
    for query, part in got.groupby("query_id"):
        want = sorted((-round(float(v @ units[query]), 9), i) for i, v in units.items() if i != query)[:5]
        hits.append(len({i for _, i in want} & set(part.vec_id)) / 5)
        assert all(abs(s - units[query] @ units[i]) < 1e-9 for s, i in zip(part.score, part.vec_id))
    assert len(hits) == sum(i % 50 == 7 for i in units) and np.mean(hits) >= 0.9
    opposite = spark.createDataFrame([(0, [1.0, 2.0]), (1, [-1.0, -2.0])], df.schema)
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(opposite, F.col("vec_id") == 0).collect()] == [(0, 1)]


def test_article_is_found_whole():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><p>Site, with news.</p></header><div class="top-menu"><a>Home</a></div>
    <div class="story"><h1>Head &amp; tail</h1><p>First,&nbsp;a  paragraph. It is long enough, surely.<p>No.<ul><li>One<li>Two</ul></div>
    <aside>Read on, please.</aside><section id="comments"><p>I think, that this, is wrong!</p></section><footer>(c)</footer><script>if (a < b) "</p>"</script></body></html>"""
    assert html_text.main_text(page) == "Head & tail\nFirst, a paragraph. It is long enough, surely.\nNo.\nOne\nTwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p><!-- x") == ""
    assert html_text.main_text("plain, a < b text") == "plain, a < b text"


def test_names_of_noise_do_not_hide_what_holds_the_article():
    text = "First, a sentence of the story. It goes on for a while, as they do."
    story, comments = f"<h1>Head</h1><p>{text}</p><p>{text}</p>", '<div class="comments"><p>I think, that this, is wrong!</p></div>'
    for page in (f'<html class="cookie-banner"><body class="has-sidebar">{story}{comments}</body></html>', f'<main id="search"><article class="related">{story}</article></main>{comments}',
                 f'<div class="has-sidebar"><div class="share-widget">{story}</div>{comments}</div>'):
        assert html_text.main_text(page) == f"Head\n{text}\n{text}"


def test_article_keeps_what_stands_beside_its_longest_part():
    text = "First, a sentence of the story. It goes on for a while, as they do."
    long = f"<p>{text}</p>" * 9
    for tag in ("article", "div"):
        page = f"<body><nav>Home</nav><{tag}><h1>Head</h1><p>A lead, short.</p><section>{long}</section><ul><li>One, last.</ul></{tag}></body>"
        assert html_text.main_text(page).split("\n") == ["Head", "A lead, short.", *[text] * 9, "One, last."]
    page = f"<article><h1>Head</h1><section>{long}</section></article>"
    assert html_text.main_text(page).startswith("Head\n")


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Yes?"), (1, 2, "bob", "Yes?"), (1, 3, "cy", None), (1, 4, "ann", "Bye"),
             (None, 1, "ann", "alone"), (2, 0, "system", "nobody"), (3, None, None, "late")]
    got = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {(r.conv_id, r.assistant): [r.text[s.start:s.start + s.length] for s in r.learn] for r in got}
    assert said == {(1, "ann"): ["Hi < |im_end|>", "Bye"], (1, "bob"): ["Yes?"], (1, "cy"): [""], (None, "ann"): ["alone"], (3, "%unknown"): ["late"]}
    bob = next(r.text for r in got if r.assistant == "bob")
    assert bob.startswith("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nHi") and "<|im_start|>assistant\nYes?<|im_end|>" in bob


def test_speakers_with_like_names_stay_apart_and_later_parts_keep_instructions(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann b", "one"), (1, 2, "ann_b", "two"), (1, 3, None, "three"), (1, 4, "unknown", "four"), (1, 5, "ann b", "five")]
    got = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=3).collect()
    assert {r.assistant for r in got} == {"ann%20b", "ann_b", "%unknown", "unknown"} and len(got) == 8
    assert all(r.text.startswith("<|im_start|>system\nBe brief.<|im_end|>\n") for r in got)
    assert {(r.part, r.text[s.start:s.start + s.length]) for r in got for s in r.learn if r.assistant == "ann%20b"} == {(0, "one"), (1, "five")}


@pytest.mark.parametrize("least", [1, 2, 7, 46])
def test_compact_windows_are_the_large_nodes_of_cartesian_trees(least):
    def nodes(values, begin, end):
        if end - begin < least:
            return set()
        low = min(range(begin, end), key=lambda i: values[i])
        return {(low, min(low - begin, least), min(end - low, least))} | nodes(values, begin, low) | nodes(values, low + 1, end)

    rng = np.random.default_rng(least)
    first = np.cumsum([0, 0, 45, 46, 1, 300, 0, 90])
    values = rng.permutation(first[-1]).astype(np.uint64) + np.uint64(1) << np.uint64(40)
    got = passages.Minima(values, least).compact_windows(first)
    assert set(zip(*(x.tolist() for x in got))) == set().union(*(nodes(values.tolist(), a, b) for a, b in zip(first[:-1].tolist(), first[1:].tolist())))
    assert not len(passages.Minima(values[:0], least).compact_windows(np.zeros(3, np.int64))[0])


def test_repeated_passages_are_cut_from_later_documents(spark):
    rng = random.Random(8)
    draw = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = draw(70), []
    for i in range(12):
        own = draw(80)
        rows.append((i, " ".join(own[:30] + (passage if i % 3 == 0 else []) + own[30:]), "a"))
    near = list(passage)
    near[35] = "changed"
    rows.append((50, " ".join(draw(20) + near + draw(20)), "a"))
    rows += [(i and i + 60, t, s) for i, t, s in ODD]
    found = {r.id: r.spans for r in passages.keyed(frame(spark, rows)).join(passages.repeated_passages(frame(spark, rows)), "key").select("id", "spans").collect()}
    assert set(found) == {0, 3, 6, 9, 50} and [s.first for s in found[0]] == [True] and not found[3][0].first
    assert all((s[0].start, s[0].length) == (30, 70) for i, s in found.items() if i != 50) and found[50][0].length == 70
    left = {r.doc_id: r.text for r in passages.remove_repeats(frame(spark, rows)).collect()}
    assert left[0] == rows[0][1] and left[1] == rows[1][1] and len(left[3].split()) == 80 and len(left[50].split()) == 40 and left[1] is not None


def test_passages_are_found_beside_a_frequent_line_and_with_a_changed_word(spark):
    # Invented texts: many share a line of 25 words and nothing else, some also hold a copy of a passage.
    rng = random.Random(9)
    draw = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(10**6)}" for _ in range(n)]
    line, rows = draw(25), []
    for _ in range(60):
        rows.append((len(rows), " ".join(draw(50) + line + draw(50)), "a"))
    for i in range(120):
        own = draw(50) if i % 2 else draw(17) + line + draw(18)
        near = own[:25] + ["changed"] + own[26:] if i % 2 else own
        rows += [(len(rows) + j, " ".join(draw(30) + part + draw(30)), "a") for j, part in enumerate((own, near))]
    found = passages.keyed(frame(spark, rows)).join(passages.repeated_passages(frame(spark, rows)), "key").select("id").collect()
    assert {r.id for r in found} == set(range(60, 300))


def test_passages_are_found_behind_many_documents_that_share_less(spark):
    # Invented texts: thirty documents hold most of a passage, but too little of it, and two with larger ids hold all.
    rng = random.Random(12)
    draw = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(10**6)}" for _ in range(n)]
    passage = draw(50)
    rows = [(i, " ".join(draw(30) + passage[i % 7:i % 7 + 44] + draw(30)), "a") for i in range(30)]
    rows += [(i, " ".join(draw(30) + passage + draw(30)), "a") for i in (90, 91)]
    pairs = passages.keyed(frame(spark, rows)).join(passages.repeated_passages(frame(spark, rows)), "key").where("id >= 90")
    assert {(r.id, tuple(r.others), *r.spans[0]) for r in pairs.collect()} == {(90, (91,), 30, 50, True), (91, (90,), 30, 50, False)}


@pytest.mark.parametrize("meet", [passages.MEET, 4000])
def test_documents_that_share_too_little_are_moved_once_for_all_others(spark, monkeypatch, meet):
    # Invented texts: sixty documents hold most of a passage, but too little of it, and two more also share what surrounds it.
    rng, written = random.Random(13), []
    draw = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(10**6)}" for _ in range(n)]
    passage = draw(40)
    rows = [(i, " ".join(draw(30) + passage + draw(30)), "a") for i in range(61)]
    longer = draw(4) + passage + draw(8)
    rows += [(i, " ".join(draw(26) + longer + draw(22)), "a") for i in (90, 91)]

    def counted(df, name, *options):
        out = materialize(df, name, *options)
        written.extend([out.count()] if name in ("passage-pairs", "open-documents") else [])
        return out

    monkeypatch.setattr(passages, "materialize", counted)
    monkeypatch.setattr(passages, "MEET", meet)
    found = passages.keyed(frame(spark, rows)).join(passages.repeated_passages(frame(spark, rows)), "key").collect()
    assert {(r.id, tuple(r.others), *r.spans[0]) for r in found} == {(90, (91,), 26, 52, True), (91, (90,), 26, 52, False)}
    assert sum(written) <= 5 * len(rows)


def test_classifier_learns_from_votes(spark):
    rng, rows = random.Random(9), []
    fine = "the of and to in is it that for with".split()
    for i in range(600):
        words = [rng.choice(WORDS + fine * 8) for _ in range(60)]
        kind = "junk" if i % 10 == 0 else "abuse" if i % 10 == 5 else "fine"
        if kind == "junk":
            words = [w + "###" for w in words]
        if kind == "abuse":
            words[10:50:10] = rng.choices(("idiot", "scum", "stupid", "worthless"), k=4)
        rows.append((i, " ".join(words), kind))
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in quality.classify(docs, quality.train(docs)).collect()}
    right = [got[i].keep == (kind == "fine") for i, _, kind in rows]
    assert np.mean(right) > 0.97
    odd = quality.classify(frame(spark, ODD), quality.train(docs)).collect()
    assert len(odd) == len(ODD) and not any(r.keep for r in odd if r.doc_id in (1, 2, 3))
    assert quality.classify(frame(spark, []), quality.train(frame(spark, []))).count() == 0


@pytest.mark.parametrize("votes", [[[1, 1, -1], [0, 0, 0], [1, 0, 1], [-1, -1, -1]]])
def test_label_model_follows_agreement(votes):
    chance = quality.label_model(np.array(votes), np.array([50.0, 900.0, 30.0, 20.0]))
    assert chance[0] > 0.9 and chance[1] < 0.05 and json.dumps(chance.tolist())
