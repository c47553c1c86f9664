"""Which tokens of two tokenizers stand for the same stretches of text.

Tokens that cover a common byte overlap. Where both tokenizers end a token, the text falls into groups, and all tokens
of a group are linked. How many documents hold a pair of ids linked tells which ids of one vocabulary
stand for which of the other, as needed to carry embeddings or scores from one model to another.

Links come from products of sparse matrices. Neither tokenizer joins a word to the white space after it, so
each distinct word is aligned once. Documents travel in blocks; a block asks once for the counts of all its pairs.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as w
from strata.llm.sparse import incidence, product, transposed
from strata.llm.tokens import Encoder
from strata.session import load_table, materialize

SPACE = "▁"  # stands for a space in the pieces of the second vocabulary
BLOCKS_PER_FILE = 8  # a block takes megabytes, and a file's blocks are read at once
SUMS = ["n_a", "n_b", "n_groups", "n_overlaps", "n_links"]


def link(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two token sequences over the same bytes, given the tokens' lengths.

    Returns each token's group for either side, the number of overlaps of each a-token, and all linked pairs of places (a, b).
    """
    bytes_ = int(size_a.sum())
    covers = lambda size: incidence(np.repeat(np.arange(len(size)), size), np.arange(bytes_), len(size), bytes_)
    overlaps = product(covers(size_a), transposed(covers(size_b)))
    # A group begins where no token of b reaches over from the token of a before.
    low, high = overlaps.column[overlaps.first[:-1]], overlaps.column[overlaps.first[1:] - 1]
    group_a = np.cumsum(np.concatenate([[0], low[1:] > high[:-1]])) if len(low) else low
    group_b = np.zeros(len(size_b), np.int64)
    group_b[overlaps.column] = group_a[overlaps.row()]
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    member = lambda group: incidence(np.arange(len(group)), group, len(group), groups)
    links = product(member(group_a), transposed(member(group_b)))
    return group_a, group_b, np.diff(overlaps.first), links.row(), links.column


class Aligner(Encoder):
    """Aligns texts, each with a space before it. ``encode`` gives the numbers of their words, under which the alignment is kept."""

    most = 1 << 18  # a word's alignment takes far more memory than its ids

    def __init__(self, byte_path: str, piece_path: str):
        self.a = Encoder(byte_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        self.space = self.b.piece_to_id(SPACE)
        self.width = len(names)
        self.pairs = len(self.a.length) * self.width  # pairs of ids are known as a * width + b
        self.written = [f"{i}{mark}".encode() for i in range(max(len(self.a.length), self.width)) for mark in ",|;"]
        self._forget()

    def _forget(self) -> None:
        super()._forget()
        self.sums, self.broken, self.text = np.zeros((0, len(SUMS)), np.int64), np.zeros(0, bool), []
        self.pair, self.pair_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """The second vocabulary joins some white space to what stands before it, but never a space, tab or line feed."""
        start, _, *context = super()._pieces(data, offsets)
        start = start[~np.isin(data[start], list(b"\r\x0b\x0c"))]
        return start, np.append(start[1:], len(data)), *context

    def _tokens_b(self, pieces: list[str]) -> list[list[int]]:
        """Ids of words that stand inside a text; the model itself puts a space before what it gets."""
        found = self.b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        return [[self.space] if p == " " else ids if p[0] == " " else ids[1:] for p, ids in zip(pieces, found)]

    def _learn(self, data, start, end, space, plain) -> np.ndarray:
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        ids_a, first_a = self.a.encode(pa.array(pieces))
        found = self._tokens_b(pieces)
        ids_b = np.array([i for ids in found for i in ids], np.int64)
        first_b = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        broken = np.array([b"".join(map(self.bytes_b.__getitem__, ids)) != p.encode() for ids, p in zip(found, pieces)])
        keep = lambda ids, first: (ids[np.repeat(~broken, np.diff(first))], np.concatenate([[0], np.cumsum(np.where(broken, 0, np.diff(first)))]))
        (ids_a, first_a), (ids_b, first_b) = keep(ids_a.astype(np.int64), first_a), keep(ids_b, first_b)

        group_a, group_b, overlaps, at_a, at_b = link(self.a.length[ids_a], self.length_b[ids_b])
        owner = np.repeat(np.arange(len(pieces)), np.diff(first_a))
        per_piece = lambda where, count=None: np.bincount(where, count, len(pieces)).astype(np.int64)
        opens = np.flatnonzero(np.diff(group_a, prepend=-1))
        sums = np.stack([np.diff(first_a), np.diff(first_b), per_piece(owner[opens]), per_piece(owner, overlaps), per_piece(owner[at_a])], axis=1)

        # Both sides' ids in the order in which groups are written, each with the mark that follows it.
        closes = lambda group: np.diff(group, append=-1) != 0
        code = np.concatenate([ids_a * 3 + closes(group_a), ids_b * 3 + 2 * closes(group_b)])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        written = list(map(self.written.__getitem__, code[order].tolist()))
        ends = (first_a + first_b).tolist()
        self.text += [b"".join(written[a:b]) for a, b in zip(ends, ends[1:])]

        slots = len(self.broken) + np.arange(len(pieces))
        self.sums, self.broken = np.concatenate([self.sums, sums]), np.concatenate([self.broken, broken])
        self.pair = np.concatenate([self.pair, ids_a[at_a] * self.width + ids_b[at_b]])
        self.pair_ends = np.concatenate([self.pair_ends, self.pair_ends[-1] + np.cumsum(sums[:, -1])])
        self.ids, self.ends = np.arange(len(self.broken)), np.arange(len(self.broken) + 1)
        return slots

    def block(self, ids: pa.Array, texts: pa.Array) -> dict:
        """All that is known of a block of documents before pairs are counted over the corpus."""
        texts = texts.cast(pa.large_string())
        spaced = pc.binary_join_element_wise(*(x if x is texts else pa.scalar(x, pa.large_string()) for x in (" ", texts, "")))
        word, first = self.encode(spaced)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        broken = (np.bincount(owner, self.broken[word], len(texts)) > 0) | np.asarray(pc.equal(texts, "").fill_null(True))
        word, owner = word[~broken[owner]], owner[~broken[owner]]
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        running = np.concatenate([np.zeros((1, len(SUMS)), np.int64), np.cumsum(self.sums[word], axis=0)])
        sums = running[first[1:]] - running[first[:-1]]

        size = np.diff(self.pair_ends)[word]
        total = np.concatenate([[0], np.cumsum(size)])
        held = np.repeat(owner, size) * self.pairs + self.pair[np.repeat(self.pair_ends[word] - total[:-1], size) + np.arange(total[-1])]
        held, times = np.unique(held, return_counts=True)
        pair, at, docs = np.unique(held % self.pairs, return_inverse=True, return_counts=True)
        numbers = word.tolist()
        digests = [hashlib.sha256(b"".join(map(self.text.__getitem__, numbers[a:b]))[:-1]).hexdigest() if b > a else "" for a, b in zip(first.tolist(), first[1:].tolist())]
        return {"id": ids, **dict(zip(SUMS, sums.T)), "groups_sha256": digests, "pair": pair, "docs": docs, "at": at.astype(np.int32), "times": times.astype(np.int32),
                "held": np.diff(np.searchsorted(held, np.arange(len(texts) + 1) * self.pairs))}


@lru_cache(1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two files, kept with what it has learnt for the next task of the same process."""
    return Aligner(byte_path, piece_path)


def aligned_blocks(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of aligned documents, written once: per document its sums, the digest of its groups and the pairs that it
    holds linked; per block each distinct pair and in how many of its documents it is."""
    per_doc = {"id": "long", **dict.fromkeys(SUMS, "long"), "groups_sha256": "string", "held": "long"}
    schema = per_doc | {"pair": "long", "docs": "long", "at": "int", "times": "int"}

    def run(batches):
        known = aligner(byte_path, piece_path)
        for batch in batches:
            for block in w.blocks(batch):
                found = known.block(block.column("id"), block.column("text"))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(found[c])], pa.int32()), found[c] if c == "id" else pa.array(found[c])) for c in schema]
                yield pa.RecordBatch.from_arrays(lists, list(schema))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(run, ", ".join(f"{c} array<{kind}>" for c, kind in schema.items()))
    return materialize(found.select(F.monotonically_increasing_id().alias("block"), "*"), "aligned-blocks", BLOCKS_PER_FILE)


def pair_counts(blocks: DataFrame, width: int) -> DataFrame:
    """For each pair of ids ever linked, in how many documents it is, and the most that any pair with the same a-id reaches: ``pair, docs, most``.
    ``width`` is the size of the second vocabulary: a pair is ``a * width + b``."""
    counts = blocks.select(F.inline(F.arrays_zip("pair", "docs"))).groupBy("pair").agg(F.sum("docs").alias("docs"))
    return counts.withColumn("most", F.max("docs").over(Window.partitionBy(F.expr(f"pair div {width}"))))


def align(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (a) and of a sentencepiece model (b) over every text with a space before it.

    Returns per row ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, n_overlaps``. A pair of ids counts the documents that hold it linked;
    n_best counts links whose pair has the highest count of its a-id, count_sum adds up the counts of all links. A null or
    empty text, and one that the second vocabulary cannot give back byte by byte, has no tokens: its numbers are 0 and its digest is
    empty. A repeated row counts as one more document. An empty table gives no rows. Other columns are ignored.
    """
    blocks = aligned_blocks(docs, byte_path, piece_path, id_col, text_col)
    width = sentencepiece.SentencePieceProcessor(model_file=piece_path).vocab_size()
    counts = pair_counts(blocks, width)
    answers = (blocks.select("block", F.explode("pair").alias("pair")).join(counts, "pair")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "docs", "most"))).alias("answer")))
    numbers = [*SUMS, "n_best", "count_sum"]

    def finish(block: pa.Table) -> pa.Table:
        row = {c: block.column(c)[0].values for c in ("id", *SUMS, "groups_sha256", "held", "at", "times")}
        at, times, held = (np.asarray(row[c]) for c in ("at", "times", "held"))
        answer = block.column("answer")[0].values
        docs, most = (np.asarray(answer.field(c))[at] if len(at) else np.zeros(0, np.int64) for c in ("docs", "most"))
        ends = np.concatenate([[0], np.cumsum(held)])
        per_doc = lambda x: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[ends])
        return pa.Table.from_arrays([row["id"], *(row[c] for c in SUMS), pa.array(per_doc(times * (docs == most))), pa.array(per_doc(times * docs)), row["groups_sha256"]],
                                    ["id", *numbers, "groups_sha256"])

    # One block at a time: a task's blocks together may not fit in memory.
    found = (blocks.drop("pair", "docs").join(answers, "block", "left").groupBy("block")
             .applyInArrow(finish, f"id long, {', '.join(f'{c} long' for c in numbers)}, groups_sha256 string"))
    return found.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def aligned_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document. The folder of the vocabulary files may be named by argument;
    otherwise it is the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = align(load_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
