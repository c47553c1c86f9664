"""Token ids of many texts at once, from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken

from strata.llm import words as w

# How the vocabulary's texts are split before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLACES = 1 << 20  # places for pieces of text whose ids a task remembers; a new piece takes the place of an old one


class Encoder:
    """Encodes texts with the vocabulary of a ``tokenizer.json`` file with byte-level BPE.

    The split never joins a word to what stands before the white space in front of it. So a text can be
    cut there, and a piece that occurs again has the same ids again: each distinct piece is encoded
    once, all new ones of a block together. The strings of special tokens in a text count as ordinary text, or with
    ``special`` give those tokens.
    """

    special: dict[str, int] = {}  # strings that give a token of their own
    most = PLACES  # pieces remembered before all are forgotten

    def __init__(self, path: str, special: bool = False):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special = added if special else {}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(visible))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token) and token not in added}
        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.length[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.key, self.slot = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and per text their range."""
        data, offsets = w.bytes_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        start, end, *context = self._pieces(data, offsets)
        hashes = w.hash_ranges(data, start, end, w.EXACT_BYTE)
        if len(self.ends) > self.most:
            self._forget()
        place = (hashes % np.uint64(PLACES)).astype(np.int64)
        slot = self.slot[place]
        missing = np.flatnonzero(self.key[place] != hashes)
        if len(missing):
            new, at, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[at]
            slots = self._learn(data, start[at], end[at], *context)
            slot[missing] = slots[which]
            self.key[place[at]], self.slot[place[at]] = new, slots
        ids, ends = self.ids, self.ends
        size = ends[slot + 1] - ends[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        return ids[np.repeat(ends[slot] - total[:-1], size) + np.arange(total[-1])], total[np.searchsorted(start, offsets)]

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where pieces that are encoded on their own start and end, and what ``_learn`` has to know besides."""
        space = w.is_space(data)
        # The character before a cut must not be white space itself: ASCII, or a letter of two bytes.
        plain = ~space & (data > 32) & (data < 127)
        plain[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & plain[:-1]
        cut[offsets] = True
        raw = data.tobytes() if self.special else b""
        for token in map(str.encode, self.special):
            at = raw.find(token)
            while at >= 0:
                cut[[at, at + len(token)]] = True
                at = raw.find(token, at + len(token))
        edge = np.flatnonzero(cut)
        return edge[:-1], edge[1:], space, plain

    def _learn(self, data, start, end, space, plain) -> np.ndarray:
        """Encode new pieces and return the slots of their ids."""
        together = space[start] & plain[end - 1]
        order = np.concatenate([np.flatnonzero(together), np.flatnonzero(~together)])
        start, end = start[order], end[order]
        size, joined = end - start, int(together.sum())
        spots = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        raw = data[spots].tobytes()
        split = int(size[:joined].sum())
        ids = np.asarray(self.model.encode_ordinary(raw[:split].decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(size[:joined])) + 1
        parts, more, begin = [ids], [], split
        for length in size[joined:].tolist():
            parts.append(np.asarray(self.model.encode(raw[begin:begin + length].decode(), allowed_special="all"), np.uint32))
            more.append(len(parts[-1]))
            begin += length
        ends = np.concatenate([ends, len(ids) + np.cumsum(more, dtype=np.int64)])
        slots = np.empty(len(order), np.int64)
        slots[order] = len(self.ends) - 1 + np.arange(len(order))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, *parts])
        return slots
