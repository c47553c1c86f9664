"""Token ids from a vocabulary whose tokens never reach over white space."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from strata.llm import words as w
from strata.llm.tokens import Encoder

_ASCII_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_STOP[list(b".,;:!?")] = True


class WordEncoder(Encoder):
    """Encodes texts as the ``tokenizer.json`` file says, without adding special tokens.

    The vocabulary must drop white space, part letters from other characters, and mark the last token of
    each such part with ``</w>``. So words and the stops after them are encoded on their own, each
    distinct one once. Strings of special tokens in a text give those tokens.
    """

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        vocabulary = self.model.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        letter = _ASCII_LETTER[data]
        # Letters from À to ÿ have two bytes; × and ÷ among them are none.
        latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter[:-1] |= latin
        letter[1:] |= latin
        filled = ~w.is_space(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (filled[1:] != filled[:-1]) | (letter[:-1] & _STOP[data[1:]])
        cut[offsets] = True
        edge = np.flatnonzero(cut)
        start, end = edge[:-1], edge[1:]
        return start[filled[start]], end[filled[start]], letter

    def _learn(self, data, start, end, letter) -> np.ndarray:
        """Encode new pieces and return the slots of their ids. Words of letters alone have one last token, so
        they are encoded together."""
        letters = np.concatenate([[0], np.cumsum(letter)])
        word = letters[end] - letters[start] == end - start
        order = np.concatenate([np.flatnonzero(word), np.flatnonzero(~word)])
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(start[order].tolist(), end[order].tolist())]
        joined = int(word.sum())
        together, *rest = self.model.encode_batch_fast([" ".join(pieces[:joined]), *pieces[joined:]], add_special_tokens=False)
        ids = np.asarray(together.ids, np.uint32)
        rest = [one.ids for one in rest]
        ends = np.concatenate([np.flatnonzero(self.last[ids]) + 1, len(ids) + np.cumsum([len(one) for one in rest], dtype=np.int64)])
        slots = np.empty(len(order), np.int64)
        slots[order] = len(self.ends) - 1 + np.arange(len(order))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids, np.asarray([i for one in rest for i in one], np.uint32)])
        return slots


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept with what it has learnt for the next task of the same process."""
    return WordEncoder(path)
