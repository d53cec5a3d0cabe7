"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level BPE never joins characters across a word boundary, so a text's ids
are the ids of its words one after another. Words are found and looked up with
numpy; only new ones go through the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from recordflow.llm.rolling import _BASE, _INVERSE, _powers, flat_bytes, mix

# Words that a worker remembers before it starts afresh, at about 40 bytes each.
REMEMBERED_WORDS = 3_000_000

_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Ids for a byte-level BPE file whose pattern attaches one space to the word after it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.id_bytes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            # Ordinary ids are spelled with one character for each byte.
            self.id_bytes[i] = len(special.get(i, token))
        self.special_first = [t[0] for t in special.values() if t]
        self._forget()

    def _forget(self) -> None:
        self.prints = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of the texts in it. No special ids are added."""
        data, bounds = flat_bytes(column)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        begin = self._word_starts(data, bounds)
        stop = np.append(begin[1:], len(data))
        prints = mix(np.add.reduceat((data + np.uint64(1)) * _powers(_BASE, len(data)), begin) * _powers(_INVERSE, len(data))[begin])
        words, first, of = np.unique(prints, return_index=True, return_inverse=True)
        at = self._look_up(words, data, begin[first], stop[first])
        lengths = self.lengths[at][of]
        ids = self.ids[ranges(self.starts[at][of], lengths)]
        totals = np.append(0, np.cumsum(lengths, dtype=np.int64))
        return ids, totals[np.searchsorted(begin, bounds)]

    def _word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where texts can be cut: before a space or line feed that a visible character follows."""
        cut = np.zeros(len(data), dtype=bool)
        after = data[1:]
        # White space beyond ASCII begins with the bytes C2, E1, E2 or E3; no cut is made before those.
        visible = ((after > 32) & (after < 127)) | ((after > 0xC2) & ((after < 0xE1) | (after > 0xE3)))
        for first in self.special_first:
            # White space before a special token is a word of its own.
            visible &= after != first
        cut[:-1] = ((data[:-1] == 32) | (data[:-1] == 10)) & visible
        full = bounds[1:] > bounds[:-1]
        cut[bounds[1:][full] - 1] = False
        cut[bounds[:-1][full]] = True
        return np.flatnonzero(cut)

    def _look_up(self, words: np.ndarray, data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Places of ``words`` in this table, after new ones are encoded and added."""
        if len(self.prints) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.prints, words)
        new = np.ones(len(words), dtype=bool)
        inside = at < len(self.prints)
        new[inside] = self.prints[at[inside]] != words[at < len(self.prints)]
        if new.any():
            found, lengths = self._encode_words(data, begin[new], stop[new])
            starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
            self.ids = np.append(self.ids, found)
            self.starts = np.insert(self.starts, at[new], starts)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.prints = np.insert(self.prints, at[new], words[new])
            at = np.searchsorted(self.prints, words)
        return at

    def _encode_words(self, data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and how many each word has.

        Words that begin with white space and end in a visible character are
        encoded in one text, as joining them changes nothing; the bytes that
        each id stands for tell them apart.
        """
        end, lead = data[stop - 1], data[np.maximum(stop - 2, 0)]
        spaced = (data[begin] <= 32) & (((end > 32) & (end < 127)) | ((end > 127) & (lead > 0xC2) & (lead < 0xE0)))
        order = np.argsort(spaced, kind="stable")
        begin, sizes = begin[order], (stop - begin)[order]
        raw, alone = data[ranges(begin, sizes)].tobytes(), int((~spaced).sum())
        ends = np.cumsum(sizes)
        edges = np.unique(np.concatenate([[0], ends[: alone + 1 : 1], ends[alone::500], ends[-1:]]))
        texts = [raw[a:b].decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)])
        reached = np.searchsorted(np.cumsum(self.id_bytes[ids]), ends, side="left") + 1
        lengths = np.diff(reached, prepend=0)
        back = np.argsort(order, kind="stable")
        return ids[ranges((reached - lengths)[back], lengths[back])], lengths[back].astype(np.int32)
