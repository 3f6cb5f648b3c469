"""Token ids of many texts at once, by a ready-made tokenizer.

The tokenizer must treat words between white space one by one, as those that
drop white space do. Each different word is then encoded once and looked up
after that, which gives the same ids as encoding whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from stakelens.llm.words import SPACES, alphabet, words_of

_LETTERS = alphabet(SPACES, fold_case=False)
#: Words are remembered in so many slots, by their hash; the later of two in one slot stays.
_SLOTS = 1 << 22
#: Ids kept for remembered words; beyond that, all are forgotten.
_KEPT = 1 << 24


class WordEncoder:
    """Encodes texts given as one run of UTF-8 bytes; ``end`` is the id that closes each text."""

    def __init__(self, definition: str, end: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = end
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(_SLOTS, np.uint64)
        self.starts, self.sizes = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        self.ids = np.array([self.end], np.uint32)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in ``self.ids``, and their number, after adding them there."""
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        return starts, sizes

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids start (one more at the end)."""
        if len(self.ids) > _KEPT:
            self._forget()
        words = words_of(data, bounds, _LETTERS)
        different, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots = (different & np.uint64(_SLOTS - 1)).astype(np.int64)
        starts, sizes = self.starts[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        new = np.flatnonzero(self.words[slots] != different)
        if len(new):
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(words.starts[first[new]], words.ends[first[new]])]
            starts[new], sizes[new] = self._encoded(texts)
            # Of two new words with one slot, the later one is written to all three arrays.
            self.words[slots[new]], self.starts[slots[new]], self.sizes[slots[new]] = different[new], starts[new], sizes[new]
        # The closing id lies at place 0 and stands like a word behind each text.
        starts, sizes = (np.insert(x[which], words.first[1:], own) for x, own in ((starts, 0), (sizes, 1)))
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.concatenate([[0], stops])[words.first + np.arange(len(words.first))]


@lru_cache(maxsize=1)
def encoder(definition: str, end: int) -> WordEncoder:
    """The worker's encoder, which stays for its next tasks."""
    return WordEncoder(definition, end)
