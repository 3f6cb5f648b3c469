"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Texts come as Arrow arrays, whose UTF-8 bytes are read in place. All word
boundaries here are ASCII bytes, so no text has to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 19
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_JOIN = np.uint64(0xA0761D6478BD642F)


class Alphabet(NamedTuple):
    """What each byte counts as: part of a word or not, and its code in hashes."""

    in_word: np.ndarray
    code: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` reads A-Z as a-z."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    code = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        code[ord("A"):ord("Z") + 1] = code[ord("a"):ord("z") + 1]
    return Alphabet(in_word, code)


#: Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


class Words(NamedTuple):
    """Words of some texts: hashes, byte bounds, and each text's first word (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts (one more at the end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts the array into runs of whole texts of about ``SLICE_BYTES``: first, end, bytes, bounds."""
    data, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        yield at, end, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash's step and of its inverse."""
    rows = []
    for step in (_STEP, _STEP_INVERSE):
        row = np.full(size, step, np.uint64)
        row[0] = 1
        rows.append(np.multiply.accumulate(row))
    return rows[0], rows[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def words_of(data: np.ndarray, bounds: np.ndarray, letters: Alphabet) -> Words:
    """Finds and hashes the words of texts given as one run of bytes."""
    inside = letters.in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(starts, low + _BLOCK)))
        high = ends[end - 1]
        up, down = powers(max(2 * _BLOCK, 1 << int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(letters.code[data[low:high]] * up[:high - low], out=sums[1:])
        here = starts[at:end] - low
        hashes[at:end] = (sums[ends[at:end] - low] - sums[here]) * down[here]
        at = end
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, bounds))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring or overlapping runs of words from the hashes of both."""
    return mixed(left * _JOIN + right)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, for all words that have so many after them."""
    if len(hashes) < size:
        return hashes[:0]
    length = 1
    while length < size:
        step = min(length, size - length)
        hashes = joined(hashes[:len(hashes) - step], hashes[step:])
        length += step
    return hashes
