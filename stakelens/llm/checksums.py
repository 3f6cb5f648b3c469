"""CRC-32 of many overlapping byte ranges at once.

Apart from a constant for its length, a text's CRC-32 is the exclusive or of one
contribution per byte, which depends on the byte and on its distance from the
end. Those contributions come from a table, and a reduction over each range
joins them. Ranges longer than the table reaches are cut into blocks from their
end, whose checksums are joined in pairs.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

#: Distances from the end that the table covers; also the length of a block.
REACH = 128
#: Bytes handled at once, so that the arrays stay in the processor's cache.
_CHUNK = 1 << 18


def _advance(state: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """What ``state`` becomes after the zero bytes that the tables ``shift`` stand for."""
    return (shift[0][state & 255] ^ shift[1][(state >> 8) & 255]
            ^ shift[2][(state >> 16) & 255] ^ shift[3][state >> 24])


@lru_cache(maxsize=1)
def _table() -> np.ndarray:
    """Contribution of each byte (column) at each distance from the end (row)."""
    zero = [zlib.crc32(bytes(n + 1)) for n in range(REACH)]
    return np.array([[zlib.crc32(bytes([b]) + bytes(n)) ^ zero[n] for b in range(256)] for n in range(REACH)], np.uint32)


@lru_cache(maxsize=64)
def _shift(power: int) -> np.ndarray:
    """Four tables, one for each byte of a state, that pass it over ``REACH * 2 ** power`` zero bytes."""
    if power:
        half = _shift(power - 1)
        return np.stack([_advance(t, half) for t in half])
    # A state before zeros acts like its four bytes, the lowest first, in place of the first four zeros.
    return np.stack([_table()[REACH - 1 - i] for i in range(4)])


@lru_cache(maxsize=1)
def _short_constants() -> np.ndarray:
    return np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _constants(lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of as many zero bytes."""
    found = _short_constants()[np.minimum(lengths, REACH)]
    for length in np.unique(lengths[lengths > REACH]):
        found[lengths == length] = zlib.crc32(bytes(int(length)))
    return found


def range_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for ranges in order that hold a byte at least and don't overlap."""
    found, at = np.empty(len(starts), np.uint32), 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(starts, low + _CHUNK)))
        high = ends[end - 1]
        kind = np.int32 if high - low < 1 << 30 else np.int64
        found[at:end] = _checksums(data[low:high], (starts[at:end] - low).astype(kind), (ends[at:end] - low).astype(kind))
        at = end
    return found


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    # Distance of each byte from the end of its range; bytes between two ranges count to the later one.
    away = np.repeat(ends, np.diff(ends, prepend=ends[:1] * 0))
    away -= np.arange(1, len(data) + 1, dtype=away.dtype)
    away &= REACH - 1
    away <<= 8
    away += data
    parts = np.append(_table().ravel()[away], np.uint32(0))
    blocks = -(-lengths // REACH)
    last = np.cumsum(blocks) - 1
    cuts, stops = starts, ends
    if last[-1] >= len(starts):
        # Blocks are counted from a range's end, so only its first may be short.
        left = np.repeat(last, blocks) - np.arange(last[-1] + 1)
        stops = np.repeat(ends, blocks) - left * REACH
        cuts = np.maximum(stops - REACH, np.repeat(starts, blocks))
    bounds = np.stack([cuts, stops], 1).ravel()
    found = np.bitwise_xor.reduceat(parts, bounds)[::2]
    sums = found[last]
    for i in np.flatnonzero(blocks > 1):
        own, power = found[last[i] + 1 - blocks[i]:last[i] + 1], 0
        while len(own) > 1:
            if len(own) % 2:
                own = np.concatenate([np.zeros(1, np.uint32), own])
            own = _advance(own[::2], _shift(power)) ^ own[1::2]
            power += 1
        sums[i] = own[0]
    return sums ^ _constants(lengths)
