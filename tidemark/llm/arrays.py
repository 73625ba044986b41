"""Texts of an Arrow batch as one numpy buffer: words, hashes and window minima.

All texts of a batch lie one after another in one byte array, so that a few
array operations handle thousands of texts.  Positions are positions in that
array; nothing ever spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15   # an odd number with mixed bits, so that it has an inverse modulo 2**64
SLICE_BYTES = 1 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in any of the ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_BLANK = ~byte_class((9, 13), (32, 32))


class Words(NamedTuple):
    """Words of all texts: first byte, end, and number of the text each lies in."""
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a string array of about ``size`` bytes: number of the
    first text, bytes, and where each text starts (and the last ends).  A
    null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def pieces(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like :func:`slices`, but a text longer than ``size`` comes as several
    parts with the same number, cut at blanks (between characters where a
    part has none), so that no text has to be worked on in one piece."""
    for first, data, offsets in slices(texts, size):
        begin = 0
        while len(data) - begin > size and len(offsets) == 2:
            end = begin + size
            blank = np.flatnonzero(~NOT_BLANK[data[begin:end]])
            if len(blank):
                end = begin + int(blank[-1]) + 1
            else:
                while data[end] & 0xC0 == 0x80:
                    end -= 1
            yield first, data[begin:end], np.array([0, end - begin])
            begin = end
        yield first, data[begin:], offsets if begin == 0 else np.array([0, len(data) - begin])


def words(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray = NOT_BLANK) -> Words:
    """Maximal runs of bytes that ``of_word`` allows."""
    inside = of_word[data]
    fresh = np.zeros(len(data) + 1, bool)     # where a text starts
    fresh[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | fresh[:-1]))
    end = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return Words(start, end, np.searchsorted(offsets, start, side="right") - 1)


class Powers:
    """Powers of the base and of its inverse modulo 2**64, made where they are
    needed: functions that are sent to executors take them along empty."""

    def __init__(self):
        self.made = [np.ones(1, np.uint64)] * 2

    def __reduce__(self):
        return Powers, ()

    def up_to(self, n: int) -> list[np.ndarray]:
        if len(self.made[0]) < n:
            self.made = []
            for base in (BASE, pow(BASE, -1, 1 << 64)):
                steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
                steps[0] = 1
                self.made.append(np.cumprod(steps, dtype=np.uint64))
        return self.made


_powers = Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hasher:
    """Hashes of any stretches of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers.up_to(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


class Runs(NamedTuple):
    """Runs of consecutive windows that have the same smallest part.  The
    windows of a run start at ``start`` to ``stop`` - 1."""
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


def window_runs(part_hash: np.ndarray, ends: np.ndarray, window: int, part: int) -> Runs:
    """Group all windows of ``window`` items by the smallest hash among their
    parts of ``part`` items.

    Equal windows have equal parts and so equal keys, wherever they occur;
    neighbouring windows mostly share their smallest part, so there are far
    fewer runs than windows.  ``part_hash`` has the hash of the part that
    starts at each item, ``ends`` for each item the end of its text.
    """
    n, width = len(ends), window - part + 1
    count = n - window + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64))
    padded = np.full(-(-len(part_hash) // width) * width, np.uint64(2**64 - 1))
    padded[:len(part_hash)] = part_hash
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(backward[:count], forward[width - 1:width - 1 + count])
    whole = np.arange(count) + window <= ends[:count]
    change = np.ones(count + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]) | (ends[1:count] != ends[:count - 1])
    at = np.flatnonzero(change)
    good = whole[at[:-1]]
    return Runs(at[:-1][good], at[1:][good], least[at[:-1]][good])


def cut_runs(runs: Runs, most: int) -> Runs:
    """Runs of at most ``most`` windows; a part that repeats within its windows makes longer ones."""
    pieces = -(-(runs.stop - runs.start) // most)
    of = np.repeat(np.arange(len(pieces)), pieces)
    start = runs.start[of] + most * (np.arange(len(of)) - (np.cumsum(pieces) - pieces)[of])
    return Runs(start, np.minimum(start + most, runs.stop[of]), runs.key[of])


def part_hashes(values: np.ndarray, part: int) -> np.ndarray:
    """Hash of the ``part`` items from each item on; parts that span texts occur in no whole window."""
    count = max(0, len(values) - part + 1)
    hasher = Hasher(values)
    return mixed((hasher.sums[part:part + count] - hasher.sums[:count]) * hasher.down[:count] + np.uint64(part))


def as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])
