"""Words and lines of whole Arrow batches as numpy arrays: where each starts, ends, and a 64-bit hash.

A word is a maximal run of characters other than space and the control
characters 0x09 to 0x0D.  These separators are single bytes in UTF-8, so words are
found on the bytes of a text without decoding it, and never cross from one
text into the next.  Null counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # text handled at once, so memory doesn't follow the batch size
_STEP = 1 << 18  # bytes hashed at once: the scratch arrays stay in the CPU's cache

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WRAP = 1 << 64
_INVERSE = pow(_BASE, -1, _WRAP)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % _WRAP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no values merge)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive rows of ``batch`` with at most ``most`` bytes of text, or one longer row."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0)).astype(np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets between them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each run ``data[start:end]``; both arrays ascend."""
    at_start, at_end = np.zeros(len(start), np.uint64), np.zeros(len(end), np.uint64)
    total, scale, sums = 0, 1, np.zeros(_STEP + 1, np.uint64)
    for lo in range(0, len(data), _STEP):
        part = data[lo : lo + _STEP]
        np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)], out=sums[1 : len(part) + 1])
        for points, out in ((start, at_start), (end, at_end)):
            i, j = np.searchsorted(points, (lo, lo + len(part) + (lo + len(part) == len(data))))
            out[i:j] = np.uint64(total) + sums[points[i:j] - lo] * np.uint64(scale)
        total = (total + int(sums[len(part)]) * scale) % _WRAP
        scale = scale * pow(_BASE, _STEP, _WRAP) % _WRAP
    back = _powers(pow(_INVERSE, _STEP, _WRAP), len(data) // _STEP + 1)
    return mix((at_end - at_start) * _DOWN[start % _STEP] * back[start // _STEP] + (end - start).astype(np.uint64))


@dataclass
class Runs:
    """Words or lines of a batch in order: byte ``start`` and ``end``, ``hash``; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The index of each run's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8")


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, accents: bool = False, trim: bool = False, hashed: bool = True) -> Runs:
    """All words of ``texts``.

    ``lower`` maps A to Z to lower case, ``accents`` À to Þ; ``trim`` takes ASCII punctuation off both
    ends of each word and leaves out words that are nothing else; without ``hashed``
    the hashes are left out.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    if accents:
        lead = np.flatnonzero(data[:-1] == 0xC3) + 1
        lead = lead[(data[lead] <= 0x9E) & (data[lead] != 0x97)]  # all but the sign between Ö and Ø
        data = data if lower else data.copy()
        data[lead] += 0x20
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=word[1:-1])
    start = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    end = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    if trim:
        left = np.arange(len(start))
        while len(left := left[_IS_MARK[data[start[left]]]]):
            start[left] += 1
            left = left[start[left] < end[left]]
        left = np.flatnonzero(start < end)
        while len(left := left[_IS_MARK[data[end[left] - 1]]]):
            end[left] -= 1
        start, end = start[keep := start < end], end[keep]
    value = run_hashes(data, start, end) if hashed else np.zeros(0, np.uint64)
    return Runs(data, start, end, value, np.searchsorted(start, offsets))


def find_lines(texts: pa.Array | pa.ChunkedArray) -> Runs:
    r"""All lines of ``texts``, split at each \n and without it; an empty text is one empty line."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return Runs(data, start, end, run_hashes(data, start, end), first)


def gram_hashes(runs: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all ``size`` consecutive words or lines inside one text, and a hash of each."""
    value, length, out, done = runs.hash, 1, None, 0
    step = lambda n: np.uint64(pow(_BASE, n, _WRAP))
    while len(value) and done < size:  # a window of 2k is two windows of k
        if size & length:
            if out is None:
                out = value
            else:
                n = max(0, min(len(out), len(value) - done))
                out = out[:n] * step(length) + value[done : done + n]
            done += length
        n = max(0, len(value) - length)
        value = value[:n] * step(length) + value[length : length + n]
        length *= 2
    last = np.repeat(runs.first[1:], runs.counts)
    at = np.flatnonzero(np.arange(len(runs)) + size <= last)
    return at, mix(out[at]) if len(at) else np.zeros(0, np.uint64)


def covered(n: int, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` (one for all, or one each) that starts at one of ``at``."""
    change = np.zeros(n + 1, np.int64)
    change += np.bincount(at, minlength=n + 1)[: n + 1]
    change -= np.bincount(at + size, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` over the runs of each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def repeats(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (doc, value) pairs in text order: whether the pair occurs twice or more, and whether it occurred before."""
    key = mix(value + doc.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, before


class HashTable:
    """Positions of hashes in a small array, found fast for many hashes of which few are in it."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.sorted = hashes[self.order]
        self.mask = np.uint64((1 << max(16, 4 + int(len(hashes)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (i, j) with ``hashes[i]`` equal to the table's hash j, by rising i."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        low = np.searchsorted(self.sorted, hashes[at], "left")
        n = np.searchsorted(self.sorted, hashes[at], "right") - low
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), self.order[np.repeat(low, n) + within]
