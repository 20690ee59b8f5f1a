"""Runs of bytes in whole Arrow batches, and their CRC-32 without a loop over runs.

A CRC is linear: that of a message is the exclusive or of what each byte adds by its distance from the end, and
of a constant for the message's length.  A small table holds what bytes add in a last block.  Longer runs
are cut into blocks from their end, and neighbouring blocks are folded into one until each run has one value.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64  # distances from the end in the table
_STEP = 1 << 15  # blocks looked up at once: the scratch arrays stay in the CPU's cache


def _one_byte_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ np.uint32(0xEDB88320), value >> 1)
    return value


def _after_zeros(first: np.ndarray, n: int) -> np.ndarray:
    """Rows 0 to n - 1: ``first`` as the register stands after so many further zero bytes."""
    rows = [first]
    while len(rows) < n:
        rows.append(rows[-1] >> 8 ^ _TABLE[rows[-1] & 0xFF])
    return np.stack(rows)


_TABLE = _one_byte_table()
_BY_DISTANCE = _after_zeros(_TABLE, BLOCK).reshape(-1)
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(4 * BLOCK)], np.uint32)
# A block further from the end: what each byte of a register becomes after BLOCK zero bytes.
_FURTHER = _after_zeros((np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]), BLOCK + 1)[-1]


def _move(value: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][value & 0xFF] ^ table[1][value >> 8 & 0xFF] ^ table[2][value >> 16 & 0xFF] ^ table[3][value >> 24]


def _of_zeros(size: np.ndarray) -> np.ndarray:
    out = _ZEROS[np.minimum(size, len(_ZEROS) - 1)]
    for n in np.unique(size[size >= len(_ZEROS)]).tolist():
        out[size == n] = zlib.crc32(bytes(n))
    return out


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each ``data[start:end]``; spans may overlap or be empty."""
    size = end - start
    blocks = -(-size // BLOCK)
    span = np.repeat(np.arange(len(start)), blocks)
    behind = np.repeat(np.cumsum(blocks), blocks) - np.arange(len(span)) - 1  # blocks between this one and the end
    to = end[span] - behind * BLOCK
    length = np.minimum(to - start[span], BLOCK)
    value = np.empty(len(span), np.uint32)
    for lo in range(0, len(span), _STEP):
        n, last = length[lo : lo + _STEP], to[lo : lo + _STEP]
        ends = np.cumsum(n)
        distance = np.repeat(ends, n) - np.arange(1, ends[-1] + 1)
        byte = data[np.repeat(last - 1, n) - distance]
        value[lo : lo + _STEP] = np.bitwise_xor.reduceat(_BY_DISTANCE[distance << 8 | byte], ends - n)
    further = _FURTHER
    while behind.any():  # fold pairs of blocks, then pairs of pairs
        odd = np.flatnonzero(behind & 1)
        value[odd] = _move(value[odd], further)
        behind = behind >> 1
        keep = np.flatnonzero(np.concatenate([[True], (span[1:] != span[:-1]) | (behind[1:] != behind[:-1])]))
        value, span, behind = np.bitwise_xor.reduceat(value, keep), span[keep], behind[keep]
        further = _move(further, further)
    out = np.zeros(len(start), np.uint32)
    out[span] = value
    return out ^ _of_zeros(size)


def byte_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes, none crossing from text to text, and the first run of each text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    start = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
    end = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
    return start, end, np.searchsorted(start, offsets)
