"""Substring de-duplication: remove word passages that occur earlier in the corpus.

Every window of 20 words whose words also stand, in this order, earlier in the corpus
(in a document with a smaller id, or before in the same one) is a repeat, and all words under
repeated windows are removed.

Comparing all windows of all documents is dear, and most occur once.  A count-min
sketch sorts these out: each task counts in a sparse sketch, the sketches are
merged, and only windows whose estimate is two or more go on to the exact second
pass.  An estimate is never too low, so no repeat is lost.  To keep the sketch
small, it counts one landmark per window, the least hash among its shorter word
sequences; neighbouring windows mostly share theirs, and equal windows always
have equal ones.  The sketch has a fixed size: with more text it lets more windows through, and the
result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.blocks import ask_corpus, finish, from_planes, in_blocks, planes
from tidelog.llm.tables import read_table
from tidelog.llm.words import Runs, covered, find_words, gram_hashes, per_text, slices

WINDOW = 20
LANDMARK = 10  # words of the sequences whose least hash stands for a window
_SEGMENT_BITS = 20  # cells merged by one task, as a power of two


@dataclass(frozen=True)
class Sketch:
    """Count-min rows as bits: whether a cell was counted twice or more."""

    bits: tuple[np.ndarray, ...]
    cell_bits: int

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        for row, bits in enumerate(self.bits):
            at = cells(hashes, row, self.cell_bits)
            out &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return out


def cells(hashes: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    return (hashes * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[row]) >> np.uint64(64 - cell_bits)).astype(np.int64)


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = choose(values[: len(values) - step], values[step:])
        done += step
    return values


def windows(words: Runs, window: int, landmark: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and landmark of each window inside a text, and the landmark of every place that is one."""
    at, value = gram_hashes(words, window)
    if not len(at):
        return at, value, value, value
    short = np.zeros(len(words), np.uint64)
    inner, hashes = gram_hashes(words, landmark)
    short[inner] = hashes
    span = window - landmark + 1
    least = _sliding(short, span, np.minimum)[at]
    # A place is a landmark if it is the least of some window over it: of these minima the greatest is its own hash.
    minima = np.zeros(len(words) + span - 1, np.uint64)
    minima[at + span - 1] = least
    greatest = _sliding(minima, span, np.maximum)
    chosen = short[(greatest == short) & (short > 0)]
    return at, value, least, chosen


def sketch_corpus(docs: DataFrame, text_col: str, window: int, landmark: int, cell_bits: int) -> Sketch:
    """Count all landmarks of ``docs``; what comes to the driver is 2 * 2**cell_bits bits."""
    segments = 1 << max(0, cell_bits - _SEGMENT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [windows(find_words(part.column(0)), window, landmark)[3] for batch in batches for part in slices(batch, text_col)]
        hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        for row in range(2):
            at, n = np.unique(cells(hashes, row, cell_bits), return_counts=True)
            cut = np.searchsorted(at, np.arange(segments + 1) << _SEGMENT_BITS)
            value = np.diff(at, prepend=0) << 1 | (n > 1)
            for k in np.flatnonzero(np.diff(cut)):
                own = value[cut[k] : cut[k + 1]].copy()
                own[0] = (at[cut[k]] - (k << _SEGMENT_BITS)) << 1 | (n[cut[k]] > 1)
                yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "segment": pa.array([k], pa.int32()), "cells": pa.array([planes(own)], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << _SEGMENT_BITS, np.uint8)
        for sparse in table.column("cells"):
            value = from_planes(sparse)
            at = np.cumsum(value >> np.uint64(1)).astype(np.int64)
            counts[at] = np.minimum(2, counts[at] + 1 + (value & np.uint64(1)).astype(np.uint8))
        return pa.table({"row": table.column("row")[:1], "segment": table.column("segment")[:1], "bits": pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())})

    merged = docs.select(text_col).mapInArrow(count, "row int, segment int, cells binary").groupBy("row", "segment").applyInArrow(merge, "row int, segment int, bits binary")
    bits = np.zeros((2, segments << _SEGMENT_BITS >> 3), np.uint8)
    for row, segment, some in merged.toLocalIterator():
        bits[row, segment << _SEGMENT_BITS >> 3 : segment + 1 << _SEGMENT_BITS >> 3] = np.frombuffer(some, np.uint8)
    return Sketch(tuple(bits), cell_bits)


def join_kept(words: Runs, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text, joined by one space: bytes and offsets."""
    chosen = np.flatnonzero(keep)
    doc = np.searchsorted(words.first, chosen, "right") - 1
    inner = chosen[:-1][doc[1:] == doc[:-1]]  # a white space character follows each kept word but a text's last
    data = words.data.copy()
    data[words.end[inner]] = 0x20
    change = np.zeros(len(data) + 2, np.int8)
    change[words.start[chosen]] += 1
    end = words.end[chosen].copy()
    end[:-1][doc[1:] == doc[:-1]] += 1
    change[end] -= 1
    take = np.cumsum(change[: len(data)], dtype=np.int8) > 0
    return data[take], np.concatenate([[0], np.cumsum(take)])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, landmark: int = LANDMARK, cell_bits: int = 27) -> DataFrame:
    """One row per document: its id, the words it had and lost, and the text that is left, joined by single spaces.

    Documents count in order of their ids, which are whole numbers; those without one come last.  Of several rows
    with one id, the order is that of their texts.  Null counts as the empty text.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_corpus(docs, text_col, window, landmark, cell_bits))
    blocks, n = in_blocks(docs, id_col, text_col)

    def candidates(words: Runs) -> tuple[np.ndarray, np.ndarray]:
        at, value, least, _ = windows(words, window, landmark)
        maybe = sketch.value.repeated(least)
        return at[maybe], value[maybe]

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(table.column("text"))
        at, value = candidates(words)
        keys, first = np.unique(value, return_index=True)
        rank = table.column("rank").to_numpy()
        return keys, rank[np.searchsorted(words.first, at[first], "right") - 1].view(np.uint64)

    def is_later(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        if not len(keys):
            return keys
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ranks = ranks.view(np.int64)
        least = np.minimum.reduceat(ranks, begins)
        return (ranks > np.repeat(least, np.diff(np.append(begins, len(keys))))).astype(np.uint64)

    def clean(table: pa.Table, later: np.ndarray) -> pa.Table:
        words = find_words(table.column("text"))
        at, value = candidates(words)
        _, first, which = np.unique(value, return_index=True, return_inverse=True)
        repeat = np.ones(len(at), bool)
        repeat[first] = False
        if len(at):
            repeat |= later[which].astype(bool)
        gone = covered(len(words), at[repeat], window)
        data, ends = join_kept(words, ~gone)
        offsets = ends[np.append(words.start, len(words.data))[words.first]] if len(words) else np.zeros(table.num_rows + 1, np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), table.num_rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        columns = {id_col: table.column("id"), "n_words": pa.array(words.counts), "n_removed": pa.array(per_text(gone, words.first)), text_col: texts.cast(pa.string())}
        return pa.table(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    return finish(blocks, ask_corpus(blocks, n, ask, is_later), clean, f"`{id_col}` {kind}, n_words long, n_removed long, `{text_col}` string")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a checksum."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
