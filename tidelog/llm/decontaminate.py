"""Benchmark decontamination: find test items, also edited ones, inside training documents.

An exact match misses an item in which a few words were changed.  Here short
word sequences of each item, rare in the corpus, serve as seeds: a document that holds
one is lined up with the item around it, and a Smith-Waterman alignment of the words
scores how much of the item is there, whatever was replaced, put in or left out.

A seed is rare when its words would seldom meet by chance.  Its own count isn't used,
as an item that leaked into a third of all documents has very frequent seeds.
Word frequencies come from a first pass over the whole corpus.  The items are
broadcast in portions of bounded size, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import HashTable, Runs, find_words, gram_hashes, slices

PORTION_BYTES = 16 << 20  # benchmark text that one pass over the corpus looks for
_CELLS = 2_000_000  # alignment cells held at once


@dataclass(frozen=True)
class Alignment:
    seed_words: int = 3
    rare: float = 1e-7  # chance frequency up to which a seed is used; each item also uses its rarer half
    match: int = 2
    mismatch: int = -1
    gap: int = -1
    least_score: float = 0.6  # of the score of an exact copy


PRODUCTION = Alignment()


def word_counts(docs: DataFrame, text_col: str, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of the hashes in ``wanted`` occurs as a word in all of ``docs``, and how many words there are."""
    table = HashTable(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(wanted) + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch, text_col):
                words = find_words(part.column(text_col), lower=True, accents=True, trim=True)
                counts[:-1] += np.bincount(table.find(words.hash)[1], minlength=len(wanted))
                total += len(words)
        counts[-1] = total
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["i", "n"])

    found = docs.select(text_col).mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n")).collect()  # at most one row per wanted word
    counts = np.zeros(len(wanted) + 1, np.int64)
    for i, n in found:
        counts[i] = n
    return counts[:-1], int(counts[-1])


@dataclass
class Items:
    """A portion of the benchmark: ids, words, and the seeds with the word position of each."""

    ids: list
    words: Runs
    seeds: np.ndarray
    at: np.ndarray
    rules: Alignment

    def __post_init__(self):
        self.table, self.of = HashTable(self.seeds), self.words.doc

    def align(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text and item in it: text, item, score, and the first and last word of the best place, all as arrays."""
        words = find_words(texts, lower=True, accents=True, trim=True)
        at, grams = gram_hashes(words, self.rules.seed_words)
        hit, seed = self.table.find(grams)
        here, there = at[hit], self.at[seed]
        doc, item = words.doc[here], self.of[there]
        size = self.words.counts[item]
        slack = 2 + size // 4
        low = np.maximum(words.first[doc], here - (there - self.words.first[item]) - slack)
        high = np.minimum(words.first[doc + 1], low + size + 2 * slack)
        # Places of one item that overlap become one stretch.
        order = np.lexsort((low, item, doc))
        doc, item, low, high = doc[order], item[order], low[order], high[order]
        if not len(doc):
            return doc, item, np.zeros(0), low, high
        pair = np.concatenate([[0], np.cumsum((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))])
        reach = np.maximum.accumulate(high + pair * (len(words) + 1)) - pair * (len(words) + 1)
        begins = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (low[1:] >= reach[:-1])]))
        doc, item, low, high = doc[begins], item[begins], low[begins], np.maximum.reduceat(high, begins)
        score, last = self._scores(words.hash, item, low, high)
        keep = np.flatnonzero(score >= self.rules.least_score)
        keep = keep[np.lexsort((low[keep], -score[keep], item[keep], doc[keep]))]
        best = np.ones(len(keep), bool)
        best[1:] = (doc[keep][1:] != doc[keep][:-1]) | (item[keep][1:] != item[keep][:-1])
        keep = keep[best]
        return doc[keep], item[keep], score[keep], low[keep] - words.first[doc[keep]], last[keep] - words.first[doc[keep]]

    def _scores(self, text: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best local alignment of each item with ``text[low:high]``, as a share of a perfect one, and the word where it ends."""
        out, last = np.zeros(len(item)), low.copy()
        width = high - low
        order, at = np.argsort(width, kind="stable"), 0
        gap = -self.rules.gap
        while at < len(order):
            n = max(1, min(len(order) - at, _CELLS // int(width[order[-1]] + 1)))
            rows = order[at : at + n]
            at += n
            span = np.arange(int(width[rows[-1]]))
            inside = span < width[rows][:, None]
            there = np.where(inside, text[np.minimum(low[rows][:, None] + span, len(text) - 1)], 0)
            first, size = self.words.first[item[rows]], self.words.counts[item[rows]]
            above = np.zeros((n, len(span) + 1), np.int32)
            top, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
            ramp = gap * np.arange(len(span) + 1, dtype=np.int32)
            for k in range(int(size.max())):
                word = self.words.hash[np.minimum(first + k, len(self.words) - 1)]
                same = (there == word[:, None]) & inside & (k < size)[:, None]
                now = np.zeros_like(above)
                np.maximum(above[:, :-1] + np.where(same, self.rules.match, self.rules.mismatch), above[:, 1:] - gap, out=now[:, 1:])
                np.maximum(now, 0, out=now)
                above = np.maximum.accumulate(now + ramp, axis=1) - ramp  # skipping words of the text, any number at once
                most = above.max(1)
                end = np.where(most > top, above.argmax(1), end)
                top = np.maximum(top, most)
            out[rows] = top / (self.rules.match * size)
            last[rows] = low[rows] + np.maximum(end - 1, 0)
        return out, last


def portions(docs: DataFrame, benchmark: DataFrame, text_col: str, item_id: str, item_text: str, rules: Alignment) -> Iterator[Items]:
    """The benchmark's items with their seeds, in portions of about PORTION_BYTES."""
    items = benchmark.select(benchmark[item_id].alias("id"), benchmark[item_text].alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // PORTION_BYTES)
    for k in range(n):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).distinct().toArrow()
        words = find_words(some.column("text"), lower=True, accents=True, trim=True)
        if not len(words):
            continue
        wanted, which = np.unique(words.hash, return_inverse=True)
        counts, total = word_counts(docs, text_col, wanted)
        chance = np.log10((counts[which] + 1) / (total + 1))
        sums = np.concatenate([[0], np.cumsum(chance)])
        at, seeds = gram_hashes(words, rules.seed_words)
        together = sums[at + rules.seed_words] - sums[at]
        of = words.doc[at]
        order = np.lexsort((together, of))
        rank = np.empty(len(at), np.int64)
        rank[order] = np.arange(len(at)) - np.searchsorted(of[order], of[order])
        use = (together <= np.log10(rules.rare)) | (2 * rank <= np.bincount(of, minlength=len(some))[of])
        yield Items(some.column("id").to_pylist(), words, seeds[use], at[use], rules)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", rules: Alignment = PRODUCTION) -> DataFrame:
    """One row per document and test item found in it: both ids, score, and the words of the document where it lies.

    Items of fewer than ``seed_words`` words can't be found.  Null texts hold nothing; repeated rows and null
    ids are searched like any other; without items or documents the result is empty.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    names = [id_col, "item_id", "score", "first_word", "last_word"]
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, item_id {benchmark.schema[item_id].dataType.simpleString()}, score double, first_word long, last_word long"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in portions(docs, benchmark, text_col, item_id, item_text, rules):
        known = pa.array(items.ids)

        def one(batch: pa.RecordBatch, items: Items = items, known: pa.Array = known) -> pa.RecordBatch:
            doc, item, score, low, high = items.align(batch.column("text"))
            return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc)), known.take(pa.array(item)), pa.array(score), pa.array(low), pa.array(high)], names)

        out = out.unionAll(map_slices(rows, one, schema))
    return out


def keep_clean(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", rules: Alignment = PRODUCTION) -> DataFrame:
    """The rows of ``docs`` in which no test item was found, with all their columns."""
    out = docs
    for items in portions(docs, benchmark, text_col, item_id, item_text, rules):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_col):
                    clean = np.ones(part.num_rows, bool)
                    clean[items.align(part.column(text_col))[0]] = False
                    yield part.filter(pa.array(clean))

        out = out.mapInArrow(run, docs.schema)
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in the corpus, one row per document and item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
