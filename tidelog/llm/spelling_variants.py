"""Spelling variants: words one letter apart, each led to the commonest form of its group.

Comparing all words with each other is out of the question, and joining on every possible edit would shuffle
hundreds of strings per word.  So the vocabulary goes into Bloom filters first, one per
word length, and tasks probe these with the hashes of all edits of their words.  The hash is a polynomial over
letters, so an edit costs a few operations and no string is built.  Only edits that a filter
may hold are spelled out and joined with the vocabulary, which sorts out the false ones.

Each pair is found once: from the longer word by a deletion, or from the word with the lesser letter by a
replacement.  Filters are broadcast in pieces of bounded size; a large vocabulary takes more passes, and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.spans import byte_runs
from tidelog.llm.words import mix, run_hashes, slices, text_bytes
from tidelog.operators.ordering import reliable_checkpoint

LEAST_LETTERS = 5
LEAST_COUNT = 3
TIMES = 2  # how much commoner than a word its form has to be
PASS_BLOCKS = 4 << 20  # 64-bit blocks of the filters broadcast at once: 32 MB
_BITS_PER_WORD = 24
_LEAST_BLOCKS = 1024
_LONGEST_SHARD = 63  # longer words share the last filter
_LETTERS_AT_ONCE = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LENGTHS = np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.bitwise_or.reduce([np.uint64(1) << (mix(np.arange(1 << 14, dtype=np.uint64)) >> np.uint64(6 * k) & np.uint64(63)) for k in range(5)])
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)  # as code points

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), 0xC3]] = True  # 0xC3 begins all letters from À to ÿ


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n): runs of Latin letters, A to Z in lower case, with how often they occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                data, offsets = text_bytes(part.column(text_col))
                data = _LOWER[data]
                inside = _IS_LETTER[data]
                inside[1:] |= data[:-1] == 0xC3
                start, end, _ = byte_runs(inside, offsets)
                seconds = np.concatenate([[0], np.cumsum(data == 0xC3)])
                able = end - start - (seconds[end] - seconds[start]) >= least_letters
                start, end = start[able], end[able]
                _, first, n = np.unique(run_hashes(data, start, end), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


class Letters:
    """The letters of many words in a row, with the parts of each word's hash."""

    def __init__(self, words: pa.Array):
        data, offsets = text_bytes(words)
        second = np.zeros(len(data), bool)
        second[1:] = data[:-1] == 0xC3
        keep = data != 0xC3
        self.code = (data + np.where(second, 0x40, 0).astype(np.uint8))[keep]
        self.first = np.concatenate([[0], np.cumsum(keep)])[offsets]
        self.length = np.diff(self.first)
        self.word = np.repeat(np.arange(len(self.length)), self.length)
        self.place = np.arange(len(self.code)) - self.first[self.word]
        scale = np.full(max(1, int(self.length.max(initial=1))), _BASE, np.uint64)
        scale[0] = 1
        self.scale = np.multiply.accumulate(scale)[self.place]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[self.code] * self.scale, dtype=np.uint64)])
        self.total = self.sums[self.first[1:]] - self.sums[self.first[:-1]]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Places whose letter may go, one in each run of equal letters, and the sums that are left."""
        same = np.zeros(len(self.code), bool)
        same[1:] = (self.code[1:] == self.code[:-1]) & (self.word[1:] == self.word[:-1])
        at = np.flatnonzero(~same)
        word = self.word[at]
        before = self.sums[at] - self.sums[self.first[word]]
        return at, before + (self.sums[self.first[word + 1]] - self.sums[at + 1]) * _INVERSE

    def replacements(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Places with a letter before ``letter``, and the sums of their words with it there."""
        at = np.flatnonzero(self.code < letter)
        return at, self.total[self.word[at]] + (_VALUES[letter] - _VALUES[self.code[at]]) * self.scale[at]


class Filters:
    """Where words of each length lie in the filters: ``blocks[length]`` blocks from ``base[length]`` on."""

    def __init__(self, words_by_length: dict[int, int]):
        n = np.zeros(_LONGEST_SHARD + 1, np.int64)
        for length, words in words_by_length.items():
            n[length] = max(_LEAST_BLOCKS, -(-words * _BITS_PER_WORD // 64))
        self.blocks, self.base, self.size = n.astype(np.uint64), np.cumsum(n) - n, int(n.sum())

    def find(self, total: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, -1 if none has its length, and its bits there."""
        value = mix(total + length.astype(np.uint64) * _LENGTHS)
        shard = np.minimum(length, _LONGEST_SHARD)
        at = self.base[shard] + ((value >> np.uint64(32)) * self.blocks[shard] >> np.uint64(32)).astype(np.int64)
        return np.where(self.blocks[shard] > 0, at, -1), _MASKS[(value & np.uint64(len(_MASKS) - 1)).astype(np.int64)]


def _by_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, "word", _LETTERS_AT_ONCE)


def _fill(words: DataFrame, filters: Filters, low: int, high: int) -> np.ndarray:
    """Blocks ``low`` to ``high`` of the filters, put together by Spark."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_letters(batches):
            letters = Letters(part.column("word"))
            at, bits = filters.find(letters.total, letters.length)
            here = (at >= low) & (at < high)
            yield pa.RecordBatch.from_arrays([pa.array((at[here] - low).astype(np.int32)), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    marked = words.select("word").mapInArrow(mark, "block int, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(high - low, np.uint64)
    out[marked.column("block").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)
    return out


def near_words(words: DataFrame, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """Rows (word, near, near_n) for all words of ``words`` (columns word, n; no word twice) that are one letter apart, both ways."""
    by_length = words.groupBy(F.least(F.length("word"), F.lit(_LONGEST_SHARD)).alias("length")).count().collect()
    filters = Filters({row.length: row["count"] for row in by_length})
    spark, found = words.sparkSession, None
    for low in range(0, max(1, filters.size), pass_blocks):
        high = min(low + pass_blocks, filters.size)
        held = spark.sparkContext.broadcast(_fill(words, filters, low, high))

        def probe(batches: Iterator[pa.RecordBatch], low=low, high=high, held=held) -> Iterator[pa.RecordBatch]:
            for part in _by_letters(batches):
                letters, names, edits, source = Letters(part.column("word")), part.column("word").to_pylist(), [], []

                def maybe(at: np.ndarray, total: np.ndarray, shorter: int) -> Iterator[tuple[int, int]]:
                    block, bits = filters.find(total, letters.length[letters.word[at]] - shorter)
                    if low or high < filters.size or shorter:
                        here = np.flatnonzero((block >= low) & (block < high))
                        at, block, bits = at[here], block[here], bits[here]
                    at = at[held.value[block - low] & bits == bits]
                    return zip(letters.word[at].tolist(), letters.place[at].tolist(), strict=True)

                for word, place in maybe(*letters.deletions(), 1):
                    edits.append(names[word][:place] + names[word][place + 1 :])
                    source.append(word)
                for letter in ALPHABET.tolist():
                    for word, place in maybe(*letters.replacements(letter), 0):
                        edits.append(names[word][:place] + chr(letter) + names[word][place + 1 :])
                        source.append(word)
                yield pa.RecordBatch.from_arrays([pa.array(edits, pa.string()), *(part.column(c).take(pa.array(source, pa.int64())) for c in ("word", "n"))], ["edit", "word", "n"])

        some = words.select("word", "n").mapInArrow(probe, "edit string, word string, n long")
        found = some if found is None else found.unionAll(some)
    known = words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    both = F.array(F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")), F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.join(known, "edit").select(F.inline(both))


def follow(links: DataFrame) -> DataFrame:
    """Rows (word, root): the last word that ``links`` (word, form; no circles) lead to.  Each round doubles the steps taken."""
    roots = reliable_checkpoint(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = reliable_checkpoint(roots)
    return roots.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """One row per word of the vocabulary: word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced letter makes them equal.  A word's ``form`` is its commonest
    near word (ties: the first in code-point order) if that is at least ``times`` as common, and ``root`` is where forms
    lead to in the end, the word itself if it has none.  ``times`` must exceed 1, so that forms never lead in
    a circle.  Null and empty texts have no words, repeated rows count each time, words and texts may have any
    length, other columns are ignored, and an empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("times must be greater than 1")
    words = reliable_checkpoint(count_words(docs, text_col, least_letters, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words, pass_blocks).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = -F.col("best.n") >= F.col("n") * times
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.n")).alias("form_n"))
    joined = reliable_checkpoint(joined)
    roots = follow(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
