"""Importance resampling: draw documents as if from the distribution of a target corpus.

Each document is a bag of word sequences, hashed into a fixed number of buckets by CRC-32.  A bucket's gain
is the logarithm of how much commoner it is in the target than in the documents, and a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights and taking the highest sums draws without
replacement, with chances that follow the weights.  The noise comes from a hash of the id, so a rerun draws the same.

Texts are read twice, to count and to weigh.  The counts are one number per bucket; after that only
ids and numbers move, and ranks come from a sort by ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.spans import byte_runs, crc32_spans
from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import per_text, slices, text_bytes
from tidelog.operators.ordering import reliable_checkpoint, sequence_numbers

BUCKETS = 10_000
SHARE = "0.1"
LEAST_WORDS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.arange(256) >= 0x80
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True


def features(texts: pa.Array | pa.ChunkedArray, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words in each text, its text's index, and the words of each text."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    start, end, first = byte_runs(_IN_WORD[data], offsets)
    if longest > 1:  # lay the words out with one space between them
        size = end - start + 1
        ends = np.cumsum(size)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
        data = np.append(data, np.uint8(0x20))[take]
        data[ends - 1] = 0x20
        start, end = ends - size, ends - 1
    counts = np.diff(first)
    doc, last = np.repeat(np.arange(len(counts)), counts), np.repeat(first[1:], counts)
    bucket, owner = [], []
    for n in range(1, longest + 1):
        at = np.flatnonzero(np.arange(len(start)) + n <= last)
        bucket.append(crc32_spans(data, start[at], end[at + n - 1]) % np.uint32(buckets))
        owner.append(doc[at])
    return np.concatenate(bucket).astype(np.int64), np.concatenate(owner), counts


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text_col):
                total += np.bincount(features(part.column(text_col), buckets, longest)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(some.astype(np.int32)), "n": pa.array(total[some])})

    out = np.zeros(buckets, np.int64)
    for row in docs.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in ``target`` over that in ``source``, one added to every count."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    share: str = SHARE,
    least_words: int = LEAST_WORDS,
    seed: str = "2024",
    buckets: int = BUCKETS,
    longest: int = 1,
) -> DataFrame:
    """One row per document: its id, n_features, weight, score, and the rank in the draw (null: not drawn).

    Of the documents with ``least_words`` words, the given ``share`` is drawn (rounded down).  Ties go to the
    smaller id; rows that repeat an id count one by one and share their noise.  Null texts have no features, a null id is hashed
    as an empty one, and an empty table gives no rows.  ``target`` needs a column of the same name as ``text_col``.
    A word too long for a block of memory is hashed in blocks, so texts may have any length.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))

    def weigh(part: pa.RecordBatch) -> pa.RecordBatch:
        bucket, owner, words = features(part.column("text"), buckets, longest)
        n = np.bincount(owner, minlength=len(words))
        if longest == 1:
            total = per_text(gains[bucket], np.concatenate([[0], np.cumsum(n)]))
        else:
            total = np.zeros(len(words), np.int64)
            np.add.at(total, owner, gains[bucket])
        return pa.RecordBatch.from_arrays([part.column("id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["id", "words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = map_slices(rows, weigh, f"id {rows.schema['id'].dataType.simpleString()}, words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = reliable_checkpoint(weighed.withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("words") >= least_words)
    part = Fraction(share)
    n_drawn = able.count() * part.numerator // part.denominator
    ranked = sequence_numbers(able, [F.col("score").desc(), F.col("id").asc_nulls_last()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    every = ranked.unionByName(scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The drawn rows of ``docs``, whole; ``options`` are those of :func:`resample`."""
    drawn = resample(docs, target, id_col, text_col, **options).where("rank is not null").select(id_col)
    return docs.join(drawn.distinct(), id_col, "left_semi")


def documents_drawn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all documents towards the benchmark's texts, and the ranks of the tenth that is drawn."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
