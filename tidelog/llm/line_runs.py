"""Line de-duplication: delete runs of lines that already stood earlier in the corpus.

Menus, legal notes and copied sections come as several lines in a row.  Single
short lines recur by chance and stay; a run of three or more lines is a copy, and so is one of fifty
or more words, even on one or two lines.

Lines are hashed, and winnowing keeps of every three neighbouring hashes the least: two
documents that share three lines in a row always share one of these fingerprints,
and less than all lines have to be compared.  Fingerprints are joined across the corpus.
From each one found elsewhere too, the match is extended both ways: all runs of
three lines over it are compared, and runs that are known from an earlier place join up to the whole
copied stretch, which is deleted.  The first occurrence stays.  Shorter runs with enough words
are their own fingerprints.

A fingerprint can be in a third of all documents.  Repeats are found by counts and
minima, which combine before the shuffle, and no two documents are ever paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import covered, find_lines, find_words, gram_hashes, slices
from tidelog.session import checkpoint_root

RUN = 3
WORDS = 50  # from which a run of fewer lines counts too


def fingerprints(texts: pa.Array, run: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``run`` lines, or of fewer with ``words`` words, inside a text: the text, the first line, the number of lines, the run's hash, and its fingerprint.

    The fingerprint is the least line hash of a run of ``run`` lines, and the hash itself of a shorter one.
    """
    lines, word = find_lines(texts), find_words(texts, hashed=False).start
    before = np.concatenate([[0], np.cumsum(np.searchsorted(word, lines.end) - np.searchsorted(word, lines.start))])  # words before each line
    found = []
    for size in range(1, run):
        at, value = gram_hashes(lines, size)
        enough = before[at + size] - before[at] >= words
        found.append((at[enough], np.full(enough.sum(), size), value[enough], value[enough]))
    at, value = gram_hashes(lines, run)
    least = lines.hash[at] if len(at) else value
    for k in range(1, run):
        least = np.minimum(least, lines.hash[at + k])
    at, size, value, least = (np.concatenate(x) for x in zip(*found, (at, np.full(len(at), run), value, least), strict=True))
    doc = lines.doc[at]
    return doc, at - lines.first[doc], size, value, least


def identity(id_col: str, text_col: str) -> Column:
    """Tells documents apart, also those with the same id or none; rows equal in both are one document."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def later_runs(docs: DataFrame, id_col: str, text_col: str, run: int, words: int) -> DataFrame:
    """Rows (doc, runs): per document, first line and number of lines of all runs that stand earlier in the corpus too."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(identity(id_col, text_col).alias("doc"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    names = ["doc", "id", "line", "lines", "run", "seed"]

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, line, size, value, least = fingerprints(batch.column("text"), run, words)
        own = pa.array(doc)
        return pa.RecordBatch.from_arrays([batch.column("doc").take(own), batch.column("id").take(own), pa.array(line.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(value.view(np.int64)), pa.array(least.view(np.int64))], names)

    runs = map_slices(rows, one, "doc long, id long, line int, lines int, run long, seed long").checkpoint()
    shared = runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    near = runs.join(shared, "seed", "left_semi")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "doc", "line")
    first = near.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("run", "first")
    return near.join(first, "run").where(place > F.col("first")).groupBy("doc").agg(F.collect_set(F.struct("line", "lines")).alias("runs"))


def delete_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, words: int = WORDS) -> DataFrame:
    """All rows and columns of ``docs``, with repeated runs of ``run`` or more lines, or ``words`` or more words, taken out of the text.

    "Earlier" goes by id (whole numbers; rows without one come last), then by line.  Null and empty texts stay as they are.
    Rows equal in id and text are one document and get the same result.  Extra columns are kept, whatever their names.
    """
    runs = later_runs(docs, id_col, text_col, run, words)
    # All columns travel in one struct, so none can clash with those added here.
    rows = docs.select(identity(id_col, text_col).alias("doc"), F.struct("*").alias("row"))
    joined = rows.join(runs, "doc", "left").select("runs", "row", F.col(f"row.`{text_col}`").alias("text"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("row"), delete_runs(part.column("text"), part.column("runs"))], ["row", "text"])

    kind = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    cleaned = joined.mapInArrow(clean, f"row {kind}, text string")
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def delete_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """``texts`` without the given runs of lines; those without any stay as they are."""
    out = texts.to_pylist()
    for i in np.flatnonzero(np.asarray(runs.is_valid())):
        lines, own = out[i].split("\n"), runs[i].values
        gone = covered(len(lines), np.asarray(own.field("line")), np.asarray(own.field("lines")))
        out[i] = "\n".join(x for x, g in zip(lines, gone, strict=True) if not g)
    return pa.array(out, pa.string())


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus, without runs of lines seen before."""
    docs = read_table(spark, tables_dir, "documents")
    return delete_repeats(docs).select("doc_id", "text", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), (F.coalesce("n_chars", F.lit(0)) - F.length(F.coalesce("text", F.lit("")))).cast("long").alias("removed_chars"))
