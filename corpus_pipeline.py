"""From a raw corpus to packed training sequences, in five stages.

1. Quality rules drop short, repetitive and badly compressing documents.
2. Line de-duplication takes out runs of lines that stand earlier in the corpus.
3. The near-duplicate join keeps one document of each class of similar ones.
4. Decontamination drops documents that hold a benchmark's test items, also edited ones.
5. Packing turns what is left into token sequences of one length.

Each stage is a function of (spark, docs, tables_dir).  It gets everything the stage before it kept, written as
Parquet and read again, so a lost executor never costs more than the stage at hand.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import compression_bands, decontaminate, jaccard_join, line_runs, packing
from tidelog.llm.tables import read_table
from tidelog.session import new_work_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return compression_bands.keep_documents(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines seen before; those of which nothing is left are dropped."""
    left = line_runs.delete_repeats(docs).where("trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return jaccard_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without test items of the benchmark."""
    return decontaminate.keep_clean(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, by sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_text),
    ("line de-duplication", delete_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the results lie in a new folder under ``spark.checkpoint.dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
