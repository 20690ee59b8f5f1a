"""Text files and key:value lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that file metadata reports."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def relative_name(spark: SparkSession, root: str) -> "F.Column":
    """The file path of a row relative to ``root``."""
    prefix = qualified(spark, root) + "/"
    return F.when(
        F.startswith(F.col("_metadata.file_path"), F.lit(prefix)),
        F.substring(F.col("_metadata.file_path"), len(prefix) + 1, 1 << 30),
    ).otherwise(F.col("_metadata.file_name"))


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files under ``path``: file_name, line_no, value.

    ``file_name`` is the path relative to ``path``.  By default a newline, a
    carriage return plus newline, or a lone carriage return ends a line;
    ``line_sep`` names a single separator instead.  Files may be split
    across tasks: the line number of a row is its index inside its split
    plus the lines of the file's earlier splits, so no file is ever read by
    one task only for the sake of numbering.  A file scan yields its rows in
    a fixed order, so the numbering is stable.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    raw = reader.text(path).select(
        relative_name(spark, path).alias("file_name"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number lines from 1 per file given ``_file``, ``_block`` and a row order ``_row``."""
    in_block = Window.partitionBy("_file", "_block").orderBy("_row")
    local = raw.withColumn("_i", F.row_number().over(in_block))
    sizes = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return local.join(starts, ["_file", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_i")).cast("bigint").alias("line_no"), "value"
    )


def split_key_value(lines: DataFrame, sep: str = ":", value: str = "value") -> DataFrame:
    """Turn ``key<sep>value`` lines into keyed records.

    The key is the text before the first separator and the value the rest,
    further separators included; a line without a separator has a null key.
    Empty lines give no record.  Nothing is trimmed.
    """
    text = F.col(value)
    at = F.instr(text, sep)
    n = len(sep)
    keyed = lines.where(text != "").withColumn("_at", at)
    return keyed.withColumn("key", F.when(F.col("_at") > 0, F.expr(f"substring(`{value}`, 1, _at - 1)"))).withColumn(
        value, F.when(F.col("_at") > 0, F.expr(f"substring(`{value}`, _at + {n})")).otherwise(text)
    ).drop("_at")
