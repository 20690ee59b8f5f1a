"""Line numbering stays right when a text file is split across many tasks."""

from __future__ import annotations

import os

from tidelog.sources.files import read_text_lines


def test_lines_numbered_across_splits(spark, tmp_path):
    root = tmp_path / "drop"
    (root / "inbox").mkdir(parents=True)
    # Made-up files: one long enough to be cut into many splits, one short,
    # with empty lines and carriage returns.
    long_lines = [f"key{i}:{'x' * (i % 37)}" if i % 11 else "" for i in range(1, 2001)]
    (root / "inbox" / "big.txt").write_bytes("".join(line + "\n" for line in long_lines).encode())
    (root / "small.txt").write_bytes(b"a:1\r\nb:2\rc:3\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scan = spark.read.option("recursiveFileLookup", "true").text(str(root))
        assert scan.rdd.getNumPartitions() > 5
        rows = read_text_lines(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r.line_no, r.value) for r in rows if r.file_name == os.path.join("inbox", "big.txt"))
    assert big == list(enumerate(long_lines, start=1))
    small = sorted((r.line_no, r.value) for r in rows if r.file_name == "small.txt")
    assert small == [(1, "a:1"), (2, "b:2"), (3, "c:3")]
