"""Text files that keep growing, as a streaming source whose position is a byte in each file.

Spark's own file stream takes each file once and never sees lines added later.  This source reads on from
where it stopped.  A batch ends behind the last line feed of every file, so half-written lines and characters wait
for the next one.  Much new text in one file is read by several tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Executors get these classes by value, so they need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_BYTES = 64 << 20
READ_BYTES = 4 << 20
SCHEMA = "file_name string, byte_position bigint, value binary"


@dataclass
class Stretch(InputPartition):
    """The lines of a file whose first byte lies from ``begin`` to before ``stop``; a line starts at ``known``."""

    name: str
    known: int
    begin: int
    stop: int


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else folder.replace("file:/", "file:///", 1))


def last_line_end(file: pa.NativeFile, size: int, known: int) -> int:
    """The position behind the last line feed, ``known`` if there is none after it."""
    while size > known:
        at = max(known, size - READ_BYTES)
        found = file.read_at(size - at, at).rfind(b"\n")
        if found >= 0:
            return at + found + 1
        size = at
    return known


def read_lines(file: pa.NativeFile, stretch: Stretch) -> Iterator[pa.RecordBatch]:
    """The stretch's lines in batches, without their line feeds."""
    at = stretch.begin
    if at > stretch.known:  # the line under way belongs to the task before, unless it ends right here
        at -= 1
        while (found := (part := file.read_at(READ_BYTES, at)).find(b"\n")) < 0:
            at += len(part)
        at += found + 1
    rest = b""
    while at < stretch.stop:
        part = rest + file.read_at(READ_BYTES, at + len(rest))
        lines = part.split(b"\n")
        rest = lines.pop()
        if not lines:
            continue
        ends = at + np.cumsum([len(x) + 1 for x in lines])
        starts = np.append(at, ends[:-1])
        n = int(np.searchsorted(starts, stretch.stop))
        yield pa.RecordBatch.from_arrays([pa.array([stretch.name] * n), pa.array(starts[:n]), pa.array(lines[:n], pa.binary())], ["file_name", "byte_position", "value"])
        at = int(ends[-1])


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files").load(folder)``, after ``spark.dataSource.register(GrowingFiles)``."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingReader:
        return GrowingReader(self.options["path"], int(self.options.get("task_bytes", TASK_BYTES)))


class GrowingReader(DataSourceStreamReader):
    def __init__(self, folder: str, task_bytes: int):
        self.folder, self.task_bytes = folder, task_bytes
        self.seen: dict[str, tuple[int, int]] = {}  # size and last line end of each file when last looked at

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = open_folder(self.folder)
        for info in files.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True)):
            name = info.path[len(root.rstrip("/")) + 1 :]
            size, end = self.seen.get(name, (0, 0))
            if info.type == pafs.FileType.File and info.size > size and not info.base_name.startswith((".", "_")):
                with files.open_input_file(info.path) as file:
                    self.seen[name] = info.size, last_line_end(file, info.size, end)
        return {name: end for name, (_, end) in self.seen.items()}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        new = [(name, start.get(name, 0), stop) for name, stop in end.items() if stop > start.get(name, 0)]
        return [Stretch(name, known, at, min(at + self.task_bytes, stop)) for name, known, stop in new for at in range(known, stop, self.task_bytes)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(self.folder)
        with files.open_input_file(f"{root.rstrip('/')}/{partition.name}") as file:
            yield from read_lines(file, partition)
