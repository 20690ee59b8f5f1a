"""Best-fit packing by a grouping genetic algorithm: whole documents in as few sequences as possible.

A solution is a set of bins, and what is worth inheriting is a well-filled bin, not the place of one document.  So crossover
puts whole well-filled bins of one parent into the other, removes the bins that now hold a document twice, and lays the
displaced documents where they fit best.

The corpus is dealt into islands of a few thousand pieces, which evolve as tasks of their own.  Between epochs each
island sends its fullest bins to the next one, as lists of sizes: an island with documents
of the same sizes can fill such a bin too.  An island that has reached the least possible number of bins is done.  In the end the
emptiest bin of every island is opened, and what was in these bins is packed again together.

Only sizes take part in this.  Token ids are written once, under ``spark.checkpoint.dir``, and read again when
every piece has its place; who needs only some columns never moves the ids.
"""

from __future__ import annotations

import os
import random
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.byte_encoding import ByteEncoder
from tidelog.llm.tables import read_table
from tidelog.llm.words import slices
from tidelog.operators.ordering import reliable_checkpoint
from tidelog.session import new_work_dir

LENGTH = 2048
END_ID = 0
ISLAND = 4000  # pieces that evolve together
POPULATION = 6
GENERATIONS = 4
EPOCHS = 3
EMIGRANTS = 64

Bins = list[tuple[int, ...]]


def best_fit(items: list[int], size: list[int], bins: Bins, length: int) -> Bins:
    """``bins`` with ``items`` added in order, each where the least room is left, or in a new bin."""
    out = [list(b) for b in bins]
    room: dict[int, list[int]] = defaultdict(list)
    some = 0  # bit n is set if a bin has room for exactly n tokens
    for k, b in enumerate(out):
        free = length - sum(size[i] for i in b)
        room[free].append(k)
        some |= 1 << free
    for i in items:
        fits = some >> size[i]
        free = size[i] + (fits & -fits).bit_length() - 1 if fits else length
        if fits:
            k = room[free].pop()
            if not room[free]:
                some ^= 1 << free
        else:
            k = len(out)
            out.append([])
        out[k].append(i)
        room[free - size[i]].append(k)
        some |= 1 << free - size[i]
    return [tuple(b) for b in out]


class Island:
    """Pieces of given sizes, in falling order, and some ways to pack them, the best one first."""

    def __init__(self, size: np.ndarray, length: int, seed: int):
        self.size, self.length, self.random = size.tolist(), length, random.Random(seed)
        self.least = -(-int(size.sum()) // length)
        self.population: list[Bins] = []
        self.worth: list[tuple[int, int]] = []  # of each: fewer bins, then more tokens together in full ones

    def fill(self, b: tuple[int, ...]) -> int:
        return sum(self.size[i] for i in b)

    def add(self, bins: Bins) -> None:
        """Keep ``bins`` if it is among the best and unlike the others."""
        worth = len(bins), -sum(self.fill(b) ** 2 for b in bins)
        if worth not in self.worth:
            at = bisect(self.worth, worth)
            self.worth.insert(at, worth)
            self.population.insert(at, bins)
            del self.population[POPULATION:], self.worth[POPULATION:]

    def found(self) -> None:
        """The first solutions: best fit by falling size, and with the order disturbed."""
        self.add(best_fit(list(range(len(self.size))), self.size, [], self.length))
        while len(self.population[0]) > self.least and len(self.population) < min(POPULATION, len(self.size)):
            order = sorted(range(len(self.size)), key=lambda i: -self.size[i] * self.random.uniform(0.8, 1))
            before = len(self.population)
            self.add(best_fit(order, self.size, [], self.length))
            if len(self.population) == before:
                break

    def cross(self, one: Bins, other: Bins) -> Bins:
        """``one`` with about half of the fuller bins of ``other``; its emptiest bins are opened as well."""
        full = sorted(other, key=self.fill, reverse=True)[: max(1, len(other) // 2)]
        given = self.random.sample(full, max(1, len(full) // 2))
        taken = {i for b in given for i in b}
        kept = sorted((b for b in one if taken.isdisjoint(b)), key=self.fill, reverse=True)
        kept = given + kept[: len(kept) - self.random.randint(0, min(8, len(kept)))]
        held = {i for b in kept for i in b}
        return best_fit([i for i in range(len(self.size)) if i not in held], self.size, kept, self.length)

    def settle(self, patterns: list[list[int]]) -> None:
        """A solution around bins of other islands, as far as pieces of their sizes are here."""
        here: dict[int, list[int]] = defaultdict(list)
        for i, n in enumerate(self.size):
            here[n].append(i)
        bins = []
        for sizes in patterns:
            got = [here[n].pop() for n in sizes if here[n]]
            if len(got) == len(sizes):
                bins.append(tuple(got))
            else:
                for i in got:
                    here[self.size[i]].append(i)
        held = {i for b in bins for i in b}
        self.add(best_fit([i for i in range(len(self.size)) if i not in held], self.size, bins, self.length))

    def evolve(self) -> None:
        for _ in range(GENERATIONS * POPULATION):
            if len(self.population[0]) == self.least or len(self.population) < 2:
                return
            self.add(self.cross(*self.random.sample(self.population, 2)))

    def row(self, number: int) -> dict:
        """The island as values of a table row."""
        places = np.zeros((len(self.population), len(self.size)), np.int32)
        for p, bins in zip(places, self.population, strict=True):
            for k, b in enumerate(bins):
                p[list(b)] = k
        full = sorted(self.population[0], key=self.fill, reverse=True)[:EMIGRANTS]
        patterns = [[self.size[i] for i in b] for b in full]
        return {"island": number, "sizes": np.array(self.size, np.int32).tobytes(), "places": places.tobytes(), "patterns": patterns, "done": len(self.population[0]) == self.least}

    @classmethod
    def from_row(cls, row: dict, length: int, seed: int) -> Island:
        island = cls(np.frombuffer(row["sizes"], np.int32), length, seed)
        for places in np.frombuffer(row["places"], np.int32).reshape(-1, len(island.size)):
            order = np.argsort(places, kind="stable")
            island.add([tuple(b.tolist()) for b in np.split(order, np.flatnonzero(np.diff(places[order])) + 1)])
        return island


_STATE = pa.schema([("island", pa.int64()), ("sizes", pa.binary()), ("places", pa.binary()), ("patterns", pa.list_(pa.list_(pa.int32()))), ("done", pa.bool_())])
_STATE_DDL = "island long, sizes binary, places binary, patterns array<array<int>>, done boolean"


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("length", "descending"), ("row", "ascending")])


def evolved(pieces: DataFrame, islands: int, length: int) -> DataFrame:
    """The state of every island after the last epoch; ``pieces`` has columns island, row and length."""

    def found(table: pa.Table) -> pa.Table:
        number = table.column("island")[0].as_py()
        island = Island(_in_order(table).column("length").to_numpy(), length, number)
        island.found()
        island.evolve()
        return pa.Table.from_pylist([island.row(number)], _STATE)

    # A fixed number of tasks: islands are little data but much work, so they must not be put together by size.
    tasks = min(islands, max(4 * pieces.sparkSession.sparkContext.defaultParallelism, islands // 64))
    state = reliable_checkpoint(pieces.repartition(tasks, "island").groupBy("island").applyInArrow(found, _STATE_DDL))
    for epoch in range(1, EPOCHS):
        if islands == 1 or state.where("not done").limit(1).count() == 0:
            break

        def migrate(batches: Iterator[pa.RecordBatch], epoch=epoch) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                island = Island.from_row(row, length, row["island"] + epoch * islands)
                island.settle(row["arrived"] or [])
                island.evolve()
                yield from pa.Table.from_pylist([island.row(row["island"])], _STATE).to_batches()

        sent = state.select(((F.col("island") + 1) % islands).alias("island"), F.col("patterns").alias("arrived"))
        open_ones = state.where("not done").join(sent, "island", "left").repartition(tasks, "island")
        state = reliable_checkpoint(state.where("done").unionAll(open_ones.mapInArrow(migrate, _STATE_DDL)))
    return state


def places(pieces: DataFrame, length: int = LENGTH, island: int = ISLAND, level: int = 0) -> DataFrame:
    """Rows (row, sequence_id, offset) that place all ``pieces``: columns row, different for each, and length, less than ``length``."""
    islands = max(1, -(-pieces.count() // island))
    dealt = pieces.select(F.pmod(F.xxhash64("row", F.lit(level)), F.lit(islands)).alias("island"), "row", "length")
    state = evolved(dealt, islands, length).select("island", "places")

    def place(table: pa.Table, states: pa.Table) -> pa.Table:
        table = _in_order(table)
        size, number = table.column("length").to_numpy(), table.column("island")[0].as_py()
        bins = np.frombuffer(states.column("places")[0].as_py(), np.int32)[: len(size)].astype(np.int64)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(size[order])
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        offset = np.empty(len(size), np.int64)
        offset[order] = ends - size[order] - np.maximum.accumulate(np.where(first, ends - size[order], 0))
        emptiest = np.argmin(np.bincount(bins, weights=size))
        return pa.table({"row": table.column("row"), "length": table.column("length"), "sequence_id": bins + (number << 24) + (level << 56), "offset": offset, "emptiest": bins == emptiest})

    placed = dealt.groupBy("island").cogroup(state.groupBy("island")).applyInArrow(place, "row long, length long, sequence_id long, offset long, emptiest boolean")
    if islands == 1:
        return placed.select("row", "sequence_id", "offset")
    placed = reliable_checkpoint(placed)
    again = places(placed.where("emptiest").select("row", "length"), length, island, level + 1)
    return placed.where("not emptiest").select("row", "sequence_id", "offset").unionAll(again)


_ENCODERS: dict[str, ByteEncoder] = {}  # kept from task to task


def cut_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Rows (id, piece, start, length, ids): documents as token ids; longer ones end in pieces of ``length``, after a shorter first one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = ByteEncoder(tokenizer)
        for part in (p for batch in batches for p in slices(batch, "text")):
            ids, first = _ENCODERS[tokenizer].encode(part.column("text"))
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            size = np.diff(first)
            n = -(-size // length)
            doc = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = np.where(piece > 0, size[doc] - (n[doc] - piece) * length, 0)
            ends = np.append(first[doc] + start, first[-1]) * 4
            blobs = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
            columns = [part.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(np.diff(ends) // 4), blobs.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def pack_whole(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end_id: int = END_ID, island: int = ISLAND) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, ids_crc32, sequence_id and offset.

    Only documents of more than ``length`` tokens are cut.  ``ids`` are little-endian unsigned 32-bit numbers.  Each
    document ends with ``end_id``, so an empty or null text is one token.  Rows that repeat an id are documents of their own, and
    an empty table gives no rows.  A text of any length is tokenized at once, by one task.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = new_work_dir(docs.sparkSession, "pieces")
    cut_documents(rows, tokenizer, length, end_id).withColumn("ids_crc32", F.crc32("ids")).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    shorter = F.col("length") < length
    placed = pieces.where(shorter).join(places(pieces.where(shorter).select("row", "length"), length, island), "row")
    whole = pieces.where(~shorter).withColumn("sequence_id", -1 - F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    return placed.unionByName(whole).drop("row").withColumnRenamed("id", id_col)


def fewest_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places, with a checksum of the ids in place of the ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_whole(read_table(spark, tables_dir, "documents"), path).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
