"""Questions that blocks of documents ask of the whole corpus, about keys too many to broadcast.

Texts are dealt into blocks of a few megabytes.  Each block asks about its keys (hashes of words or word
windows), each once, however often it has them; so a key that half of all documents share is one
entry per block and never piles up in a task.  Questions meet by ranges of the hash, where the entries of all
blocks for a key are seen together, and the answers go back to the blocks in the order of
the questions.  Sorted hashes travel as differences laid out byte by byte and compressed, at
about five bytes each, or less where fewer bits of a hash are enough.  A block that comes back to keys it has asked
about sends values only: the keys are still there, in the earlier question.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20

Ask = Callable[..., tuple[np.ndarray, np.ndarray]]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


def in_blocks(docs: DataFrame, id_col: str, text_col: str, *also: Column, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Columns block, id, rank, text and ``also`` of ``docs``, dealt by block, and the number of blocks.

    Ids are whole numbers.  ``rank`` puts documents in order of their id; those without one come last, by a hash
    of their text.  Rows with the same id share a block.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))
    rows = docs.select(F.col(id_col).alias("id"), rank.alias("rank"), text.alias("text"), *also)
    return rows.select(F.pmod(F.xxhash64("rank"), F.lit(n)).cast("int").alias("block"), "*").repartition(n, "block"), n


def in_order(table: pa.Table) -> pa.Table:
    """A block's rows by rank: they arrive in any order, and every pass must see the same."""
    return table.sort_by([("rank", "ascending"), ("text", "ascending")])


def rising(keys: np.ndarray) -> np.ndarray:
    """The order in which unsigned 64-bit hashes rise, equal ones as they come: a stable argsort, but several times as fast.

    The last bits of each hash give way to its position, so that plain numbers are sorted.  The few hashes that differ only there are put right afterwards.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    both = keys << np.uint64(64 - max(1, int(keys.max()).bit_length())) & ~low | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    order = (both & low).astype(np.int64)
    found = keys[order]
    return order if (found[1:] >= found[:-1]).all() else order[np.argsort(found, kind="stable")]


def planes(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes first, then all second bytes, and so on; compressed, after their size."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def from_planes(data: pa.Scalar) -> np.ndarray:
    buffer = data.as_buffer()
    size = int.from_bytes(buffer[:8], "little")
    found = pa.decompress(buffer[8:], decompressed_size=size, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(found, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def ask_corpus(blocks: DataFrame, n: int, ask: Ask, combine: Combine, answers: DataFrame | None = None, bits: int = 64) -> DataFrame:
    """Rows (block, part, reply) that answer what ``ask`` wants to know of each block's rows.

    ``ask`` returns keys in rising order and a value for each.  ``combine`` gets the keys and values of all
    blocks for a range of keys, sorted by key, and returns one reply per entry.  Replies are
    unsigned 64-bit numbers; :func:`replies` puts those of a block together again.  With ``answers`` of an earlier question,
    ``ask`` gets its replies as a second argument.  Only the first ``bits`` of a key are sent, and ``combine`` sees no more of it.
    """
    return answer_blocks(questions(blocks, n, ask, answers, bits), n, combine)


def questions(blocks: DataFrame, n: int, ask: Ask, answers: DataFrame | None = None, bits: int = 64) -> DataFrame:
    """What :func:`ask_corpus` asks: rows (part, block, keys, values, more).

    ``ask`` may return a third thing, the number of new keys.  The keys after these, in rising order too, are some that the block asked about
    before.  Only their values are sent, as ``more``: :func:`answer_blocks` finds the keys in the earlier question.
    """

    def deal(block: int, found: tuple) -> pa.Table:
        keys, values, *new = found
        new = new[0] if new else len(keys)
        short = keys[:new] >> np.uint64(64 - bits)
        part = ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        cut, again = np.searchsorted(part[:new], np.arange(n + 1)), new + np.searchsorted(part[new:], np.arange(n + 1))
        some = np.flatnonzero(np.diff(cut) + np.diff(again))
        return pa.table(
            {
                "part": pa.array(some.astype(np.int32)),
                "block": pa.array(np.full(len(some), block, np.int32)),
                "keys": pa.array([planes(np.diff(short[cut[p] : cut[p + 1]], prepend=np.uint64(0))) for p in some], pa.binary()),
                "values": pa.array([planes(values[cut[p] : cut[p + 1]]) for p in some], pa.binary()),
                "more": pa.array([planes(values[again[p] : again[p + 1]]) if again[p] < again[p + 1] else None for p in some], pa.binary()),
            }
        )

    schema = "part int, block int, keys binary, values binary, more binary"
    if answers is None:
        return blocks.groupBy("block").applyInArrow(lambda t: deal(t.column("block")[0].as_py(), ask(in_order(t))), schema)
    both = lambda t, a: deal(t.column("block")[0].as_py(), ask(in_order(t), replies(a)))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def answer_blocks(asked: DataFrame, n: int, combine: Combine, earlier: DataFrame | None = None, again: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The answers to :func:`questions`, as :func:`ask_corpus` returns them.

    With questions that come back to keys of an ``earlier`` one, ``again`` tells from its replies which keys these are.  Their
    replies follow those to the new keys.
    """

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys of all blocks, their order, the replies, and where each block's end."""
        none = np.zeros(0, np.uint64)  # a part may have no rows on one side
        keys = [np.cumsum(from_planes(k), dtype=np.uint64) for k in table.column("keys")]
        ends = np.cumsum([len(k) for k in keys], dtype=np.int64)
        keys, values = np.concatenate([none, *keys]), np.concatenate([none, *(from_planes(v) for v in table.column("values"))])
        order = rising(keys)
        reply = np.empty(len(keys), np.uint64)
        reply[order] = combine(keys[order], values[order])
        return keys, order, reply, ends

    def rows(table: pa.Table, reply: np.ndarray, ends: np.ndarray, after: int = 0) -> pa.Table:
        part = pa.array(table.column("part").to_numpy() + np.int32(after))
        each = [planes(reply[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=False)]
        return pa.table({"block": table.column("block"), "part": part, "reply": pa.array(each, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        _, _, reply, ends = unpack(table)
        return rows(table, reply, ends)

    def answer_again(table: pa.Table, before: pa.Table) -> pa.Table:
        new = answer(table)
        table = table.filter(table.column("more").is_valid()).sort_by("block")
        if not table.num_rows:
            return new
        keys, order, reply, _ = unpack(before.sort_by("block"))
        more = [from_planes(m) for m in table.column("more")]
        which, values = again(reply), np.zeros(len(keys), np.uint64)
        values[which] = np.concatenate(more)
        order = order[which[order]]
        reply[order] = combine(keys[order], values[order])
        return pa.concat_tables([new, rows(table, reply[which], np.cumsum([len(m) for m in more]), n)])

    schema = "block int, part int, reply binary"
    if earlier is None:
        return asked.groupBy("part").applyInArrow(answer, schema)
    return asked.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(answer_again, schema)


def replies(answers: pa.Table) -> np.ndarray:
    """The replies to one block, in the order of its keys."""
    if not answers.num_rows:
        return np.zeros(0, np.uint64)
    return np.concatenate([from_planes(r) for r in answers.sort_by("part").column("reply")])


def finish(blocks: DataFrame, answers: DataFrame, function: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to each block's rows and the replies to its questions."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda t, a: function(in_order(t), replies(a)), schema)
