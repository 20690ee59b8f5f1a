"""Cost-balanced packing: documents as token ids in sequences of a fixed length, with even attention cost.

The time a sequence takes grows with its tokens and, inside each document, with
the square of its tokens.  Sequences with one long document are therefore dearer
than sequences with many short ones, and a batch waits for its dearest.  Packing
gives the longest remaining document to the sequence that is cheapest so
far and has room for it.

Every id lies in exactly one piece.  Full lengths of long documents become
sequences of their own; what fits nowhere whole is cut over the room that
is left.  Each task packs groups of a few million tokens as it reads them, so
no text is shuffled and memory doesn't follow the input.  The tokens of a group that fill
no whole sequence go to shorter ones of a power of two each, so nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidelog.llm.tables import read_table
from tidelog.llm.words import HashTable, find_words, run_hashes, slices

LENGTH = 2048
GROUP_TOKENS = 4_000_000
END_ID = 1
LINEAR, QUADRATIC = 1.0, 1.0 / 2048  # at full length, attention costs as much as all else
MOST_CACHED = 1_000_000  # words a worker remembers

_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_END = np.zeros(256, bool)
_PLAIN_END[[ord(c) for c in ".,!?;:$%&*#"]] = True


class WordEncoder:
    """Ids of whole texts, made from each different word's ids.

    For tokenizers that drop white space and never join characters across it.
    Words repeat, so most cost a lookup.  Words of plain letters go straight to the merge
    model; all others take the tokenizer's full path.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({c: split.pre_tokenize_str(c)[0][0] for c in _LETTERS})
        self.letters = frozenset(_LETTERS)
        self.forget()

    def forget(self) -> None:
        self.table = HashTable(np.zeros(0, np.uint64))
        self.hashes, self.first, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        out: list = [None] * len(words)
        odd = []
        for i, w in enumerate(map(str.lower, words)):
            if self.letters.issuperset(w):
                out[i] = [t.id for t in self.model.tokenize(w.translate(self.bytes))]
            else:
                odd.append(i)
        for i, e in zip(odd, self.full.encode_batch_fast([words[i] for i in odd], add_special_tokens=False), strict=True):
            out[i] = e.ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets between them."""
        words = find_words(texts, lower=True, hashed=False)
        # Closing marks after a letter are tokens of their own, so "word," shares its start with "word".
        cut = words.end.copy()
        left = np.flatnonzero(words.end - words.start > 1)
        while len(left := left[_PLAIN_END[words.data[cut[left] - 1]] & (cut[left] - words.start[left] > 1)]):
            cut[left] -= 1
        last, lead = words.data[cut - 1], words.data[np.maximum(cut - 2, 0)]
        accented = (lead == 0xC3) & (last != 0x97) & (last != 0xB7)  # letters from À to ÿ, without the two signs among them
        cut = np.where((last >= ord("a")) & (last <= ord("z")) | accented, cut, words.end)
        tail = np.flatnonzero(cut < words.end)
        start, end = np.insert(words.start, tail + 1, cut[tail]), np.insert(cut, tail + 1, words.end[tail])
        first = words.first + np.searchsorted(tail, words.first)
        different, sample, which = np.unique(run_hashes(words.data, start, end), return_index=True, return_inverse=True)
        at = self._places(different, sample, words.data, start, end)[which]
        size = self.first[at + 1] - self.first[at]
        total = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], size)
        return self.ids[take], total[first]

    def _places(self, hashes: np.ndarray, sample: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.hashes) > MOST_CACHED:
            self.forget()
        at = np.full(len(hashes), -1)
        i, j = self.table.find(hashes)
        at[i] = j
        new = np.flatnonzero(at < 0)
        raw = data.tobytes()
        found = self.encode_words([raw[a:b].decode() for a, b in zip(start[sample[new]].tolist(), end[sample[new]].tolist(), strict=True)])
        at[new] = len(self.hashes) + np.arange(len(new))
        self.hashes = np.concatenate([self.hashes, hashes[new]])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter((t for x in found for t in x), np.uint32)])
        self.table = HashTable(self.hashes)
        return at


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def room(tokens: int, length: int) -> np.ndarray:
    """Sequence lengths that hold exactly ``tokens``: whole ones, then powers of two."""
    rest = tokens % length
    return np.array([length] * (tokens // length) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1], np.int64)


def pack(sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that place documents of these sizes."""
    free = room(int(sizes.sum()), length)
    used, cost, pieces = np.zeros_like(free), np.zeros(len(free)), []
    full = sizes // length
    doc = np.repeat(np.arange(len(sizes)), full)
    n = len(doc)
    nth = np.arange(n) - np.repeat(np.cumsum(full) - full, full)
    whole = np.stack([doc, nth * length, np.full(n, length), np.arange(n), np.zeros(n, np.int64)], 1)
    used[:n], free[:n], cost[:n] = length, 0, np.inf

    def place(doc: int, start: int, size: int, to: int) -> None:
        pieces.append((doc, start, size, to, used[to]))
        used[to] += size
        free[to] -= size
        cost[to] += LINEAR * size + QUADRATIC * size * size

    rest, late = sizes - full * length, []
    for d in np.argsort(-rest, kind="stable").tolist():
        size = int(rest[d])
        if size:
            to = int(np.argmin(np.where(free >= size, cost, np.inf)))
            if free[to] >= size:
                place(d, int(full[d]) * length, size, to)
            else:
                late.append((d, int(full[d]) * length, size))
    for d, start, size in late:
        while size:
            to = int(np.argmin(np.where(free > 0, cost, np.inf)))
            part = min(size, int(free[to]))
            place(d, start, part, to)
            start, size = start + part, size - part
    return np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5)])


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: document id, start, length, the document's tokens, sequence, offset there, and the ids.

    ``ids`` holds them as little-endian unsigned 32-bit numbers.  Each document ends with ``end_id``, so an empty
    or null text is one token.  Rows are packed one by one: repeated rows and null ids appear as often
    as they come, and an empty table gives no pieces.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def flush(group: list[tuple[pa.Array, np.ndarray, np.ndarray]], before: int) -> tuple[pa.RecordBatch, int]:
        doc_ids = pa.concat_arrays([g[0] for g in group])
        sizes = np.concatenate([np.diff(g[2]) for g in group])
        ids = np.concatenate([g[1] for g in group])
        first = np.cumsum(sizes) - sizes
        found = pack(sizes, length)
        found = found[np.lexsort((found[:, 4], found[:, 3]))]
        at = first[found[:, 0]] + found[:, 1]
        size = found[:, 2]
        take = np.arange(size.sum()) + np.repeat(at - (np.cumsum(size) - size), size)
        ends = np.concatenate([[0], np.cumsum(size * 4)]).astype(np.int32)
        blob = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(ids[take].astype("<u4"))])
        columns = [doc_ids.take(pa.array(found[:, 0])), *(pa.array(x) for x in (found[:, 1], size, sizes[found[:, 0]], before + found[:, 3], found[:, 4])), blob]
        return pa.RecordBatch.from_arrays(columns, names), before + int(found[:, 3].max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, group, tokens = encoder(tokenizer).encode, [], 0
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                ids, first = encode(part.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                group.append((part.column("id"), ids, first))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    out, sequence = flush(group, sequence)
                    yield out
                    group, tokens = [], 0
        if group:
            yield flush(group, sequence)[0]

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces, with a checksum of the ids in place of the ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
