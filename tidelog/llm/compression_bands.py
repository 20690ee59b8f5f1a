"""Quality rules by compression: text that shrinks far more or far less than prose of its length is rejected.

Zstandard finds what simple counts miss: templates, spun lists and loops
compress too well, and encoded or random bytes hardly at all.  How well
prose compresses depends on how much of it there is, so each length has its own
limits.  They hold for letters of one byte: a text mostly in another script is measured as if its letters had one as well.  A whole document is judged first; fixed chunks, the last of which ends with the text, then find a bad
stretch inside a document that looks normal on average.

Plain counts per document (words, symbols, repeated lines and word windows) come with
the verdict.  A null text has no words and is rejected like an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import IS_SPACE, covered, find_lines, find_words, gram_hashes, per_text, repeats, slices, text_bytes

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Limits of compressed size / size.  ``limits``: (bytes from, least ratio, greatest ratio), by rising length."""

    limits: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 9.0),
        (200, 0.45, 0.95),
        (500, 0.42, 0.85),
        (1_000, 0.40, 0.75),
        (2_000, 0.38, 0.68),
        (4_000, 0.35, 0.62),
        (16_000, 0.33, 0.58),
        (64_000, 0.30, 0.55),
    )
    chunk_bytes: int = 4_096
    bad_chunks: float = 0.25  # the share of chunks outside their limits from which a document is rejected
    bad_row: int = 3  # chunks in a row outside their limits from which it is rejected too
    level: int = 3
    window: int = 5  # words of the windows that count as repeated
    least_words: int = 10
    repeated_share: float = 0.2


PRODUCTION = Bands()


def outside(sizes: np.ndarray, ratios: np.ndarray, bands: Bands) -> np.ndarray:
    """Whether each ratio is beyond the limits for its size."""
    start, low, high = (np.array(x) for x in zip(*bands.limits, strict=True))
    at = np.searchsorted(start, sizes, "right") - 1
    return (ratios < low[at]) | (ratios > high[at])


def one_byte_letters(text: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of a text, with a single byte for each letter if most have several.

    A script with few letters keeps them apart by their last eight bits.  Characters from U+3000 on belong to scripts with thousands and get two bytes.
    """
    letters = np.count_nonzero((text & 0xC0) != 0x80)
    if 3 * np.count_nonzero(text >= 0xC0) < letters:
        return text
    code = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), "<u4")
    both = np.stack([code >> 8 & 0xFF, code & 0xFF], 1).astype(np.uint8)
    keep = np.ones(both.shape, bool)
    keep[:, 0] = code >= 0x3000
    return both[keep]


def ratios(texts: pa.Array, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its size, its compression ratio (1 if empty), the share of its chunks beyond their limits (0 without any), and whether ``bad_row`` of them are in a row."""
    data, offsets = text_bytes(texts)
    packer, n = zstandard.ZstdCompressor(level=bands.level), len(offsets) - 1
    sizes, whole, share, row = np.zeros(n, np.int64), np.ones(n), np.zeros(n), np.zeros(n, bool)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        text = memoryview(one_byte_letters(data[a:b]))
        size = sizes[i] = len(text)
        if size:
            whole[i] = len(packer.compress(text)) / size
        if size >= bands.chunk_bytes:
            last = size - bands.chunk_bytes
            packed = [len(packer.compress(text[k : k + bands.chunk_bytes])) for k in (*range(0, last, bands.chunk_bytes), last)]
            each = np.array(packed) / bands.chunk_bytes
            bad = outside(np.full(len(each), bands.chunk_bytes), each, bands)
            share[i], row[i] = bad.mean(), np.convolve(bad, np.ones(bands.bad_row)).max() >= bands.bad_row
    return sizes, whole, share, row


def measure(texts: pa.Array, bands: Bands = PRODUCTION) -> dict[str, np.ndarray]:
    """All counts and verdicts of a batch of texts, by column name."""
    words, lines = find_words(texts), find_lines(texts)
    data, first = words.data, words.first
    offsets = text_bytes(texts)[1]
    at, grams = gram_hashes(words, bands.window)
    again, _ = repeats(words.doc[at], grams)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    _, before = repeats(lines.doc, lines.hash)
    n_words = words.counts.astype(np.int64)
    out = {
        "n_words": n_words,
        "word_chars": per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), offsets),
        "n_dup_lines": per_text(before & filled, lines.first),
        "n_repeat_words": per_text(covered(len(words), at[again], bands.window), first),
    }
    out["base_failed"] = (n_words < bands.least_words) | (100 * out["n_repeat_words"] > round(100 * bands.repeated_share) * n_words)
    sizes, out["ratio"], out["bad_chunk_share"], bad_row = ratios(texts, bands)
    bad = outside(sizes, out["ratio"], bands) | (out["bad_chunk_share"] >= bands.bad_chunks) | bad_row
    out["kept"] = ~out["base_failed"] & ~bad
    return out


SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunk_share double"


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: Bands = PRODUCTION) -> DataFrame:
    """One row per document: its id, the counts, and whether it is kept.

    Rows are judged one by one, so repeated rows and ids give repeated results,
    a null id stays null, and an empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    names = [x.split()[0] for x in SCHEMA.split(", ")]

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch.column("text"), bands)
        return pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(found[n]) for n in names)], [id_col, *names])

    return map_slices(rows, one, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")


def keep_documents(docs: DataFrame, text_col: str = "text", bands: Bands = PRODUCTION) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(measure(part.column(text_col), bands)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def compression_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))
