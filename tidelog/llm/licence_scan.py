"""Licence scans: passages of a document that read like a known licence notice.

Notices are re-wrapped, re-punctuated and slightly reworded, so texts are compared
after lower-casing and without punctuation, by the Dice coefficient of their word
pairs: twice the pairs in common over the pairs of both.  A passage starts and ends at any word.  Two texts can only
reach a coefficient if their sizes are close enough, so a passage needs many known
pairs close together; only there is the exact count made.

Licences share much of their wording.  Each passage counts for the template that explains most
of it, and only if both name the same versions.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidelog.llm.licence_templates import TEMPLATES
from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import HashTable, Runs, find_lines, find_words, gram_hashes

LEAST_DICE = 0.8
_NUMBER = re.compile(r"v?\d+(\.\d+)*")


def versions(words: list[str]) -> set[str]:
    """The version numbers among ``words``: 2.0, v2 and "version 2" are the same."""
    return {re.sub(r"^v|(\.0)+$", "", w) for last, w in zip(["", *words], words, strict=False) if _NUMBER.fullmatch(w) and ("." in w or w[0] == "v" or last in ("version", "v"))}


class Templates:
    """Licence wordings as counted word pairs."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.names, self.least = [name for name, _ in templates], least
        words = find_words(pa.array([text for _, text in templates], pa.string()), lower=True, accents=True, trim=True)
        at, pairs = gram_hashes(words, 2)
        of = words.doc[at]
        self.pairs = [Counter(pairs[of == k].tolist()) for k in range(len(templates))]
        self.versions = [versions([words.text(i) for i in range(words.first[k], words.first[k + 1])]) for k in range(len(templates))]
        self.all = np.unique(pairs)
        self.table = HashTable(self.all)
        self.known = np.array([np.isin(self.all, pairs[of == k]) for k in range(len(templates))]).reshape(len(templates), -1)

    def scan(self, texts: pa.Array) -> list[tuple[int, str, float, int, int]]:
        """(text, licence, Dice coefficient, first line, last line) of the best passage of each licence in each text."""
        words, lines = find_words(texts, lower=True, accents=True, trim=True), find_lines(texts)
        at, pairs = gram_hashes(words, 2)
        hit, which = self.table.find(pairs)
        passages = []
        for k in range(len(self.names)):
            own = hit[self.known[k][which]]
            passages += self._passages(k, at[own], pairs[own], words)
        taken, best = np.zeros(len(words), bool), {}
        for _, start, end, dice, k in sorted(passages, key=lambda p: (-p[0], p[1], p[2])):
            if taken[start : end + 1].any() or versions([words.text(i) for i in range(start, end + 1)]) != self.versions[k]:
                continue
            taken[start : end + 1] = True
            doc = int(np.searchsorted(words.first, start, "right")) - 1
            first, last = np.searchsorted(lines.start, words.start[[start, end]], "right") - 1 - lines.first[doc]
            best.setdefault((doc, self.names[k]), (dice, int(first), int(last)))
        return [(doc, name, *found) for (doc, name), found in sorted(best.items())]

    def _passages(self, k: int, at: np.ndarray, pairs: np.ndarray, words: Runs) -> list[tuple[int, int, int, float, int]]:
        """(pairs in common less those of one side only, first word, last word, Dice coefficient, k) of the best passage from each word.

        ``at`` and ``pairs`` are the places and hashes of the template's pairs: the best passages start and end with one.
        """
        total = self.pairs[k].total()
        low, high = total * self.least / (2 - self.least), total * (2 - self.least) / self.least
        text_end = words.first[np.searchsorted(words.first, at, "right")]
        to = np.searchsorted(at, np.minimum(at + int(high), text_end))
        starts = np.flatnonzero(to - np.arange(len(at)) >= low)
        if not len(starts):
            return []
        # A pair that the template has m times counts if its m-th occurrence before lies outside the passage.
        order = np.argsort(pairs, kind="stable")
        same, rank = pairs[order], np.arange(len(at))
        earlier = rank - np.array([self.pairs[k][x] for x in same.tolist()])
        inside = (earlier >= 0) & (same[np.maximum(earlier, 0)] == same)
        before = np.full(len(at), -1)
        before[order[inside]] = at[order[earlier[inside]]]
        out = []
        for i in starts:
            common, size = np.cumsum(before[i : to[i]] < at[i]), at[i : to[i]] - at[i] + 1
            dice = 2 * common / (total + size)
            score = np.where(dice >= self.least, 3 * common - total - size, -1)
            j = int(score.argmax())
            if score[j] >= 0:
                out.append((int(score[j]), int(at[i]), int(at[i + j]) + 1, float(dice[j]), k))
        return out


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """One row per document and licence: its id, the licence, the Dice coefficient, and the lines (from 0) that hold the notice.

    Of several passages the one with most of a template counts, of equal ones the first.  Null and empty texts have no licence; rows are
    searched one by one, so repeated rows give repeated results and a null id stays null.
    """
    known, names = Templates(templates, least), [id_col, "licence", "dice", "first_line", "last_line"]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = known.scan(batch.column("text"))
        doc, licence, dice, first, last = zip(*found, strict=True) if found else ((),) * 5
        return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc, pa.int64())), pa.array(licence, pa.string()), pa.array(dice, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())], names)

    return map_slices(rows, one, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, licence string, dice double, first_line long, last_line long")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the corpus, one row per document and licence."""
    return find_licences(read_table(spark, tables_dir, "documents"))
