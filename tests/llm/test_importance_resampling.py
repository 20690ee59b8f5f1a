"""Drawing documents like a target corpus, against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidelog.llm import importance_resampling
from tidelog.llm.spans import crc32_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TARGET = ["What is the boiling point of water?", "Name the capital of Peru", None, ""]
TEXTS = ["The water boils at 100 degrees " * 5, "Éa ça là b-c d_e " * 4, None, "", "x" * 5000 + " y", "the the the of of " * 6, "peru! " * 25, "PERU? " * 25, "...", "a b c"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain(rows, target, share, least, buckets, longest):
    def bag(text):
        words = WORD.findall(lower(text))
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    bags, aims = [bag(t) for _, t in rows], [bag(t) for t in target]
    s, t = Counter(b for _, x in bags for b in x), Counter(b for _, x in aims for b in x)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for (i, _), (n, found) in zip(rows, bags, strict=True):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(able[: len(able) * share // 100], 1):
        r[4] = rank
    return Counter(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_weights_scores_and_ranks_match_plain_python(spark, longest, buckets):
    rows = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(None, TEXTS[0])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, rank int, words int")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = importance_resampling.resample(docs, target, share="0.3", longest=longest, buckets=buckets)
    assert Counter(map(tuple, got.collect())) == plain(rows, TARGET, 30, 20, buckets, longest)


def test_empty_tables_give_no_rows_and_an_empty_target_still_draws(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert importance_resampling.resample(docs.limit(0), docs).count() == 0
    assert importance_resampling.draw_documents(docs, docs.limit(0), share="1").collect() == docs.collect()


def test_checksums_of_spans_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 40_000, dtype=np.uint8)
    start = rng.integers(0, 30_000, 500)
    size = rng.choice([0, 1, 3, 4, 63, 64, 65, 128, 1000, 9000], 500)
    raw = data.tobytes()
    each = [raw[a : a + n] for a, n in zip(start.tolist(), size.tolist(), strict=True)]
    found = crc32_spans(data, start, start + size)
    assert found.tolist() == [zlib.crc32(x) for x in each]
