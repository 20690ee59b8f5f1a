"""Packing whole documents: every token has one place, and few sequences are used."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidelog.llm import grouping_genetics
from tidelog.llm.byte_encoding import ByteEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    out = Tokenizer.from_file(PATH)
    out.encode_special_tokens = True
    return out


def test_ids_equal_the_tokenizers_for_any_white_space(tokenizer):
    rng = random.Random(2)
    parts = [*" \t\n\r  \n\n", "\x0b", "\x0c", "\x1c", *map(chr, [0x85, 0xA0, 0x2003, 0x2028, 0x202F, 0x205F, 0x3000, 0x1680, 0x180E, 0x200B, 0x2019, 0xFEFF, 0x6F22, 0x1F642]), "é", "a", "'s", "1", "don't", ".", "'", "é,", "×!", "B?!", "ª", "t", "_", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts[: rng.choice([8, 20, 50])] + ["x"]) for _ in range(rng.choice([0, 1, 2, 5, 30]))) for _ in range(3000)] + [None]
    ids, ends = ByteEncoder(PATH).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, ends[1:-1])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_every_token_has_one_place(spark, tokenizer):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["alpha", "be", "Cy", "zzyzx,"]) for _ in range(rng.choice([0, 1, 5, 20, 45, 200]))) for _ in range(300)]
    rows = [*enumerate([*texts, None, "x" * 100_000]), (3, texts[3]), (None, "a b")]
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, length int, row int")
    found = grouping_genetics.pack_whole(docs, PATH, length=64, island=40).collect()
    sequences, copies = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        copies[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        assert len(r.ids) == 4 * r.length
    for some in sequences.values():
        at = 0
        for offset, n in sorted(some):
            assert offset == at
            at += n
        assert at <= 64
    want = defaultdict(Counter)
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want[i].update((k, a, tuple(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert {i: Counter((k, a, tuple(x)) for k, a, x in c) for i, c in copies.items()} == want
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 2


def test_no_documents(spark):
    assert grouping_genetics.pack_whole(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_evolution_finds_the_perfect_packing_that_best_fit_misses():
    size = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 6, 5, 3, 3, 2, 1] * 3)  # thrice 200 tokens
    size = np.sort(size)[::-1]
    island = grouping_genetics.Island(size, 100, 1)
    island.found()
    island.evolve()
    assert len(island.population[0]) == island.least == 6
    assert sorted(i for b in island.population[0] for i in b) == list(range(len(size)))
    assert max(map(island.fill, island.population[0])) <= 100
    again = grouping_genetics.Island.from_row(island.row(0), 100, 1)
    assert [sorted(map(sorted, p)) for p in again.population] == [sorted(map(sorted, p)) for p in island.population]
