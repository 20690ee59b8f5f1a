"""Questions that blocks of documents ask of the corpus, on a few made-up blocks."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.trees import tree_of_one_block
from tidelog.llm import suffix_tree
from tidelog.llm.blocks import answer_blocks, from_planes, questions, replies, rising


def test_hashes_rise_as_in_a_stable_sort():
    rng = np.random.default_rng(3)
    for most, n in ((2**64 - 1, 5000), (2**41, 5000), (40, 5000), (0, 9), (7, 1), (7, 0)):
        keys = rng.integers(0, most, n, np.uint64, endpoint=True)
        keys = np.concatenate([keys, keys ^ np.uint64(1)])  # some differ in the last bit only
        assert (rising(keys) == np.argsort(keys, kind="stable")).all()


def test_a_key_is_sent_once_however_often_it_is_asked_about(spark):
    rng = np.random.default_rng(4)
    pool = np.sort(rng.integers(0, 2**64 - 1, 3000, np.uint64))
    held = {b: np.sort(rng.choice(pool, 1500, replace=False)) for b in range(3)}
    blocks = spark.createDataFrame([(b, b, "") for b in held], "block int, rank long, text string").repartition(3, "block")
    total = lambda keys, values: np.array([values[keys == k].sum() for k in keys], np.uint64)
    everywhere = lambda reply: reply == 3
    here = lambda table: table.column("block")[0].as_py()

    def come_back(table: pa.Table, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        known = held[here(table)][everywhere(found)]
        return known, np.full(len(known), 10 + here(table), np.uint64), 0

    first = questions(blocks, 3, lambda t: (held[here(t)], np.ones(1500, np.uint64)))
    second = questions(blocks, 3, come_back, answer_blocks(first, 3, total))
    assert sum(len(from_planes(pa.scalar(bytes(r.keys)))) for r in second.collect()) == 0
    n = Counter(k for keys in held.values() for k in keys.tolist())
    found = answer_blocks(second, 3, total, first, everywhere).toArrow()
    for b in held:
        assert replies(found.filter(pa.compute.equal(found.column("block"), b))).tolist() == [33] * sum(x == 3 for x in n.values())


def test_texts_in_many_blocks_score_as_in_one(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the sea", "the old harbour", "a ship", "of wood", "left", "at noon"]) for _ in range(rng.randrange(30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    corpus = suffix_tree.survey(docs, "text", F.lit(True))
    _, _, chance = tree_of_one_block(texts, corpus)
    first = np.cumsum([0] + [len(t.split()) + 2 for t in texts])
    found = {r.doc_id: r.score for r in suffix_tree.score_documents(docs, F.lit(True)).collect()}
    assert found == pytest.approx({k: chance[first[k] + 1 : first[k + 1]].sum() for k in range(60)})
