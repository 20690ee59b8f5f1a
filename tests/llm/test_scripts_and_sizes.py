"""Quality rules in other scripts, and language-model probabilities in very large corpora."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.trees import tree_of_one_block
from tidelog.llm import compression_bands, suffix_tree


def test_a_text_is_judged_alike_in_any_alphabet(data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text", "lang"]).to_pylist()
    texts = [r["text"].lower() for r in table if r["lang"] == "en" and r["text"].isascii()]
    latin = compression_bands.measure(pa.array(texts))["kept"]
    assert latin.sum() > 100
    for first in (0x430, 0x905, 0x5D0):  # Cyrillic, Devanagari, Hebrew
        spelled = [t.translate({97 + i: first + i for i in range(26)}) for t in texts]
        kept = compression_bands.measure(pa.array(spelled))["kept"]
        assert (kept == latin).mean() > 0.98
    loops = ["привет мир как дела сегодня " * 40, "नमस्ते दुनिया " * 90]
    assert not compression_bands.measure(pa.array(loops))["kept"].any()


def test_a_sure_word_stays_sure_in_a_corpus_of_ten_trillion_tokens():
    # One context with one word behind it, 20 times of 20, at a root probability of 2e-12.
    corpus = suffix_tree.Corpus(10**13, 10**9, 0.5)
    assert corpus.root(np.array([20.0]))[0] < -11.7
    _, counts, chance = tree_of_one_block(["port wine"] * 20, corpus)
    assert counts[2] == 20 and 0.9 < 10 ** chance[2] < 1
