"""The suffix tree of a few texts in one block, without Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidelog.llm import suffix_tree


def tree_of_one_block(texts: list[str], corpus: suffix_tree.Corpus) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of each question, and each token's training count and log10 probability; a text starts with one token more."""
    token, first = suffix_tree.starting(*suffix_tree.tokens(pa.array(texts)))
    word, code = np.unique(token, return_inverse=True)
    questions = suffix_tree.grow(word, code, first, np.ones(len(code), bool), corpus, suffix_tree.PRODUCTION)
    asked, question = [], next(questions)
    while True:
        asked.append(question[0])
        try:
            question = questions.send(suffix_tree.answer(question[0], question[1](), suffix_tree.PRODUCTION))
        except StopIteration as end:
            return asked, *end.value
