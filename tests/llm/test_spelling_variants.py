"""Groups of words one letter apart, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidelog.llm import spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, letters, count, times):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in RUN.findall(t or ""))
    words = {w: c for w, c in n.items() if c >= count and len(w) >= letters}
    near = {w: [x for x in words if is_near(w, x)] for w in words}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("pass_blocks", [spelling_variants.PASS_BLOCKS, 1500])
def test_forms_match_a_comparison_of_all_words(spark, pass_blocks):
    rng = random.Random(8)
    some = ["".join(rng.choice("abÀéÿz") for _ in range(rng.choice([2, 3, 4, 5, 6]))) for _ in range(150)]
    long = "ab" * 70
    texts = [" ".join(rng.choice(some[: rng.choice([5, 40, 150])]) for _ in range(60)) for _ in range(40)]
    texts += [None, "", f"{long} {long}x {long}×÷ {long[1:]} {long[:-1]}c", "aaaa AAAA aaaaa, aaaaa. Ђaaaa aaaa", "½ 12 ab1ab"] * 2
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = spelling_variants.group_spellings(docs, least_letters=3, least_count=2, pass_blocks=pass_blocks)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == plain(texts, 3, 2, 2)
    assert any(r[1] != r[2] for r in rows if r[1])


def test_empty_table_and_circles(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants.group_spellings(docs).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.group_spellings(docs, times=1)
