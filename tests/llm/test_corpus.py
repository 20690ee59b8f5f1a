"""Operators on training text, against plain Python on small made-up documents and on held-out rows."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.trees import tree_of_one_block
from tidelog.llm import byte_convnet, compression_bands, decontaminate, jaccard_join, licence_scan, line_runs, packing, repeated_passages, site_style_tree, suffix_tree
from tidelog.llm.licence_templates import TEMPLATES
from tidelog.llm.words import find_lines, find_words, gram_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = ["a b  c", "", None, "é\tx\n\nyy zz", "abc" * 1000, "w " * 3, "\n", "x\x0b\x0cy\r\n "]


def made_up(n: int, letters: str, seed: int, between: str = " ") -> list[tuple[int | None, str | None]]:
    """Random documents that borrow passages from each other, with a null and empty texts."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [rng.choice(letters) for _ in range(rng.choice([0, 1, 3, 9, 40, 100]))]
        if rows and rng.random() < 0.6:
            other = rng.choice(rows)[1].split(between)
            at = rng.randrange(len(other) + 1)
            words[2:2] = other[at : at + 30]
        rows.append((i * 7 % (n + 1), between.join(words)))
    return [*rows, (n + 5, None), (None, None)]


def without_known_runs(rows, split, join, run):
    seen, out = set(), collections.Counter()
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        parts, gone = split(text or ""), set()
        for k in range(len(parts) - run + 1):
            key = tuple(parts[k : k + run])
            gone.update(range(k, k + run) if key in seen else ())
            seen.add(key)
        out[i, join.join(p for k, p in enumerate(parts) if k not in gone)] += 1
    return out


def test_words_lines_and_grams_match_plain_python():
    words, lines = find_words(pa.array(ODD_TEXTS)), find_lines(pa.array(ODD_TEXTS))
    each = lambda runs: [[runs.text(i) for i in range(runs.first[k], runs.first[k + 1])] for k in range(len(ODD_TEXTS))]
    assert each(words) == [WORD.findall(t or "") for t in ODD_TEXTS]
    assert each(lines) == [(t or "").split("\n") for t in ODD_TEXTS]
    for size in (1, 2, 3, 5):
        at, value = gram_hashes(words, size)
        grams = [tuple(words.text(i) for i in range(a, a + size)) for a in at]
        assert len(grams) == sum(max(0, len(w) - size + 1) for w in each(words))
        assert len(set(zip(grams, value.tolist(), strict=True))) == len(set(grams)) == len(set(value.tolist()))


@pytest.mark.parametrize("window, landmark", [(4, 2), (20, 10), (5, 5)])
def test_passages_seen_before_are_removed(spark, window, landmark):
    rows = made_up(60, "abcdefgh", 3)
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=window, landmark=landmark, cell_bits=20)
    assert collections.Counter((r.doc_id, r.text) for r in got.collect()) == without_known_runs(rows, WORD.findall, " ", window)


def test_runs_of_lines_seen_before_are_deleted(spark):
    rows = made_up(80, "abcdefghijkl", 4, "\n")
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, row int, starts int")
    got = line_runs.delete_repeats(docs)
    assert got.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text or "") for r in got.collect()) == without_known_runs(rows, lambda t: t.split("\n"), "\n", line_runs.RUN)


def test_long_passages_on_one_or_two_lines_are_deleted(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    one, two = words("a", 50), words("b", 30) + "\n" + words("c", 20)
    short = words("d", 29) + "\n" + words("e", 20)
    texts = [f"x\n{one}\ny\n{two}\nz\n{short}", f"p\n{one}\nq", f"{two}\nr", f"s\n{short}", one]
    found = line_runs.delete_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate([texts[0], "p\nq", "r", texts[3], ""]))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 10)
    monkeypatch.setattr(jaccard_join, "TILE", 15)
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") + rng.choice("abcdefgh") for _ in range(rng.choice([3, 30, 120]))] for _ in range(20)]
    texts = []
    for i in range(200):
        words = list(rng.choice(base[:3] if i % 2 else base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"zz{rng.randrange(99)}"
        texts.append(" ".join(words))
    texts += ["", None]
    grams = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    linked = [[j for j, b in enumerate(grams) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(grams)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r for r in jaccard_join.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in enumerate(linked)}
    assert all(found[i].root == found[j].root for i, x in enumerate(linked) for j in x)
    assert jaccard_join.keep_one(docs).count() == len({r.root for r in found.values() if r.root is not None}) + 2


def test_edited_benchmark_items_are_found_and_clean_text_is_left(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(40) for _ in range(10)]
    edited = [w if k % 9 else "new" for k, w in enumerate(items[3])]
    docs = [(0, " ".join(text(300))), (1, " ".join(text(50) + items[2] + text(50))), (2, " ".join(text(50) + edited).upper()), (3, None), (4, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 2), (2, 3)}
    assert {r.doc_id for r in decontaminate.keep_clean(docs, benchmark).collect()} == {0, 3, 4}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_rewrapped_licence_is_found():
    notice = " ".join(TEMPLATES[2][1].split())
    wrapped = "Code\n# " + "\n# ".join(re.findall(r".{1,70}(?:\s|$)", notice.upper())) + "\nmain"
    found = licence_scan.Templates(TEMPLATES, 0.8).scan(pa.array(["", None, "x\nreleased under the MIT license\ny", wrapped, "plain text"]))
    assert [(f[0], f[1], f[3]) for f in found] == [(2, "MIT", 1), (3, "MIT", 1)]


def test_licence_inside_a_line_is_found():
    texts = ["Copyright 2020 Acme. Released under the MIT License.", "word " * 500 + "Licensed under the Apache License, Version 2.0. " + "word " * 500]
    found = licence_scan.Templates(TEMPLATES, 0.8).scan(pa.array(texts))
    assert found == [(0, "MIT", 1.0, 0, 0), (1, "Apache-2.0", 1.0, 0, 0)]


def test_each_notice_is_named_by_its_own_licence_and_version():
    found = licence_scan.Templates(TEMPLATES, 0.8).scan(pa.array([f"Some text. {text} More text." for _, text in TEMPLATES]))
    assert [(i, name) for i, name, *_ in found] == [(i, name) for i, (name, _) in enumerate(TEMPLATES)]
    unknown = "This work is licensed under the GNU General Public License, version 1."
    assert not licence_scan.Templates(TEMPLATES, 0.8).scan(pa.array([unknown]))


def test_pieces_put_together_are_the_tokens_of_each_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's x, OK!! don't, 's 't. x.' CAFÉ, É. Straße ñandú\tﬁ 12.5", "word " * 5000, *ODD_TEXTS]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_classifier_gradients_and_held_out_accuracy(spark, data_root):
    network = byte_convnet.Network(byte_convnet.Shape(chunk=24, step=16, filters=4, hidden=5))
    texts, label = pa.array(["hello world, this is text that goes on", "a", "ab cd ef gh", ""]), np.array([1, 0, 1, 0.0])
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    rows, doc, length = byte_convnet.chunks(*byte_convnet.text_bytes(texts), network.shape)
    loss = lambda: -np.log(np.abs(1 - label - network.score(texts))).mean()
    for name, slope in network.gradients(rows, doc, length, label, np.ones(4, np.float32)).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.p[name][at] += 1e-4
        up = loss()
        network.p[name][at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(slope[at], rel=0.01)
        network.p[name][at] += 1e-4
    found = byte_convnet.document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    both = found.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").toPandas()
    assert (both.predicted == both.quality).mean() > 0.88


def test_classifier_without_labels_scores_all_texts_alike(spark):
    docs = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (5, 1)], "doc_id long, label int")
    for known in (labels, labels.limit(0)):
        network = byte_convnet.train_classifier(docs, known)
        assert [r.score for r in byte_convnet.score_documents(docs, network).collect()] == [0.5, 0.5]


def test_quality_rules_on_plain_counts():
    rng = random.Random(1)
    prose = " ".join("".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(400))
    texts = ["a b c d e f a b c d e q\nl\nl\n\n\nl # $", prose, "spam " * 300, None]
    found = compression_bands.measure(pa.array(texts))
    assert [found[k][0] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [17, 17, 2, 1, 10]
    assert found["kept"].tolist() == [False, True, False, False]


def test_a_bad_stretch_in_a_good_text_is_found():
    # Made-up text: words of a fixed list, and random letters as encoded data has them.
    rng = random.Random(2)
    known = ["".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(known) for _ in range(n // 6))
    encoded = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(n))
    texts = [prose(100_000), prose(60_000) + encoded(18_000) + prose(30_000), prose(5_000), prose(5_900) + " " + encoded(1_700)]
    found = compression_bands.measure(pa.array(texts))
    whole = compression_bands.outside(np.array([len(t) for t in texts]), found["ratio"], compression_bands.PRODUCTION)
    assert not whole.any() and found["kept"].tolist() == [True, False, True, False], (found, whole)


def test_main_text_of_pages(spark, monkeypatch):
    monkeypatch.setattr(site_style_tree, "SHARE_PAGES", 3)
    # Made-up pages: one line is the same on all pages of the site, the others change.
    page = "<body><div class=x>Same line</div><div class=y>Text {0} &amp; more<p>para\n {0}</div><div class='cookie-bar'>no {0}</div><script>if(a<b)</script>tail{0}</body>"
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(8)] + [(9, None, None), (10, "x", "")]
    found = {r.page_id: r.text for r in site_style_tree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Text {k} & more\n\npara {k}\n\ntail{k}" for k in range(8)} | {9: "", 10: ""}


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages: one host has copies of one article only, on the other they are the most of it.
    page = "<body><article><p>Article {0}</p></article></body>"
    rows = [(k, f"http://a.example/{k}", page.format(0)) for k in range(9)]
    rows += [(k, f"http://b.example/{k}", page.format(max(k, 90))) for k in range(10, 97)]
    found = {r.page_id: r.text for r in site_style_tree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Article {0 if k < 10 else max(k, 90)}" for k, _, _ in rows}


def test_articles_that_are_not_the_main_text(spark):
    # Made-up pages: comments marked as articles, teasers marked as articles, and an article beside a box that changes.
    comments = "<body><div class=text>Text {0}</div><aside><article>Aside {0}</article></aside><div class=comments><article>Reply {0}</article></div></body>"
    teasers = "<body><div class=text>{1}</div><article class=card>Card {0}</article></body>"
    boxed = "<body><div class=box><p>Buy {0}</p></div><article>Story {0}</article></body>"
    rows, expected = [], {}
    for k in range(8):
        words = [f"Part {k} {i}" for i in range(k + 1)]
        rows += [(k, f"http://a.example/{k}", comments.format(k)), (10 + k, f"http://b.example/{k}", teasers.format(k, "".join(f"<p>{w}</p>" for w in words))), (20 + k, f"http://c.example/{k}", boxed.format(k))]
        expected |= {k: f"Text {k}", 10 + k: "\n\n".join([*words, f"Card {k}"]), 20 + k: f"Story {k}"}
    found = {r.page_id: r.text for r in site_style_tree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == expected


def test_tree_scores_beat_single_words_on_held_out_text(spark, data_root):
    found = suffix_tree.document_scores(spark, f"{data_root}/sf0.01").toPandas()
    held = found[found.held_out]
    assert (held.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5) == 1).all()
    assert held.score.sum() > 0.9 * held.base_score.sum() and (held.score > held.base_score).mean() > 0.9


def test_contexts_of_a_common_word_stay_apart():
    text = " ".join(f"before{k} harbour after{k}" for k in range(20_000))
    asked, counts, chance = tree_of_one_block([text, text], suffix_tree.Corpus(120_002, 40_002, 0.5))
    after = np.arange(3, 60_001, 3)
    assert (counts[after] == 2).all() and (counts[after - 1] == 40_000).all()
    assert len(asked[2]) >= 20_000 and (10 ** chance[after] > 0.5).all()  # "before7 harbour" is followed by "after7" alone


def test_a_very_frequent_word_is_a_context(spark):
    rows = [(k, f"x{k} the sea") for k in range(400)] + [(1000, "other the sea"), (1001, "other sea the")]  # made-up texts
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_tree.score_documents(docs, F.col("doc_id") < 1000).collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score) and found[1000].n_known == 3
    assert found[1000].score > found[1001].score + 2


def test_pipeline_stages_take_empty_and_odd_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = docs.limit(30).unionAll(docs.limit(3)).unionAll(spark.createDataFrame([(None,) * 5, (1, "", None, None, 0)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        for rows in (odd, docs.limit(0)):
            result = stage(spark, rows, tables)
            assert name == "packing" or result.columns == docs.columns
            assert (result.count() > 0) == (rows is odd), name
