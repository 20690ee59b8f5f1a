"""The style tree decides where pages tell nothing, or the wrong thing, about themselves."""

from __future__ import annotations

import random

from tidelog.llm import site_style_tree

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in site_style_tree.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_menus_and_boxes_go_without_marks_or_telling_names(spark):
    # A made-up site: no article, no class that tells a menu or a box; menu, box and text change from page to page.
    rng = random.Random(6)
    rows, expected = [], {}
    for k in range(12):
        menu = "".join(f"<li><a href='/{k}/{i}'>Topic {k} {i}</a></li>" for i in range(rng.randrange(3, 9)))
        parts = [f"Paragraph {i} of page {k}. " + "word " * rng.randrange(20, 60) + "end." for i in range(rng.randrange(1, 6))]
        body = "".join(f"<p>{p}</p>" for p in parts)
        rows.append((k, f"http://a.example/{k}", f"<body><div class=q1><ul>{menu}</ul></div><div class=q2><h1>Title {k}</h1>{body}</div><div class=q3><p>Buy {k} now</p></div><div class=q4>All rights kept</div></body>"))
        expected[k] = "\n\n".join([f"Title {k}", *parts])
    assert texts(spark, rows) == expected


def test_a_paragraph_keeps_its_place_whatever_its_class_sounds_like(spark):
    # Made-up pages: "share" names a paragraph of the article and a line that is the same everywhere.
    rows, expected = [], {}
    for k in range(8):
        more = [f"More {k} {i}" for i in range(k % 4)]
        rows.append((k, f"http://a.example/{k}", f"<body><article><p>One {k}</p><p class='market-share'>Sales of {k}</p>{''.join(f'<p>{m}</p>' for m in more)}<p class=share>Tell your friends</p></article></body>"))
        expected[k] = "\n\n".join([f"One {k}", f"Sales of {k}", *more])
    assert texts(spark, rows) == expected


def test_empty_table_long_page_and_clashing_columns(spark):
    assert texts(spark, []) == {}
    long = "<p>" + "word " * 200_000 + "</p>"
    pages = spark.createDataFrame([(1, None, long, "x", 3)], SCHEMA + ", host string, share int")
    assert [len(r.text) for r in site_style_tree.extract_text(pages).collect()] == [999_999]
