"""Main text of web pages by a site style tree.

Pages of a site share a layout.  Merging their element trees gives one tree per site, in
which every branch is known from many pages.  Branches whose content is the same
from page to page carry no information: menus, legal lines, boxes.  The measure is
the entropy of a branch's texts over the site's pages, from 0 (always the same) to 1 (always
another).  Branches of low importance are removed from each page.  Copies of a page, such as one article under
several addresses, count once: they say nothing about the layout.

Adverts and links often change from page to page, though, so entropy of the text alone would keep
them.  So the way a branch presents itself counts as well: a box holds another advert on every page but is always built
alike, while running text has other paragraphs and headings each time; a menu is made of links; and the
branch with most of the text is rarely a box.  The importance of a branch is the product of these.

What a page says about itself is the starting point.  Elements for navigation, forms and the like never hold the text.  An
article's blocks need only differ from page to page; blocks beside it, and running text whose class sounds like a
button or notice, go unless the tree finds them important.  Where nothing is marked, the tree decides alone.

One site may have a third of all pages.  Its tree is never gathered: texts are counted per
branch, which combines before the shuffle, and only the branches that a page's own markup misjudges come
back to the pages, as one short list per site.  To meet it, the pages of a site are dealt
into shares, so that none of them waits in one task with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.page_parts import page_blocks
from tidelog.llm.tables import read_table


@dataclass(frozen=True)
class Importance:
    least: float = 0.3  # of a branch, to stay
    pages: int = 5  # on which a branch must occur to be judged
    forms: int = 20  # equally frequent forms of an element that give its form full importance
    large: float = 1 / 3  # share of a page's text in an element that does the same where nothing is marked


PRODUCTION = Importance()
SHARE_PAGES = 2000  # of a site that has all pages; smaller sites have smaller shares


class Part(NamedTuple):
    """A block of a page that may be part of its text."""

    text: str
    branch: str
    main: bool  # whether it is, as far as the page itself tells
    links: float


#: How branches begin, by what a page tells about them.
ARTICLE, BESIDE, NAMED, UNMARKED = "article ", "beside ", "named ", "unmarked "


def candidates(html: str | None) -> list[Part]:
    """The blocks of a page that may be its text.  An article inside an element of noise, such as a comment, marks nothing."""
    blocks = [b for b in page_blocks(html or "") if not b.noise]
    marked = any(b.article for b in blocks)
    kind = lambda b: NAMED if b.named else UNMARKED if not marked else ARTICLE if b.article else BESIDE
    return [Part(b.text, (k := kind(b)) + b.style, k in (ARTICLE, UNMARKED), b.links) for b in blocks]


def misjudged_branches(pages: DataFrame, rules: Importance) -> DataFrame:
    """Rows (host, branches): per site, the branches whose importance speaks against what their pages tell.

    ``pages`` has columns host and html.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "page", "branch", "text", "form", "share", "links"]
        for batch in batches:
            rows = []
            for site, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                parts = [] if site is None else candidates(html)
                content = blake2b("\n".join(b.text for b in parts if b.main).encode("utf-8", "replace"), digest_size=16).hexdigest()
                rows += [(site, content, *x) for x in _by_branch(parts)]
            kinds = [pa.string()] * 5 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[k]) for k in range(len(names))], names)

    nodes = pages.select("host", "html").mapInArrow(count, "host string, page string, branch string, text string, form string, share double, links double")
    each = nodes.select("host", "page", "branch", F.xxhash64("text").alias("text"), F.xxhash64("form").alias("form"), "share", "links").distinct()
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("text", "form"))))
    same = each.select("host", "branch", "share", "links", values.alias("v")).groupBy("host", "branch", "v").agg(F.count("*").alias("n"), F.sum("share").alias("share"), F.sum("links").alias("links"))
    spread = lambda kind: F.sum(F.when(F.col("v.kind") == kind, F.expr("n * ln(n)")).otherwise(0.0))
    branch = same.groupBy("host", "branch").agg((F.sum("n") / 2).alias("pages"), spread("text").alias("text"), spread("form").alias("form"), (F.sum("share") / F.sum("n")).alias("share"), (F.sum("links") / F.sum("n")).alias("links"))
    entropy = lambda kind: F.log("pages") - F.col(kind) / F.col("pages")
    text = entropy("text") / F.log(F.greatest("pages", F.lit(2.0)))
    form = F.least(entropy("form") / math.log(rules.forms), F.lit(1.0))
    is_kind = F.col("branch").startswith
    # A heading may stand alone in its element, which then is always built alike.
    built = F.when(F.col("branch").rlike(r">h[1-3](\.[^>]*)?$"), 1.0).otherwise(F.greatest(form, F.when(is_kind(UNMARKED), F.least(F.col("share") / rules.large, F.lit(1.0))).otherwise(0.0)))
    important = F.when(is_kind(ARTICLE), text).otherwise(text * built * (1 - F.col("links"))) >= rules.least
    wrong = important != (is_kind(ARTICLE) | is_kind(UNMARKED))
    return branch.where((F.col("pages") >= rules.pages) & wrong).groupBy("host").agg(F.collect_set("branch").alias("branches"))


def _by_branch(parts: list[Part]) -> list[tuple[str, str, str, float, float]]:
    """Each branch of a page: the text of all blocks at its place in the tree; the form of the element around them, which is what stands in it, in order; that element's share of the page's text; and the share of links."""
    texts: dict[str, list[Part]] = {}
    forms: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for b in parts:
        around, _, own = b.branch.partition(" ")[2].rpartition(">")
        texts.setdefault(b.branch, []).append(b)
        forms.setdefault(around, []).append(own)
        sizes[around] = sizes.get(around, 0) + len(b.text)
    whole, out = max(1, sum(sizes.values())), []
    for branch, own in texts.items():
        around, size = branch.partition(" ")[2].rpartition(">")[0], sum(len(b.text) for b in own)
        out.append((branch, "\n".join(b.text for b in own), ">".join(forms[around]), sizes[around] / whole, sum(b.links * len(b.text) for b in own) / size))
    return out


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", rules: Importance = PRODUCTION) -> DataFrame:
    """One row per page: id, url and the main text, its blocks in page order with an empty line between.

    A null or empty page has the empty text.  Pages without a host in their url are judged by their own markup.
    Repeated pages give repeated results.
    """
    host = F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.when(host != "", host).alias("host"), F.col(html_col).alias("html"))
    shares = 1 + pages.count() // SHARE_PAGES
    dealt = rows.withColumn("share", F.pmod(F.xxhash64("id", "url"), F.lit(shares)))
    lists = dealt.select("host", "share").distinct().join(misjudged_branches(rows, rules), "host")
    joined = dealt.join(lists, ["host", "share"], "left").select("id", "url", "html", "branches")

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, wrong in zip(batch.column("html").to_pylist(), batch.column("branches").to_pylist(), strict=True):
                wrong = set(wrong or ())
                texts.append("\n\n".join(b.text for b in candidates(html) if b.main != (b.branch in wrong)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    return joined.mapInArrow(one, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, `{url_col}` string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
