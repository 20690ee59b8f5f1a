"""The text blocks of an HTML page, each with its place in the page's tree."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that never hold an article's text.
NOISE = frozenset("nav header footer aside form menu dialog button select noscript iframe object head".split())
#: Words in a class, id or role that mark the same.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold running text.  What their names mean is left to the site's other pages: "market-share" is no button.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt td th figcaption".split())
#: Elements that the start of another one ends, if it is open.
CLOSED_BY = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ARTICLE = frozenset(("article", "main"))

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|svg|textarea|title)\b.*?(?:</\1\s*>|$)|<[/!?]?[a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>?", re.S | re.I)
_TAG = re.compile(r"<(/?)\s*([a-zA-Z][\w:-]*)")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Tag(NamedTuple):
    name: str
    closing: bool
    noise: bool
    named: bool  # running text with a name that may mean noise
    style: str  # the element as the site style tree tells it apart: its name and classes


class Block(NamedTuple):
    text: str
    style: str
    noise: bool
    article: bool
    named: bool
    links: float  # the share of its characters that lie in links


@lru_cache(maxsize=50_000)
def read_tag(text: str) -> Tag | None:
    found = _TAG.match(text)
    if not found or text[1] in "!?":
        return None
    name, names = found[2].lower(), {k.lower(): v.strip("\"'") for k, v in _NAMES.findall(text)}
    words = set(re.split(r"[\s_-]+", " ".join(names.values()).lower()))
    inside = name in ARTICLE or name == "body"
    told = not inside and not words.isdisjoint(NOISE_WORDS)
    return Tag(name, bool(found[1]), name in NOISE or told and name not in RUNNING, told and name in RUNNING, f"{name}.{names['class']}" if names.get("class") else name)


def page_blocks(html: str) -> list[Block]:
    """All blocks with text, in page order.  White space inside a block is one space; unclosed and truncated elements end with the page."""
    out: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]  # name, style of the branch, noise, in an article, named
    in_link, size, linked = False, 0, 0

    def end_block() -> None:
        nonlocal size, linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                _, style, noise, article, named = stack[-1]
                out.append(Block(text, style, noise, article, named, linked / max(size, 1)))
            parts.clear()
            size = linked = 0

    at = 0
    for found in _TOKEN.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
            size += len(parts[-1].strip())
            linked += len(parts[-1].strip()) if in_link else 0
        at = found.end()
        tag = None if found[1] else read_tag(found[0])
        if tag is None:
            continue
        if tag.name in INLINE:
            if tag.name == "a":
                in_link = not tag.closing
            elif tag.name == "br":
                parts.append(" ")
            continue
        end_block()
        if tag.closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag.name:
                    del stack[k:]
                    break
        elif tag.name not in VOID:
            if (ends := CLOSED_BY.get(tag.name)) and stack[-1][0] in ends.split() or stack[-1][0] == "p":
                stack.pop()
            _, style, noise, article, named = stack[-1]
            stack.append((tag.name, f"{style}>{tag.style}", noise or tag.noise, article or tag.name in ARTICLE, named or tag.named))
    parts.append(html[at:])
    end_block()
    return out
