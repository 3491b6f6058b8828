"""The main text of web pages, by rules for blocks of text.

A page is cut into blocks at its block-level tags.  Blocks in parts that are
never the article (menus, site headers, footers, sidebars, forms, adverts,
notices, reader comments) go by their tag or by a telling word in ``class``,
``id`` or ``role``.  A form, or a part named for a layout such as
"content-sidebar-wrap", can also wrap the whole page: an article marked inside it
counts as outside, and its other text stays if there is no sure content without it.
The remaining blocks are judged in two passes:

1. Link density, length and the density of stop words decide clear cases: long
   running text is content, a block that is mostly links is not, unless it is a
   heading.  On pages in a
   language without listed stop words length and links decide alone.
2. Blocks left undecided, short ones above all, take the label of the nearest
   decided block, content on a tie and where no block is surely content.

If the page marks its article (``<article>`` or ``<main>``) and it has content,
blocks outside it are left out, and have no say if some of it is surely content.
"""

from __future__ import annotations

import html
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksman.llm.text import in_slices

# what stands outside quotes has no "<", and a long quoted value no "<" or ">": so an unclosed tag ends a search soon
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/<>]*+)"
    r"((?:[^<>\"']++|\"[^\"<>]*+\"|'[^'<>]*+'|\"[^\"]{0,2000}+\"|'[^']{0,2000}+')*+)>", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME_WORDS = re.compile(r"[a-z]+")
_WORDS = re.compile(r"[^\W\d_]+")

#: Elements whose content is not text of the page.
_RAW = frozenset("script style title textarea template noscript iframe svg select".split())

#: Parts of forms that also stand alone, inside blocks.
_CONTROLS = frozenset(("button", "label"))

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that only mark up text inside a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

#: Elements that can hold whole parts of a page.
_PARTS = frozenset(
    "article aside blockquote center details dialog div dl figure footer form header main menu nav ol section table ul".split()
)
_ARTICLE = frozenset(("article", "main"))
_NEVER_CONTENT = frozenset("aside dialog footer menu nav".split())

#: Words in class, id or role that mark a part as no content.
_TELLING = frozenset(
    "ad ads advert advertisement adverts alert author banner breadcrumb breadcrumbs byline comment comments consent "
    "contentinfo cookie cookies disclaimer footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promoted promotion recommended related reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget".split()
)

#: Telling words with an ordinary meaning too, as in "share-price" or "author-note".
_ORDINARY = frozenset(
    "alert author banner comment comments disclaimer form menu notice notification related reply respond search share sharing social tags".split()
)

#: Words that name a piece of a page, not what it is about.
_PIECES = frozenset(
    "area articles bar bio block body bottom box btn button buttons card container content count entry group holder icon icons info inner "
    "item items left line links list meta name panel post posts profile right row section site slot stories thread toggle top wrap wrapper".split()
)

#: Words before a telling word that make a name describe a layout, as in "page-with-sidebar".
_ABOUT_LAYOUT = frozenset("has no with without".split())

#: Telling words that, in a name of several words, can also stand for a wrapper of the page.
_WRAPPING = frozenset("form sidebar".split())

#: How many possible wrappers a part counts as that is never content.
_NEVER = math.inf

#: Common function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from have he his in is it not of on or that the they this to was we were which with you "
    "als auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von war wie zu "
    "au aux avec ce dans de du elle en est et il je la le les mais ne ou par pas pour qui que se son sur un une vous "
    "como con del el ella los las lo más no para pero por su sus y al una "
    "che di gli i non per sono della nel ha si anche da "
    "ao com do dos e em mais não o os uma na "
    "dat een het ik niet op te van zijn voor".split()
)

_LONG, _SHORT = 200, 70
_MOSTLY_LINKS, _SOME_LINKS = 0.5, 0.2
_RUNNING_TEXT = 0.1

#: Least share of stop words on a page whose language is listed.
_LISTED = 0.15


class Block(NamedTuple):
    text: str
    link_chars: int
    in_article: bool
    wrappers: int = 0
    heading: bool = False


def _wrappers(name: str, attributes: str, in_article: bool) -> float:
    """0 for an ordinary part, 1 for one that is an aside or wraps the page, ``_NEVER`` for an aside."""
    if name in _ARTICLE or name == "header" and in_article:
        words = {"comment", "comments", "related", "teaser", "promo", "sponsored"}
    else:
        words = _TELLING
    if name in _NEVER_CONTENT or name == "header" and not in_article:
        return _NEVER
    found = int(name == "form")
    for value in _NAMES.findall(attributes):
        for own in map(_NAME_WORDS.findall, value.lower().split()):
            telling = words.intersection(itertools.takewhile(lambda w: w not in _ABOUT_LAYOUT, own))
            if in_article and telling <= _ORDINARY and not _PIECES.union(words).issuperset(own):
                continue  # names what this part of the article is about
            if telling and (len(own) == 1 and name != "form" or not telling <= _WRAPPING):
                return _NEVER
            found = found or int(bool(telling))
    return found


def blocks_of(page: str) -> Iterator[Block]:
    """Blocks with text, in page order, without those in parts that are never content."""
    parts: list[tuple[str, float, bool]] = []  # open parts: name, possible wrappers around, whether in an article
    open_parts: Counter[str] = Counter()
    last_tag_end = page.rfind(">") + 1
    heading, never_closed = False, set()
    pieces: list[str] = []
    links, in_link, wrappers, article, skipped, at = 0, False, 0, False, False, 0

    def block() -> Iterator[Block]:
        nonlocal links
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and wrappers < _NEVER and not skipped:
            yield Block(text, links, article, wrappers, heading)
        links = 0

    while True:
        tag = _MARKUP.search(page, at, last_tag_end)
        if text := html.unescape(page[at : tag.start() if tag else len(page)]):
            pieces.append(text)
            links += in_link and len("".join(text.split()))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break  # a comment that never ends hides the rest
            continue
        closing, name = tag[1], tag[2].lower()
        if name in _CONTROLS:
            if not closing and name not in never_closed:
                if end := re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at):
                    at = end.end()
                else:
                    never_closed.add(name)
            continue
        if name in _RAW:
            if not closing and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            pieces.append(" ")
        if name in _INLINE:
            continue
        yield from block()
        heading = not closing and name in _HEADINGS
        skipped = not closing and name not in _PARTS and _wrappers(name, tag[3], article) > 0
        if name in _PARTS:
            if not closing:
                around = 0 if name in _ARTICLE and wrappers < _NEVER else wrappers
                parts.append((name, around + _wrappers(name, tag[3], article), article or name in _ARTICLE))
                open_parts[name] += 1
            elif open_parts[name]:
                closed = None
                while closed != name:
                    closed = parts.pop()[0]
                    open_parts[closed] -= 1
            _, wrappers, article = parts[-1] if parts else ("", 0, False)
    yield from block()


def _stop_words(text: str) -> tuple[int, int]:
    """Stop words and all words of ``text``."""
    words = _WORDS.findall(text.lower())
    return sum(w in _STOP_WORDS for w in words), len(words)


def in_listed_language(blocks: list[Block]) -> bool:
    """Whether the text outside links has the stop words of a listed language."""
    counts = [_stop_words(b.text) for b in blocks if b.link_chars <= _MOSTLY_LINKS * len(b.text)]
    return sum(stop for stop, _ in counts) >= _LISTED * sum(n for _, n in counts)


def decided(block: Block, listed: bool = True) -> bool | None:
    """First pass: content, not content, or None where neighbours must tell."""
    length = len(block.text)
    linked = block.link_chars / length
    if linked > _MOSTLY_LINKS:
        return None if block.heading else False
    stop, words = _stop_words(block.text)
    if length >= _SHORT and words and (not listed or stop >= _RUNNING_TEXT * words):
        return True if length >= _LONG or linked <= _SOME_LINKS else None
    return None


def inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the nearest decided label, or are content where no block is."""
    if True not in labels:
        return [label is None for label in labels]
    far = len(labels) + 1

    def distances(order: range, label: bool) -> list[int]:
        out, distance = [far] * len(labels), far
        for i in order:
            distance = 0 if labels[i] is label else min(far, distance + 1)
            out[i] = distance
        return out

    ahead, back = range(len(labels)), range(len(labels) - 1, -1, -1)
    content = map(min, distances(ahead, True), distances(back, True))
    other = map(min, distances(ahead, False), distances(back, False))
    return [yes <= no if label is None else label for label, yes, no in zip(labels, content, other)]


def main_text_of(page: str) -> str:
    found = list(blocks_of(page))
    listed = in_listed_language(found)
    judged = [(b, decided(b, listed)) for b in found]
    outside = [x for x in judged if not x[0].wrappers]
    if not any(b.in_article or label for b, label in outside):
        least = min((b.wrappers for b, label in judged if label), default=0)
        outside = [x for x in judged if x[0].wrappers <= least]
    if any(b.in_article and label for b, label in outside):
        outside = [x for x in outside if x[0].in_article]
    kept = [b for (b, _), stays in zip(outside, inherit([label for _, label in outside])) if stays]
    if any(b.in_article for b in kept):
        kept = [b for b in kept if b.in_article]
    return "\n".join(b.text for b in kept)


def main_text(page: Column) -> Column:
    """Each page's content blocks, one a line; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in in_slices(batches):
            yield pa.array([main_text_of(p.as_py() or "") for p in pages], pa.string())

    return extract(page)
