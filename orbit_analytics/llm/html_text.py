"""The main text of web pages, found by two passes over their blocks.

The first pass decides blocks by length, link density and stop-word density,
and by what the page says of itself: navigation, footers, forms, adverts and
comments are marked by their elements or class names, and an article by its
own.  Short blocks that say too little stay open; the second pass gives them
the label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.batches import text_slices, tidy

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which with you "
    "aber als auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nicht noch oder sich "
    "sie sind so um und von war werden wie wir zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui "
    "sa se son sont sur un une vous "
    "al como con del el ella es esta este ha la las lo los más no para pero por que se si sin su sus una y ya".split())

#: The attributes of a tag.  They end before the next "<" outside quotes, so a tag that is never closed is given up there.
REST = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{REST}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title|button)\b{REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)\b(?P<rest>{REST})>"
    r"|<[!?/][^<>]*+>", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav footer aside form head menu dialog".split())
#: Elements whose end tag may be missing: the tags that end them, and the elements that may hold others of their kind.
OPEN_ENDED = {
    "p": (frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
                    "h3 h4 h5 h6 header hr li main menu nav ol p pre section table td th tr ul".split()), frozenset()),
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (frozenset("td th tr tbody thead tfoot".split()), frozenset(("table",))),
    "th": (frozenset("td th tr tbody thead tfoot".split()), frozenset(("table",))),
    "tr": (frozenset("tr tbody thead tfoot".split()), frozenset(("table",))),
}
#: Words for parts that are no article text, and words that may stand beside them in a name, as in "comment-list".
PARTS = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|"
         r"nav|navbar|navigation|newsletter|notices?|popup|promo[a-z]*|related|replies|respond|share|sharing|sidebar|site-header|social|"
         r"sponsor[a-z]*|subscribe|widgets?)")
BESIDE = (r"(?:area|articles|bar|block|body|bottom|box|buttons?|entry|form|header|icons?|items?|links?|list|main|message|meta|next|page|posts?|"
          r"previous|primary|recent|reply|secondary|section|site|slot|text|title|top|unit|wp|[0-9][0-9a-z]*)")
#: Whole class names, ids and roles of such parts; a wrapper named "content-sidebar-wrap" is none.
MARKED = re.compile(
    rf"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"(?:[^\"]*\s)?|'(?:[^']*\s)?|)"
    rf"(?:{BESIDE}[-_]+)*{PARTS}(?:[-_]+(?:{BESIDE}|{PARTS}))*(?=[\s\"']|/?\Z)", re.I)


class Block(NamedTuple):
    text: str
    link_chars: int
    marked: bool
    article: bool
    inner: bool  # in an article that stands in a marked part


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with white space as single spaces; empty ones are left out."""
    found: list[Block] = []
    parts: list[str] = []
    links = link_chars = 0
    opened: list[str] = []  # open elements that hold article text
    region, depth = None, 0  # the outermost element that marks boilerplate, and how often it is open
    inner, outer = 0, (None, 0)  # open articles in a marked part, and that part

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, link_chars, region is not None, bool(opened), inner > 0))
        parts.clear()
        link_chars = 0

    at = 0
    for token in TOKENS.finditer(page):
        text = page[at:token.start()]
        parts.append(text)
        link_chars += len(text.strip()) if links else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            elif tag == "br":
                parts.append(" ")
            if region or token["close"] or not MARKED.search(token["rest"]):
                if tag != region:
                    continue
        elif not tag:
            continue
        end_block()
        links = 0 if tag != "a" else links
        if region in OPEN_ENDED:
            ends, holders = OPEN_ENDED[region]
            if tag in holders:
                depth += -1 if token["close"] else 1
            if not depth or depth == 1 and tag in ends:
                region = None
            elif tag == region:
                continue
        if token["close"]:
            if tag == region:
                depth -= 1
                region = region if depth else None
            elif tag == "article" and inner:
                inner -= 1
                region, depth = (region, depth) if inner else outer
            elif tag in opened:
                while opened.pop() != tag:
                    pass
        elif tag in VOID:
            continue
        elif tag == region:
            depth += 1
        elif tag == "body":
            region, inner = None, 0
        elif tag in ARTICLE and (region or not MARKED.search(token["rest"])):
            marked = region not in (None, "head", "header", "nav") and (tag in opened or MARKED.search(token["rest"]))
            if tag == "article" and inner:
                inner += 1
            elif marked:  # a comment, say; it counts only so that its end tag is not taken for another's
                opened += [tag] if opened else []
            elif tag == "article" and region not in (None, "head", "header", "nav"):
                region, inner, outer = None, 1, (region, depth)
            else:
                opened.append(tag)
                region, inner = None, 0
        elif region is None and (tag in BOILERPLATE or tag == "header" and not opened and not inner or MARKED.search(token["rest"])):
            region, depth = tag, 1
    parts.append(page[at:])
    end_block()
    return found


def main_blocks(found: list[Block], short: int = 70, link_share: float = 0.33, stop_share: float = 0.1) -> list[str]:
    """The texts of the blocks that belong to the article.

    An article in a marked part may be a comment or a teaser, so it counts only
    on pages without a long text in an article of their own.
    """
    own = any(b.article and not b.marked and not b.inner and len(b.text) >= short for b in found)
    found = [b._replace(marked=b.marked or b.inner and own) for b in found]
    marks_article = any(b.article and not b.marked for b in found)
    labels: list[bool | None] = []

    def stops(text: str) -> float:
        words = [word.strip(".,;:!?()\"'*#$%&").lower() for word in text.split()]
        return sum(word in STOP_WORDS for word in words) / len(words)

    judged = [b.text for b in found if not b.marked and len(b.text) >= short
              and (b.article if marks_article else b.link_chars <= link_share * len(b.text))]
    # Where the text as a whole has few of the listed words, it is in another language and they tell nothing.
    listed = sum(len(text) * stops(text) for text in judged) >= stop_share * sum(map(len, judged))
    for block in found:
        linked = block.link_chars > link_share * len(block.text)
        if block.marked or not block.article and (marks_article or linked):
            labels.append(False)
        elif len(block.text) < short:
            labels.append(None)
        else:  # an article's own text is kept, but where it is mostly a link it must read like a sentence
            labels.append(marks_article and not linked or not listed or stops(block.text) >= stop_share)
    # Blocks outside a marked article are decided, so they don't speak for short blocks inside it.
    votes = [None if marks_article and not block.article or block.marked else label for block, label in zip(found, labels)]

    def nearest(order: Iterator[int]) -> dict[int, tuple[int, bool]]:
        last, near = None, {}
        for i in order:
            last = (i, votes[i]) if votes[i] is not None else last
            if last:
                near[i] = last
        return near

    before, after = nearest(iter(range(len(found)))), nearest(iter(range(len(found) - 1, -1, -1)))
    kept = []
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is None:
            sides = [side[i] for side in (after, before) if i in side]
            # The nearer neighbour decides; of two as near the following one, as a headline goes with its text.
            label = min(sides, key=lambda s: abs(s[0] - i))[1] if sides else marks_article
        if label:
            kept.append(block.text)
    return kept


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its length ``n_chars``.

    Blocks are joined by two line feeds.  A null or empty page, or one without
    an article, has an empty text.  Repeated rows are extracted row by row; other
    columns are ignored; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            texts = ["\n\n".join(main_blocks(blocks(page or ""))) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(tidy(extract), "page_id long, url string, text string, n_chars long")
