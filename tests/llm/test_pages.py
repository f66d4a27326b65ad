"""Archives, main text and site lines of small pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import time

import pytest

from orbit_analytics.llm.folders import new_folder
from orbit_analytics.llm.html_text import blocks, extract_text, main_blocks
from orbit_analytics.llm.line_dedup import drop_site_lines
from orbit_analytics.llm.warc import read_archives, record_bytes, salvage, write_archives

PAGE = "page_id long, url string, html string"
LONG = "This is the text of the article and it is long enough to be decided on its own, with words that are in all texts."


def test_archives_round_trip(spark):
    same = "<p>é" + "x" * 100
    pages = [(3, "http://a/1", same), (1, "http://a/2", same), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", same), (6, "a b\r\nc", "y\r\n\r\nWARC/1.0" * 20)]
    folder = new_folder(spark, "archives")
    rows = read_archives(write_archives(spark.createDataFrame(pages, PAGE).repartition(2), folder), folder).collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest, row.gap) == (len(data), hashlib.sha256(data).hexdigest(), None)
        revisit = html == same and page_id != 1
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)
    assert read_archives(write_archives(spark.createDataFrame([], PAGE), folder), folder).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_later_records(packed):
    pack = gzip.compress if packed else bytes
    units = [pack(record_bytes(i, "u", b"page %d" % i * 50, hashlib.sha256(b"page %d" % i * 50).hexdigest(), None)) for i in range(6)]
    # Deliberately damaged: record 1 has a changed byte, record 3 is cut off, and bytes were lost in front.
    units[1] = units[1][:-30] + bytes([units[1][-30] ^ 255]) + units[1][-29:]
    units[3] = units[3][:-25]
    data = b"junk" + b"".join(units)
    found = list(salvage(memoryview(data)))
    assert [r["page_id"] for _, _, records, _ in found for r in records] == [0, 2, 4, 5]
    gaps = [(offset, size) for offset, size, _, gap in found if gap]
    starts = [4 + sum(map(len, units[:i])) for i in range(6)]
    assert gaps == [(0, 4), (starts[1], len(units[1])), (starts[3], len(units[3]))]
    assert sum(size for _, size, _, _ in found) == len(data)
    assert list(salvage(memoryview(b""))) == []


def text(page):
    return main_blocks(blocks(page))


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><p>Site name</p></header><nav><ul><li><a href="/a">{LONG}</a></li></ul></nav><!-- <p>no</p> --><div class="ad">{LONG}</div>
    <div class="cookie-notice"><div>{LONG}</div>We use cookies</div><article><h1>Head &amp; <i>line</i></h1><p>{LONG}<p>a &lt;b&gt;<br>c
    &nbsp; d</p><aside>{LONG}</aside><p>Short.</p><section class="comments"><p>{LONG}</p></section></article>
    <form><p>{LONG}</p></form><footer>&copy; {LONG}</footer></body></html>"""
    assert text(page) == ["Head & line", LONG, "a <b> c d", "Short."]


def test_pages_without_a_marked_article():
    page = f"<body><div><a href=x>Home</a> <a href=y>News</a></div><h1>Title</h1><div>{LONG}</div><p>Yes.</p><div>{LONG}</div><p><a href=z>{LONG}</a></p></body>"
    assert text(page) == ["Title", LONG, "Yes.", LONG]
    assert text("<article><h1>A</h1><p>B") == ["A", "B"]
    assert text("") == text("<p></p>") == text("<nav>" + LONG) == []


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article><p>{0}</p></article></div>",
    "<div class='has-sidebar'><div>{0}</div></div>",
    "<div class='sidebar'><article><p>{0}</p></article><p>{1}</p></div>",
    "<div id=widget><main><p>{0}</p></main></div>",
    "<main><h1>{0}</h1><article class=ad><p>{1}</p></article></main>",
    "<main><div class=comments><article class=comment>{1}</article></div><p>{0}</p></main>",
    "<article><p>{0}</p></article><div class=related><article><p>{1}</p></article></div>",
    "<article><p>{0}</p><div class='post comment-list'><article><p>{1}</p></article></div></article>",
    "<p class=ad>{1}<p>{0}<p class=ad>{1}",
    "<div><p class=ad>{1}</div><div>{0}</div>",
    "<ul><li class=ad>{1}<ul><li>{1}<li>{1}</ul><li>{0}</ul>",
    "<ul><li class=ad>{1}</ul><div>{0}</div>",
    "<table><tr><td class=menu>{1}<td>{0}</table>",
])
def test_marked_parts_end_where_the_article_begins(page):
    assert text(page.format(LONG, LONG.replace("article", "advert"))) == [LONG]


@pytest.mark.parametrize("words", ["Корабли стояли у берега, пока шёл сильный дождь. ", "船停在岸边，雨下得很大，人们都在等待。", "Laivat seisoivat rannassa, kunnes sade lakkasi. "])
def test_pages_in_languages_without_listed_stop_words(words):
    long = (words * 9).strip()
    assert text(f"<body><div><a href=x>{long}</a></div><div>{long}</div><div>{long}</div><div class=ad>{long}</div></body>") == [long, long]
    assert text(f"<div>{long * 5}</div><div>{LONG}</div>") == [long * 5, LONG]
    assert text(f"<div>{LONG * 9}</div><div>{long[:80]}</div>") == [LONG * 9]


def test_an_svg_without_content_hides_no_text():
    page = "<p>one <svg width='1>0' href=\"#a\"/>two</p><p>three<svg><path d='M0'/><text>no</text></svg></p><p>four <svg/> five</p>"
    assert [block.text for block in blocks(page)] == ["one two", "three", "four five"]


@pytest.mark.parametrize("unit", ["<a href=x ", "</x ", "<svg a ", "<p class='a b ", "<a \"", "<!x "])
def test_unclosed_tags_take_no_longer_than_others(unit):
    """A megabyte of deliberately broken markup."""
    began = time.process_time()
    blocks(unit * (1_000_000 // len(unit)))
    assert time.process_time() - began < 2


def test_linked_text_in_an_article_stays():
    linked = "This whole paragraph of the article is a link, and it is as much a part of the text as the others are."
    menu = "Windows Linux Android Firmware Drivers Manuals Downloads Archive Forum Wiki Tickets Releases"
    own = "The article has a paragraph of its own that is long enough to be told from a menu and has no link in it."
    page = f"<article><p>{own}</p><p><a href=x>{linked}</a></p><p><a href=y>Short link</a></p><p>{own}</p><p><a href=z>{menu}</a></p></article>"
    assert main_blocks(blocks(page)) == [own, linked, "Short link", own]


def test_extract_rows(spark):
    pages = spark.createDataFrame([(1, "u", f"<article><p>{LONG}</p></article>"), (2, None, None), (2, None, None)], PAGE)
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()) == [(1, LONG, len(LONG)), (2, "", 0), (2, "", 0)]


def test_site_lines_are_dropped(spark):
    page = lambda i: f"<p>Menu</p><p>Menu</p><p>Text {i}</p><p>{'Rare' if i < 3 else i}</p>"
    rows = [(i, f"https://Site.org:80/{i}", page(i)) for i in range(20)] + [(90, "https://b.org", page(0)), (91, None, page(1)), (92, "http://site.org", None)]
    found = {r.page_id: r for r in drop_site_lines(spark.createDataFrame(rows, PAGE)).collect()}
    assert found[0].text == "Text 0\nRare" and (found[0].n_lines, found[0].n_dropped) == (4, 2)
    assert found[90].n_dropped == found[91].n_dropped == 0 and found[91].host is None
    assert (found[92].text, found[92].n_lines) == ("", 0)
