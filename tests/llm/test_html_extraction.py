"""Tests for main text extraction on synthetic HTML pages."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelstar.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tests.building import make_df, collect_sorted
from tests.llm.corpus import prose

TEXTS = [" ".join(prose(seed, 40).split()) for seed in range(6)]
ARTICLE_TEXT = " ".join(TEXTS[:4])
PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in TEXTS[:4])
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{text}</p><p>{text}</p></div>" for text in TEXTS[4:] * 4
)
TAG_SOUP_FRAGMENTS = "<p> </p> <a\thref=x> </a> <li> <td> </div> <div> <![ <!-- &# x <nav> <h1> <br/> <".split()

LAYOUTS = {
    "semantic": f"<header><h1>S</header><nav>{NAV_LINKS_HTML}</nav><article>{PARAGRAPHS_HTML}</article><aside>{TEXTS[4]}</aside>",
    "unnamed boxes": f"<div>{NAV_LINKS_HTML}</div><div>{TEXTS[4]}</div><div>{PARAGRAPHS_HTML}</div><div>All rights kept</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{'<br><br>'.join(TEXTS[:4])}<td>Buy now</table>",
    "longer comments": f'<div>{PARAGRAPHS_HTML}</div><div id="readerComments">{COMMENTS_HTML}</div>',
    "unmarked comments": f"<article>{PARAGRAPHS_HTML}</article>{NAV_LINKS_HTML}<section>{COMMENTS_HTML}</section>",
    "misleading names": f'<form><div class="has-sidebar x1ad">{PARAGRAPHS_HTML}</div></form>',
    "wrappers": f'<form><div class="sidebar-left"><main>{PARAGRAPHS_HTML}</main><div class="sidebar">x</div></div></form>',
    "furniture inside": f'<div><div class="ad">Buy</div>{PARAGRAPHS_HTML}{NAV_LINKS_HTML}<form>Mail</form><p hidden>x</p></div>',
    "two regions": f"{NAV_LINKS_HTML}<div><p>{TEXTS[0]}<p>{TEXTS[1]}</div>{NAV_LINKS_HTML}<div><p>{TEXTS[2]}<p>{TEXTS[3]}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>x="</p>"</script></head>'
    assert main_text(f"{head}<body><!-- note -->{LAYOUTS[layout]}") == ARTICLE_TEXT


@pytest.mark.parametrize("repeats", [3, 30])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{lead}<section>{long}</section><section>{short}</section>{closing}</main>",
        "{links}<main>{lead}<section>{long}</section><aside>{short}</aside><section>{short}</section>{closing}</main>",
        '{links}<div>{lead}<div>{long}</div><div>{short}</div>{closing}<p class="ad">Buy</div><p>All rights kept',
    ],
)
def test_preserves_sections_of_uneven_length_without_article_tag(layout, repeats):
    lead = f"<p>{TEXTS[4]}</p>"
    closing = f"<p>{TEXTS[5]}</p>"
    parts = {
        "lead": lead,
        "long": PARAGRAPHS_HTML * repeats,
        "short": closing + lead,
        "closing": closing,
    }
    expected = [TEXTS[4], *[ARTICLE_TEXT] * repeats, TEXTS[5], TEXTS[4], TEXTS[5]]
    assert main_text(layout.format(links=NAV_LINKS_HTML, **parts)) == " ".join(expected)


def test_teaser_article_does_not_replace_main_text():
    page = f"{NAV_LINKS_HTML}<div>{PARAGRAPHS_HTML * 3}</div><article><p>{TEXTS[4]}</article>"
    assert main_text(page).startswith(" ".join([ARTICLE_TEXT] * 3))


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><header><h1>A &amp; B</h1></header><p><b>un<i>bro</i>ken<br>line<p> x&#233;\n\t&lt;p&gt; <p>."
    page += '<p>See <a href="/">this</a>.</article><footer>&copy;'
    assert main_text(page) == "A & B unbroken line xé <p> . See this."


def test_composite_density_matches_formula_and_decreases_with_links():
    base = math.log(100 / 80 * 20 + 0.1 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(
        25 * math.log(10) / math.log(base)
    )
    assert composite_density(100, 4, 0, 0, 0.1) > composite_density(100, 4, 20, 2, 0.1)
    assert (
        composite_density(100, 4, 100, 4, 0.1) == composite_density(0, 0, 0, 0, 0) == 0
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<div>" * 5000 + "😀"
    long_html = "<p>word</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_html),
        (4, "u", long_html),
        (None, "u", "bare"),
        (None, "u", "bare"),
    ]
    pages_df = make_df(
        spark, "page_id bigint, url string, html string", rows
    ).withColumn("text", F.lit(1))
    assert collect_sorted(extract_main_text(pages_df)) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "😀", 1),
        (4, "u", " ".join(["word"] * 20_000), 99_999),
        *[(None, "u", "bare", 4)] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
