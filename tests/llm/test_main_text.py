"""Tests for main text extraction on synthetic HTML pages."""

import html
import re

import pytest

from hailway.llm.main_text import extract_main_text, main_text
from hailway.llm.queries import page_texts, read_table
from tests.llm.corpus import make_df, random_text, with_conflicting_columns
from tests.llm.test_warc import PAGES_SCHEMA

ONE, TWO, THREE, ASIDE = (
    f"{random_text(seed, 30)}, {random_text(seed + 10, 25)}. {random_text(seed + 20, 12)}."
    for seed in range(4)
)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
STORY = (
    f"<p>{ONE}</p><h2>Part two</h2><p>{TWO}<ul><li>first<li>second</ul><p>{THREE}</p>"
)
TEXT = f"Title {ONE} Part two {TWO} first second {THREE}"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>
        <p>By someone</p></header>{STORY}<aside>{ASIDE}</aside><footer>Filed under news.</footer></article>
        <section id="comments"><article><p>{ASIDE * 9}</p></article></section></main><footer>{ASIDE}</footer>""",
    "named divisions": f"""<div class="page with-sidebar"><div class="cookieNotice">{ASIDE}</div>
        <div class="post"><h1>Title</h1><div class="body">{STORY}<div class="ad-slot">{ASIDE}</div></div></div>
        <div class="sidebar"><p>{ASIDE}</p></div><form><label>Your name:</label><button>Send</button></form></div>""",
    "meaningless names": f"""<div class="q"><div>{MENU}</div><p>We use cookies, sorry.</p></div>
        <div class="r"><div class="s"><h1>Title</h1>{STORY}<div class="t">{MENU}</div></div>
        <div class="u"><p>Buy now, save more!</p><p>Only today.</p></div></div><div>All rights reserved.</div>""",
    "unnamed comments": f"""<div class="a"><div class="entry-header"><h1>Title</h1></div><div>{STORY}</div></div>
        <div class="b"><h3>Four replies</h3>{f"<div><b>Someone</b><p>{ASIDE} {ASIDE}</p></div>" * 4}</div>""",
    "tables": f"""<form><table><tr><td>{MENU}<td class=x><h1>Title</h1>{ONE}<br>Part two<br>{TWO} first second {THREE}
        <tr><td>Contact us.</table></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain  text", "plain text"),
        ("<p>a<b>b</b>c <i>d</i><br>e\n\t f</p><P>g", "abc d e f g"),
        (
            "<p>1 &lt; 2 &amp;amp; 3 < 4 &#x1F600;&eacute;&nbsp;x",
            "1 < 2 &amp; 3 < 4 😀é\u00a0x",
        ),
        (
            "<p title='a > b'>x<!-- <p>no --><script>if (a<b) '</p>'</script><style>p{}</STYLE>y",
            "xy",
        ),
        (
            "<p>see <svg><text>icon</text></svg><a href=x>it</a> here, <select><option>1</select>now",
            "see it here, now",
        ),
        (
            "<p>shown</p><p hidden>not</p><p style='display: none'>not</p></div></p>",
            "shown",
        ),
        (
            "<div class=ad>Long advert, really.</div><article></article><footer>The end.</footer>",
            "",
        ),
        (
            "<div>Somewhat longer text, elsewhere.</div><article><p>Short</article>",
            "Short",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>x &#" + "9" * 5000 + ";", "x \ufffd"),
    ],
)
def test_extracts_text_from_markup(markup, text):
    assert main_text(markup) == text


@pytest.mark.parametrize(
    "hostile", ["<div>", "</p>", "<a b='", "<!--", "<", "<p a=b", "<li><ul>"]
)
def test_pathological_markup_parses_in_linear_time(hostile):
    assert main_text("<p>Text." + hostile * 100_000).startswith("Text.")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = random_text(0, 300_000)
    pages = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", f"<p>{long_text}"),
        (3, "u", "<p>twice"),
        (3, "u", "<p>twice"),
    ]
    result = extract_main_text(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA), "text")
    )
    assert [row.text for row in result.collect()] == [
        "",
        "",
        long_text,
        "twice",
        "twice",
    ]
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_page_texts_match_dataset_articles(spark, medium):
    pages = read_table(spark, medium.folder, "pages").collect()
    articles = {
        page.page_id: re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        for page in pages
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())
        for page_id, body in articles.items()
    }
    actual = page_texts(spark, medium.folder).collect()
    assert {row.page_id: row[2:] for row in actual} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
