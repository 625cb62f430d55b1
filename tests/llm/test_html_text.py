"""Test main text extraction on synthetic pages with different markup styles."""

import html
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    generate_text,
)
from tests.llm.pages import generate_page
from tests.support import assert_same_rows
from tidyload.llm.html_text import extract_main_text, main_text

LINES = [
    f"{generate_text(15, n)}, {generate_text(15, -n)}, {generate_text(5, 9 * n)}."
    for n in range(1, 7)
]
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(8, "menu").split()
)
UNRELATED_TEXT = f"{generate_text(20, 'other')}, {generate_text(20, 'more')}."


def render_paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


ARTICLE = f"<h1>Title</h1>{render_paragraphs(LINES)}"
ARTICLE_PARTS = render_paragraphs(LINES[:5]), render_paragraphs(LINES[5:])
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>x</title><style>p {{}}</style>
        <script>var t = "</p><p>{UNRELATED_TEXT}";</script></head><body><header><h1>Site</h1>{UNRELATED_TEXT}</header>
        <nav><ul>{MENU}</ul></nav><main><article>{ARTICLE}<footer>{UNRELATED_TEXT}</footer></article>
        <section>{render_paragraphs([UNRELATED_TEXT] * 8)}</section></main><aside>{UNRELATED_TEXT}</aside>""",
    "named divisions": f"""<div id="siteHeader">{UNRELATED_TEXT}</div>
        <div class="cookie-notice">{UNRELATED_TEXT}</div>
        <div class="wrap has-sidebar"><div class="post">{ARTICLE}</div>
        <div class="sidebar">{render_paragraphs([UNRELATED_TEXT] * 9)}</div>
        <div id="comments">{render_paragraphs([UNRELATED_TEXT] * 40)}</div></div>""",
    "nameless divisions": f"""<div><ul>{MENU}</ul></div><div><p>{UNRELATED_TEXT}</p></div>
        <div>{ARTICLE}</div>
        <div>{f"<div><b>Ann</b><p>{UNRELATED_TEXT}</p></div>" * 6}</div><p>Copyright 2024</p>""",
    "furniture inside": f"""<article><header><h1>Title</h1></header>{ARTICLE_PARTS[0]}
        <div class="ad-slot">{UNRELATED_TEXT}</div><form><p>{UNRELATED_TEXT}<input><button>Go</button></form>
        <!-- {UNRELATED_TEXT} --><p hidden>{UNRELATED_TEXT}<p style="display: none">{UNRELATED_TEXT}</p>{ARTICLE_PARTS[1]}
        <ul>{MENU}</ul><section class="comments"><article>{UNRELATED_TEXT}</article></section></article>""",
    "split by an advert": f"""<div><h1>Title</h1><div class="c1"><div>{ARTICLE_PARTS[0]}</div></div>
        <div class="c2"><a href="/">{UNRELATED_TEXT}</a></div>
        <div class="c1"><div>{ARTICLE_PARTS[1]}</div></div>""",
    "sections": f"""<article><h1>Title</h1><section>{ARTICLE_PARTS[0]}</section>
        <div><section>{ARTICLE_PARTS[1]}</section></div></article>""",
    "lead beside the headline": f"""<div><h1>Title</h1>{render_paragraphs(LINES[:1])}</div>
        <div>{render_paragraphs(LINES[1:])}</div><div><p>{UNRELATED_TEXT}</p></div>""",
    "site name as first heading": f"""<div><h1>Site</h1><p>All the news.</p></div>
        <article><h2>Title</h2>{render_paragraphs(LINES)}</article>""",
    "table layout": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<tr><td>{UNRELATED_TEXT}</table>",
    "inside a form": f"<form><ul>{MENU}</ul><div class='right-sidebar'>{ARTICLE}</div></form>",
    "line breaks": f"<div><ul>{MENU}</ul></div><div>Title<br>{'<br><br>'.join(LINES)}</div>",
    "unclosed anchor": f"<ul>{MENU}</ul><a name='top'><div>{ARTICLE}</div>",
    "unclosed tags": f"<NAV>{MENU}</NAV><article><h1>Title</h1><p><b>{'<br><p><i>'.join(LINES)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ["Title", *LINES]


@pytest.mark.parametrize("n_paragraphs", [1, 2, 8])
@pytest.mark.parametrize("markup", ["tags", "names", "nothing"])
def test_extracts_short_and_long_articles_from_random_layouts(markup, n_paragraphs):
    pages = [generate_page(seed, markup, n_paragraphs) for seed in range(1000, 1100)]
    assert sum(main_text(page).split("\n") == lines for page, lines in pages) >= 98


def test_keeps_article_sections_with_headings_or_bylines():
    expected = "\n".join(f"Part\n{line}" for line in LINES)
    for template in (
        "<section><h1>Part</h1><p>{}</p></section>",
        "<div><b>Part</b><p>{}</p></div>",
    ):
        assert (
            main_text(f"<ul>{MENU}</ul><div>{''.join(map(template.format, LINES))}")
            == expected
        )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp; <a href='>'>d</a> </p>", "a bc d"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&copy; 1 < 2</p>",
            "<p> &amp; é😀© 1 < 2",
        ),
        (
            "<p>a</p><ul><li>b<li>c</ul><blockquote>d</blockquote>e<h2>f</h2>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<p>same</p><p>same</p><p><a href='/'>link</a></p>", "same\nsame\nlink"),
        (
            "<p class='x3ad9f'>a<noscript><p>b</p></noscript>c<div id='ad2'>d</div>",
            "ac",
        ),
        ("<pre>x <span class='comment'># y</span></pre>", "x # y"),
        (f"<![if x]><p>a&#{'9' * 5000};</p><![odd[", "a\ufffd"),
    ],
)
def test_handles_block_elements_and_html_entities(markup, text):
    assert main_text(f"<article>{markup}</article>") == text


def test_malformed_html_produces_normalized_lines():
    rng = random.Random(0)
    tags = "p li ul td tr div a b h1 br article form nav noscript script title button".split()
    tag_templates = [
        "<{}>",
        "</{}>",
        "<{}/>",
        "<{} class=ad>",
        "<{} href=x hidden>",
        "<{} href=x>",
    ]
    fragments = [template.format(tag) for tag in tags for template in tag_templates]
    fragments += [
        "some, words.",
        " \n",
        "<",
        "<!--",
        "-->",
        "<?",
        "<![",
        "&#xD800;",
        "&",
        "\x00",
    ] * 5
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=30)))
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


def test_handles_edge_case_pages(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    cases = [
        *[(None, ""), ("", ""), ("<", "<"), ("plain  text", "plain text"), ("", "")],
        (
            f"<ul>{MENU}</ul><footer>{UNRELATED_TEXT}</footer><div class='comment'>{UNRELATED_TEXT}</div>",
            "",
        ),
        ("<div><span>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
        (f"<p>{html.escape(long_text)}</p>", long_text),
        (f"<div>{render_paragraphs(LINES * 3000)}</div>", "\n".join(LINES * 3000)),
    ]
    pages_df = spark.createDataFrame([case[:1] for case in cases], "html string")
    assert_same_rows(extract_main_text(pages_df), cases)


def test_other_columns_pass_through(spark):
    pages_df = spark.createDataFrame([(None, "<p>a")], "page_id long, html string")
    assert_passes_columns_through(extract_main_text, pages_df, "text")
