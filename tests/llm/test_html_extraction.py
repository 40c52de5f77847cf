"""Test main-text extraction on pages with known article text. All pages are synthetic."""

import html
import math
import random
import re

import pytest

from tests.llm import corpora
from varloom.llm import queries
from varloom.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from varloom.sources.tables import read_table

LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header><section>{first}</section><aside>{long}</aside>
        <section>{rest}</section><footer>{short}</footer></article>
        <section id="comments"><article><p>{long}</p><p>{long}</p></article></section></main>
        <form><label>{short}</label><input><button>Go</button></form><footer>{long}</footer>""",
    "classes": """<div class="page has-sidebar"><div class="top-menu">{menu}</div>
        <div class='cookie-notice'>{long}</div><div class=story><h1>{title}</h1>{first}
        <div class="ad">{short}</div>{rest}</div>
        <div id="sidebar"><p>{short}</p>{menu}</div></div>""",
    "unlabelled": """<div class=a1>{menu}</div><div class=a2>{short} <a href=/ok>OK</a></div>
        <div class=a3><div class=a4><h1>{title}</h1>{first}{rest}</div>
        <div class=a5><h3>{short}</h3>{menu}</div></div><div class=a6>{short}{menu}</div>""",
    "split": """<div>{menu}</div><div><h1>{title}</h1><div class=part>{first}</div>
        <div><a href=/buy>{short}</a></div><div class=part>{rest}</div></div><div>{menu}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{menu}
        <tr><td><a href=/about>{short}</a></table>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    rng = random.Random(12)

    def random_text(min_words, max_words):
        return " ".join(corpora.random_words(rng, rng.randint(min_words, max_words)))

    for _ in range(200):
        title, *blocks = [
            random_text(3, 9),
            *(random_text(20, 120) for _ in range(rng.randint(2, 9))),
        ]
        first, *rest = [
            "<p>{} <a href='/x'>{}</a> {}</p>".format(*b.split(" ", 2)) for b in blocks
        ]
        menu = "".join(
            f'<li><a href="/{word}">{word}</a>' for word in corpora.random_words(rng, 7)
        )
        body = LAYOUTS[layout].format(
            title=title,
            first=first,
            rest="\n".join(rest),
            menu=f"<ul>{menu}</ul>",
            short=random_text(2, 7),
            long=random_text(20, 40),
        )
        page = f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"
        assert extract_page_text(page) == "\n\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text\n", "plain text"),
        ("<p>a &amp;amp; b&nbsp;&#233; &lt;i&gt; 1 < 2", "a &amp; b é <i> 1 < 2"),
        (
            "<P>un<B>bro</b>ken<br>line<p title='>'>next<!-- <p>no -->",
            "unbroken line\n\nnext",
        ),
        (
            "<script>var t = '</p>';</script><style>p {}</style><p>kept<script>open",
            "kept",
        ),
        (
            "<p>shown</p><p hidden>no</p><p style='display: none'>no</p></div></b>",
            "shown",
        ),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        (
            "<div class=ad>a far longer advert than that</div><article><p>Hi</article>",
            "Hi",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_composite_density_matches_known_values():
    log_base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(10, log_base)
    )
    assert composite_density(100, 4, 100, 4, 0.25) == 0


def test_extracts_article_from_each_sample_page(spark, large_tables):
    pages = dict(
        read_table(spark, large_tables, "pages").select("page_id", "html").collect()
    )
    extracted = queries.html_extraction(spark, large_tables).collect()
    assert len(extracted) == len(pages)
    for row in extracted:
        article = re.search("(?s)<article>(.*)</article>", pages[row.page_id])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p><b>word " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, nested_html),
        (4, long_html),
        *[(5, "<p>twice")] * 2,
        (None, "<<"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr(
        "*", "0 AS text"
    )
    actual = extract_main_text(corpora.with_conflicting_columns(pages_df)).collect()
    expected = ["", "", "deep", "\n\n".join(["word"] * 50_000), "twice", "twice", "<<"]
    assert [
        row.text for row in actual
    ] == expected and corpora.preserves_conflicting_columns(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []
