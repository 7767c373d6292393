"""Tests for main-text extraction from HTML. All pages are synthetic."""

import re
from html import unescape
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.corpus import read_table
from matchmart.llm.html_extraction import (
    LINK_WORD,
    WORD,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_marked_pages,
    main_text,
)
from tests.llm.corpora import (
    pages,
    generate_words,
    read_table_rows,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, create_df_from_tuples

STORY, MORE, CHATTER = (text(generate_words(seed, 40)) for seed in range(3))
LINKS = "".join(
    f'<div><a href="/{word}">{word}</a></div>' for word in generate_words(3, 6)
)

LAYOUTS = {
    "semantic elements": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
        f"</header><p>{STORY}</p><footer>Filed</footer></article><div>{CHATTER * 5}</div></main>"
        f"<aside><article>{MORE}</article></aside><footer>{CHATTER}</footer>",
        f"Title {STORY}",
    ),
    "furniture inside the article": (
        f'<article><h1>Title</h1><div class="share-bar">{LINKS}</div><p>{STORY}<p class="ad">Buy'
        f"<p>{MORE}<form><label>Mail<input></form><span hidden>x</span><p>End.</p>"
        f'<section id="userComments">{CHATTER}</section><article>{CHATTER}</article></article>',
        f"Title {STORY} {MORE} End.",
    ),
    "named divisions": (
        f'<div id="header">Site</div><div class="cookie-notice">{CHATTER}</div><div class="page '
        f'has-sidebar"><div class="post"><h1>A title</h1><p>{STORY}</p><p>End.</p></div>'
        f"<div class=sidebar>{CHATTER}</div></div><div class='comments'>{CHATTER * 5}</div>",
        f"A title {STORY} End.",
    ),
    "nameless divisions": (
        f"<div>Site</div><div>{LINKS}</div><div><p>{STORY}</p><p>See <a href=x>this</a> {MORE}</p>"
        f"</div><div>{LINKS}</div><div>Made by us</div>",
        f"{STORY} See this {MORE}",
    ),
    "a table": (
        f"<table><tr><td>{LINKS}<td class=menu>{CHATTER}<td>{STORY}<br><br>{MORE}</table>",
        f"{STORY} {MORE}",
    ),
    "a form around everything": (
        f"<form><nav>{LINKS}</nav><h1>A title</h1><p>{STORY}</p></form>",
        f"A title {STORY}",
    ),
    "scripts, styles and comments": (
        "<title>No</title><article>a<script>if (1 < 2) x = '</p>no'</SCRIPT> b<!-- <p>no -->"
        '<style>p > b {}</style> <img alt="1 > 0">c</article><script>never closed',
        "a b c",
    ),
    "references and white space": (
        "<article><p> 1 &lt;b&gt;\n\t2 &amp;amp; &#233;&#x1F600;</p>un<b>bro</b>ken<li>3 < 4",
        "1 <b> 2 &amp; é😀 unbroken 3 < 4",
    ),
    "an article with a misleading class": (
        f'<article class="comments-open"><h1>Title</h1>Short.</article><aside>{CHATTER}</aside>',
        "Title Short.",
    ),
    "endless references": (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};&#0;", "A\ufffd\ufffd"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
}


@pytest.fixture(scope="module")
def weights(spark, sample_folder):
    return fit_weights(label_marked_pages(read_table(spark, sample_folder, "pages")))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    )
    assert sum(scores[find_max_subarray(scores)]) == max([0, *sums])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(weights, layout):
    html, expected = LAYOUTS[layout]
    assert main_text(html, weights) == main_text(html, {}) == expected


def test_only_word_tokens_have_positive_weights(weights):
    assert weights
    assert all(
        (weight > 0) == (kind in (WORD, LINK_WORD))
        for (_, kind), weight in weights.items()
    )


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_labelled_page(seed: int) -> tuple[str, int, int]:
        prefix, suffix = (f"<p>{word}</p>" * 8 for word in ("before", "after"))
        content = "".join(f"<div>{word}</div>" for word in generate_words(seed, 10))
        return prefix + content + suffix, len(prefix), len(prefix + content)

    schema_ddl = "html string, content_start long, content_end long"
    learned_weights = fit_weights(
        create_df_from_tuples(
            spark, schema_ddl, [*map(make_labelled_page, range(30)), (None, None, None)]
        )
    )
    assert (
        main_text(make_labelled_page(99)[0], learned_weights)
        == text(generate_words(99, 10))
        != main_text(make_labelled_page(99)[0], {})
    )


def extract_article_text(html: str) -> str:
    article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_query_extracts_all_articles_without_shuffle(spark, sample_folder):
    rows = read_table_rows(sample_folder, "pages", "page_id", "url", "html")
    articles = [
        (page_id, url, extract_article_text(html)) for page_id, url, html in rows
    ]
    result_df = queries.html_extraction(spark, sample_folder)
    assert to_multiset(result_df) == to_multiset(
        (*row, len(row[2])) for row in articles
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_extracts_unseen_pages_without_article_tags(weights, large_folder):
    html_pages = [html for (html,) in read_table_rows(large_folder, "pages", "html")]
    is_correct = [
        main_text(html.replace("article>", "div>"), weights)
        == extract_article_text(html)
        for html in html_pages
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<div><b>é" * 50_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
        (4, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [*rows, (5, "u", "<a b='" * 50_000)])
    )
    result_df = extract_main_text(pages_df, fit_weights(label_marked_pages(pages_df)))
    assert to_multiset(result_df, "page_id", "url", "n_chars") == to_multiset(
        [
            (1, None, 0),
            (None, "u", 0),
            (3, "u", 1),
            (3, "u", 1),
            (4, "u", 99_999),
            (5, "u", 0),
        ]
    )


def test_empty_input_returns_no_weights_or_rows(spark):
    assert fit_weights(label_marked_pages(pages(spark, []))) == {}
    assert extract_main_text(pages(spark, []), {}).count() == 0
