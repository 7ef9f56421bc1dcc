"""Tests for HTML main-content extraction. All pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    extract_content_blocks,
    fit_block_weights,
    extract_main_text,
)
from starsift.llm.min_cut import solve_min_cut
from tests.support import values

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the eastern wall, the council said."
SECOND = "Ferries will return to their usual timetable in May, although the night crossing stays suspended."
READER_COMMENT = "I have taken this ferry for twenty years and I must say that it has never once been on time, not ever."
ARTICLE_HTML = f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}<p>At last.<p>{SECOND}</p>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h2>The Daily Example</h2></header><nav>{MENU_HTML}</nav>
        <div class="cookie-notice">{READER_COMMENT}</div><main><article>{ARTICLE_HTML}<div class="ad">{READER_COMMENT}</div>
        <section id="comments"><article><p>{READER_COMMENT}<p>{READER_COMMENT}<p>{READER_COMMENT}</article></section></article></main>
        <aside><p>{READER_COMMENT}</aside><form><label>Your address</label><button>Send</button></form><footer>{READER_COMMENT}""",
    "named boxes": f"""<body class="sidebar-left"><div id="topNav">{MENU_HTML}</div><div class="content-sidebar-wrap">
        <div class="post tag-social">{ARTICLE_HTML}</div><div class="sidebar"><p>{READER_COMMENT}</div></div><div>{READER_COMMENT}</div>""",
    "bare boxes": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved 2025</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint and privacy</table>",
    "wrapped in a form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "article header": f"""<article><header><h1>Harbour news</h1><div>3 min read</div></header>
        <p>{FIRST_PARAGRAPH}<p>At last.<p>{SECOND}</p><div>{MENU_HTML}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == [
        "Harbour news",
        FIRST_PARAGRAPH,
        "At last.",
        SECOND,
    ]


def test_decodes_entities_collapses_whitespace_and_skips_hidden_content():
    page = """<article><p>Fish &amp;\n chips&nbsp;&lt;b&gt; &#233;<b>t</b>&eacute;<br>again<script>"</p>"</script>
        <span hidden>no</span><!-- <p>no --><![odd]> and<style>p {}</style> <i style="display: none">no</i>more"""
    assert extract_content_blocks(page) == ["Fish & chips <b> été again and more"]


def test_keeps_low_scoring_block_between_content_blocks():
    link = "<p><a href=/more>See more</a></p>"
    assert extract_content_blocks(f"<article>{link}</article>") == []
    assert extract_content_blocks(
        f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND}</p></article>"
    ) == [FIRST_PARAGRAPH, "See more", SECOND]


def test_returns_text_for_every_edge_case_page(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<nav>Home</nav></p></div><": "",
        "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: " ".join([FIRST_PARAGRAPH] * 20_000),
        f"<article>{FIRST_PARAGRAPH} &#{'9' * 5000};": f"{FIRST_PARAGRAPH} �",
    }
    pages_df = spark.createDataFrame(
        [(i, html, "x") for i, html in enumerate(expected_by_html)] * 2,
        ["n", "html", "rows"],
    )
    result_df = pages_df.select(
        "n", extract_main_text("html", fit_block_weights(pages_df))
    )
    assert values(result_df) == sorted([*enumerate(expected_by_html.values())] * 2)


def test_fits_weights_from_semantic_markup_and_returns_defaults_for_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(f"<nav>{MENU_HTML}</nav><article><p>Ok<p>So<p>Hm</article>",)] * 20,
        "html string",
    )
    assert fit_block_weights(pages_df)[0] > DEFAULT_WEIGHTS[0] + 0.5
    assert fit_block_weights(pages_df.limit(0)) == DEFAULT_WEIGHTS


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def compute_objective(labels):
        total_gain = sum(
            gain for gain, label in zip(gains, labels, strict=True) if label
        )
        return total_gain - sum(
            weight for left, right, weight in edges if labels[left] != labels[right]
        ), -sum(labels)

    assert compute_objective(solve_min_cut(gains, edges)) == max(
        map(compute_objective, product((False, True), repeat=7))
    )
