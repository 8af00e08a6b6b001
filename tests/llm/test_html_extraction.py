"""All pages here are made up, and some are broken on purpose."""

import html
import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import queries
from tallyforge.llm.html_extraction import (
    TokenWeights,
    best_region,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
    extract_page_text,
)
from tallyforge.llm.tables import SCHEMAS, read_corpus_table
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import add_conflicting_columns, generate_text
from tests.support import assert_rows, data_dir, collect_sorted_tuples

FIRST, SECOND, NOISE = (generate_text(random.Random(seed), 4) for seed in range(3))
LINKS = "<ul>" + "<li><a href=/>Some page</a>" * 6 + "</ul>"
ADVERT = f"<div class=ad-slot>{NOISE}</div>"
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}{ADVERT}<p>Fish &amp;\n <b>ch</b>ips&#33;</p><p>{SECOND}</p>"
LAYOUTS = [
    f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><p>{NOISE}</p><footer>{NOISE}</footer>",
    f"<body class=sidebar-left><div id=cookieNotice>{NOISE}</div><main>{ARTICLE_HTML}<aside>{LINKS}{NOISE}</aside></main>",
    f"<article class=tag-social>{ARTICLE_HTML}<form>{NOISE}</form><article>{NOISE}</article><ol class=comments><li>{NOISE}",
    f"<title>Site</title><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div id=comments><p>{NOISE}</div><div>{LINKS}</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<script>'<p>{NOISE}</p>'</script><!-- {NOISE} --><tr><td><a href=/>Contact</a>",
    f"<div class=a><p>{NOISE}</div><div class=b>{ARTICLE_HTML}</div><div class=c>"
    + f"<div><b>Ann</b><p>{NOISE}</div>" * 9,
    f"<div class=a><article>{NOISE}</article></div><main><article>{ARTICLE_HTML}</article><section><article>{NOISE}",
    f"<div>{LINKS}</div><h1>A title</h1><div class=t>{FIRST}<br>Fish &amp; chips!</div><div class=t>{SECOND}</div>",
    f"<div>{LINKS}</div>{ARTICLE_HTML}<p style='display: none'>{NOISE}</p><div>{LINKS}</div>",
]
TEASERS = [
    "<article>Next week</article>",
    f"<article><h2><a href=/next>Next week</a></h2><p>{NOISE}</article>",
]
WRAPPERS = [
    "<form>{}</form>",
    "<div class=content-sidebar-wrap>{}</div>",
    "<form><div class=masthead><h1>Site</h1></div><div class=content-sidebar-wrap>{}</div></form>",
]


@pytest.fixture(scope="module")
def weights(spark):
    return fit_token_weights(
        label_by_markup(read_corpus_table(spark, data_dir("sf0.01"), "pages"))
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    totals = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[best_region(scores)]) == max([0, *totals])


def test_only_text_features_have_positive_weights(weights):
    assert weights.counts and all(
        (weights.of(feature) > 0) == (feature[1] == "text")
        for feature in weights.counts
    )


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_content_from_unseen_layouts(weights, page):
    assert (
        extract_page_text(page, weights) == f"A title\n{FIRST}\nFish & chips!\n{SECOND}"
    )


def test_prefers_short_article_over_long_surrounding_text(weights):
    assert (
        extract_page_text(
            f"<div>{NOISE}</div><article>Yes.</article><div>{NOISE}</div>", weights
        )
        == "Yes."
    )


@pytest.mark.parametrize("teaser", TEASERS, ids=["bare", "card"])
@pytest.mark.parametrize("box", ["main", "div"])
def test_prefers_main_content_over_teaser(weights, box, teaser):
    cases = {
        ARTICLE_HTML: f"A title\n{FIRST}\nFish & chips!\n{SECOND}",
        f"{FIRST}<br>{SECOND}": f"{FIRST}\n{SECOND}",
    }
    for content, expected in cases.items():
        assert (
            extract_page_text(f"{teaser}<{box}>{content}</{box}>", weights) == expected
        )
        assert (
            extract_page_text(f"<{box}>{content}</{box}>{teaser}", weights) == expected
        )
        assert (
            extract_page_text(f"<{box}>{content}{teaser}</{box}>", weights) == expected
        )
        assert (
            extract_page_text(f"<{box}>{content}</{box}>{teaser * 9}", weights)
            == expected
        )


@pytest.mark.parametrize("teaser", TEASERS, ids=["bare", "card"])
def test_inline_teaser_does_not_truncate_main_content(weights, teaser):
    lines = extract_page_text(
        f"<div><p>{FIRST}</p>{teaser}<p>{SECOND}</p></div>", weights
    ).split("\n")
    assert (lines[0], lines[-1]) == (FIRST, SECOND)


@pytest.mark.parametrize("wrapper", WRAPPERS, ids=range(len(WRAPPERS)))
@pytest.mark.parametrize("box", ["article", "div"])
def test_extracts_main_content_inside_boilerplate_like_wrapper(weights, box, wrapper):
    inner_html = f"<nav>{LINKS}</nav><{box}>{ARTICLE_HTML}</{box}><div class=sidebar>{NOISE}</div>"
    page = f"{wrapper.format(inner_html)}<footer>{NOISE}</footer>"
    assert (
        extract_page_text(page, weights) == f"A title\n{FIRST}\nFish & chips!\n{SECOND}"
    )


def test_main_content_can_extend_past_article_element(weights):
    page = f"<article>{f'<p>{FIRST}' * 6}</article><div>{f'<p>{SECOND}' * 6}</div>"
    assert extract_page_text(page, weights).split("\n") == [FIRST] * 6 + [SECOND] * 6


def test_label_by_markup_ignores_teasers(spark):
    pages = [
        f"<main>{ARTICLE_HTML}</main>{TEASERS[1]}",
        f"<form><article>{FIRST}</article></form>",
    ]
    labelled_df = label_by_markup(
        create_small_table(spark, enumerate(pages), "page_id BIGINT, html STRING")
    )
    assert_rows(labelled_df, [(pages[1], FIRST)])


def test_training_labels_change_extracted_content(spark):
    page = f"<p>{FIRST}</p><blockquote>{NOISE}</blockquote>"
    assert extract_page_text(page, TokenWeights({})) == f"{FIRST}\n{NOISE}"
    labelled_df = create_small_table(
        spark,
        [(page, FIRST)] * 100 + [(None, ""), (page, None)],
        "html STRING, text STRING",
    )
    assert (
        extract_page_text(page.replace(FIRST, SECOND), fit_token_weights(labelled_df))
        == SECOND
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-?'\"= x9",
                "<p",
                "</p>",
                "<article>",
                "<a ",
                "<nav>",
                "<script>",
                "<![",
                "&#" + "9" * 5_000,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments), TokenWeights({})).split("\n")
    )


def test_handles_edge_case_rows(spark, weights):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<nav>Menu</nav>", ""),
        (None, "bare words", "bare words"),
        (4, "<p>é", "é"),
        (4, "<p>é", "é"),
    ]
    cases.append(
        (5, "<article>" + "<div><b>word" * 50_000, "\n".join(["word"] * 50_000))
    )
    pages_df = add_conflicting_columns(
        create_small_table(
            spark,
            [(page_id, None, page) for page_id, page, _ in cases],
            SCHEMAS["pages"],
        )
    )
    assert_rows(
        extract_main_text(pages_df, weights),
        [(page_id, None, text) for page_id, _, text in cases],
    )
    empty_df = pages_df.limit(0)
    assert_rows(
        extract_main_text(empty_df, fit_token_weights(label_by_markup(empty_df))), []
    )


def test_page_texts_query_returns_article_text_blocks(spark):
    def build_expected_row(page_id, url, page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.sub("</?b>", "", re.search("<article>(.*)</article>", page, re.S)[1]),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page_id, url, text, len(text)

    pages = collect_sorted_tuples(read_corpus_table(spark, data_dir("sf0.1"), "pages"))
    assert_rows(
        queries.page_texts(spark, data_dir("sf0.1")),
        [build_expected_row(*page) for page in pages],
    )
