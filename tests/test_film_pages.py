"""All pages in this module are synthetic and intentionally include misleading elements and malformed markup."""

import pytest

from tallyforge.plans.films import pages, queries
from tallyforge.plans.films.layout import read_film_page
from tallyforge.sources.tables import table_path
from tests.builders import store
from tests.support import collect_records, collect_sorted_tuples

FILM_HTML = """
<script>var decoy = '<span class="runtime">0m</span>';</script><!-- <h3 class="tagline">old</h3> -->
<nav><ul><li><a href="/">Home</a><li><a href="/movie">Films</a></ul></nav>
<span class='extra runtime'>\n 2h 5m&nbsp;</span><span class="runtime">second</span>
<span class="genres"><a>Drama</a>, <a>Sci&amp;Fi</a>, <a>Drama</a></span>
<div class="user_score_chart" data-percent="81"></div><h3 class="tagline"></h3>
<div class="overview"><p>Line "one",<br>\nline \\two</p></div>
<div class="content_score_wrapper"><div class="content_score"><p>92</p></div><p dir="auto">Good</p></div>
<ol><li class="profile"><p><a>Zed</a></p><p class="character">Writer, Director</p></li>
<li class="profile"><p><a>Abe</a></p><p class="character">Director</p></li>
<li class="profile"><p><a>Zed</a></p><p class="character">Director</p></li>
<li class="profile"><p><a>Pen</a></p><p class="character">Writer</p></li></ol>
<ol class="people scroller"><li class="card"><a><img src="x"></a><p><a>D&#x27;Arc</a></p></li></ol>
<section class="facts"><p><strong><bdi>Budget</bdi></strong> $5.00</p></section>
<section class="keywords"><a class="rounded">sea</a><a class="!border bold">calm</a></section>
<div class="inner_content"><p class="new_button"><a href="/movie/1/reviews">All</a></p></div>
"""


def card(url):
    return f'<div class="style_1 card"><div class="content"><h2><a href="{url}">Name</a></h2><p>May 1</p></div></div>'


def reviews(*entries):
    contents = "".join(f'<div class="content">{entry}</div>' for entry in entries)
    return f'<div class="review_container">{contents}</div>'


def review(writer, review_url):
    teaser = f'<div class="teaser"><p>Start <a class="underline" href="{review_url}">more</a></p></div>'
    return f'<div class="rating_border"> 60% </div><h5>By <a href="/u/{writer}">{writer}</a></h5>{teaser}'


FETCHED_PAGES = [
    ("/movie/1", "<h3 class='tagline'>an earlier fetch</h3>"),
    ("/movie/1", FILM_HTML),
    ("/movie/2", FILM_HTML),
    ("/movie/2", None),
    (
        "/movie/top-rated?page=1",
        card("/movie/1")
        + card("/movie/2")
        + card("/movie/1")
        + '<div class="card style_1">',
    ),
    (
        "/movie/1/reviews?page=1",
        reviews(review("ann", "/review/a"), review("bob", "/review/lost")),
    ),
    ("/movie/1/reviews?page=2", reviews()),
    ("/movie/1/reviews?page=3", reviews("")),
    ("/movie/1/reviews?page=4", "<h1>Error</h1>"),
    ("/movie/1/reviews?page=5", reviews(review("never", "/review/a"))),
    (
        "/review/a",
        '<div class="content column pad"><p> One. </p>\n<p>Two &lt;3</p></div>',
    ),
    (
        "/u/ann",
        '<script>var genreData = [{"name": "War];", "count": 2},\n{"name": "Noir", "count": 1}];</script>',
    ),
    ("/u/bob", '<script>var genreData = [{"name": "War", </script>'),
    ("/movie/top-rated?page=2", card("/movie/9")),
]


def write_film_pages(spark, base_dir, fetches):
    return store(
        spark,
        base_dir,
        film_pages=[
            {"fetch_id": i, "url": url, "html": html}
            for i, (url, html) in enumerate(fetches)
        ],
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return write_film_pages(spark, tmp_path_factory.mktemp("site"), FETCHED_PAGES)


def test_extracts_film_records(spark, site):
    records = collect_records(
        queries.film_page_extraction(spark, site).orderBy("listing_url", "card_pos")
    )
    complete, null_html, duplicate, empty_card, unfetched = records
    assert list(complete.values()) == [
        *[
            "/movie/top-rated?page=1",
            0,
            "/movie/1",
            "Name",
            "May 1",
            "81",
            "2h 5m",
            "N/A",
            'Line "one",\nline \\two',
        ],
        *[
            "",
            "N/A",
            "$5.00",
            "N/A",
            "92",
            "Good",
            ["Drama", "Sci&Fi", "Drama"],
            ["Abe", "Zed"],
            ["D'Arc"],
        ],
        *[["sea"], ["calm"]],
    ]
    assert duplicate == complete | {"card_pos": 2}
    assert [
        (film["rating"], film["genre"]) for film in (null_html, empty_card, unfetched)
    ] == [("N/A", [])] * 3
    assert (empty_card["film_url"], unfetched["movie_name"]) == ("N/A", "Name")


def test_parser_handles_omitted_li_and_p_end_tags():
    html = FILM_HTML.replace("$5.00</p>", "$5.00</p><p><strong>Revenue</strong> $9</p>")
    record = read_film_page(html.replace("</li>", "").replace("</p>", ""))
    assert record == read_film_page(html) and (
        record["budget"],
        record["director"],
    ) == ("$5.00", ["Abe", "Zed"])


def test_incremental_extraction_skips_saved_listing_pages(spark, site, tmp_path):
    partial_site = write_film_pages(spark, tmp_path, FETCHED_PAGES[:-1])
    output_path = f"{tmp_path}/records"
    added_counts = [
        pages.run_page_extraction(
            spark, table_path(input_dir, "film_pages"), output_path
        )
        for input_dir in (partial_site, site, site)
    ]
    assert (
        added_counts == [4, 1, 0]
        and pages.read_film_records(spark, output_path).count() == 5
    )


def test_review_extraction_follows_links_and_stops_at_first_pagination_gap(
    either_plan, site
):
    assert collect_sorted_tuples(queries.film_review_extraction(either_plan, site)) == [
        ("/movie/1", 0, "ann", "60%", "One. Two <3", ["War];:2", "Noir:1"]),
        ("/movie/1", 1, "bob", "60%", "Start more", []),
        ("/movie/1", 2, "N/A", "N/A", None, []),
    ]
