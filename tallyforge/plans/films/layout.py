"""HTML selectors and parsers for the film site. Markup changes should only require edits to this module."""

import json
import re

from tallyforge.kernels.literals import as_text
from tallyforge.kernels.markup import Element, Page
from tallyforge.sources.schemas import fields

GENRE_DATA_PATTERN = re.compile(r"\bgenreData\s*=\s*")

# Each field maps to an element selector, a label in the facts section, or a selector for its list items.
FILM_TEXT_SELECTORS = {
    "run_time": ("span.runtime",),
    "certification": ("span.certification",),
    "overview": ("div.overview", "p"),
    "tagline": ("h3.tagline",),
}
FILM_FACT_LABELS = {
    "language": "Original Language",
    "budget": "Budget",
    "revenue": "Revenue",
}
FILM_LIST_SELECTORS = {
    "genre": ("span.genres", "a"),
    "cast_members": ("ol.scroller", "li.card", "p", "a"),
    "normal_keywords": ("section.keywords", "a.rounded"),
    "tone_keywords": ("section.keywords", "a.!border"),
}
CARD_COLUMNS = ("film_url", "movie_name", "release_date")
FILM_COLUMNS = (
    "rating",
    *FILM_TEXT_SELECTORS,
    *FILM_FACT_LABELS,
    "content_score",
    "content_score_description",
)
LIST_COLUMNS = ("genre", "director", "cast_members", "normal_keywords", "tone_keywords")

LISTING_SCHEMA = f"cards ARRAY<STRUCT<{fields(CARD_COLUMNS)}>>"
FILM_PAGE_SCHEMA = f"{fields(FILM_COLUMNS)}, {fields(LIST_COLUMNS, 'ARRAY<STRING>')}"
REVIEW_PAGE_SCHEMA = """
    reviews_url STRING, full_text STRING, most_watched_genres ARRAY<STRING>,
    reviews ARRAY<STRUCT<writer: STRING, writer_url: STRING, score: STRING, teaser: STRING, full_text_url: STRING>>
"""


def _parse_card(card: Element) -> dict:
    return {
        "film_url": card.first_attribute("href", "div.content", "a"),
        "movie_name": card.first_text("div.content", "h2"),
        "release_date": card.first_text("div.content", "p"),
    }


def read_listing_page(html: str | None) -> dict:
    """Parse a page of film cards into a record matching ``LISTING_SCHEMA``."""
    return {
        "cards": [_parse_card(card) for card in Page(html).root.all("div.card.style_1")]
    }


def read_film_page(html: str | None) -> dict:
    """Parse a film detail page into a record matching ``FILM_PAGE_SCHEMA``."""
    root = Page(html).root
    record = {
        name: root.first_text(*selectors)
        for name, selectors in FILM_TEXT_SELECTORS.items()
    }
    record |= {
        name: [link.text for link in root.all(*selectors)]
        for name, selectors in FILM_LIST_SELECTORS.items()
    }
    facts = [fact.text for fact in root.all("section.facts", "p")]
    for name, label in FILM_FACT_LABELS.items():
        record[name] = next(
            (
                fact.removeprefix(label).strip()
                for fact in facts
                if fact.startswith(label)
            ),
            None,
        )
    crew = root.all("li.profile")
    directors = [
        member
        for member in crew
        if any("Director" in job.text for job in member.all("p.character"))
    ]
    score_descriptions = (
        p.text
        for p in root.all("div.content_score_wrapper", "p")
        if p.attributes.get("dir") == "auto"
    )
    rating = root.first_attribute("data-percent", "div.user_score_chart")
    return record | {
        "rating": rating and rating.strip(),
        "content_score": root.first_text("div.content_score", "p"),
        "content_score_description": next(score_descriptions, None),
        "director": sorted(
            {link.text for member in directors for link in member.all("a")}
        ),
    }


def _parse_favourite_genres(page: Page) -> list[str]:
    for script in page.scripts:
        if assignment := GENRE_DATA_PATTERN.search(script):
            try:
                genres, _ = json.JSONDecoder().raw_decode(script, assignment.end())
                return [
                    as_text(f"{genre['name']}:{genre['count']}") for genre in genres
                ]
            except (ValueError, TypeError, KeyError):
                return []
    return []


def _parse_review(review: Element) -> dict:
    return {
        "writer": review.first_text("h5", "a"),
        "writer_url": review.first_attribute("href", "h5", "a"),
        "score": review.first_text("div.rating_border"),
        "teaser": review.first_text("div.teaser"),
        "full_text_url": review.first_attribute("href", "div.teaser", "a.underline"),
    }


def read_review_page(html: str | None) -> dict:
    """Parse a film, review list, full review or reviewer page into a record matching ``REVIEW_PAGE_SCHEMA``."""
    page = Page(html)
    root = page.root
    full_texts = (
        " ".join(p.text for p in body.all("p"))
        for body in root.all("div.content.column.pad")
    )
    reviews = [
        _parse_review(review)
        for review in root.all("div.review_container", "div.content")
    ]
    return {
        "reviews_url": root.first_attribute(
            "href", "div.inner_content", "p.new_button", "a"
        ),
        "reviews": reviews if root.all("div.review_container") else None,
        "full_text": next(full_texts, None),
        "most_watched_genres": _parse_favourite_genres(page) or None,
    }
