"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often similar tokens are content in labelled pages.
A linear scan then finds the contiguous region with the highest total. Labels are derived from article elements, so
article membership is not a learned feature: it adds a fixed bonus, which longer text elsewhere can outweigh.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import uniform
from tallyforge.llm.batches import Columns, map_texts
from tallyforge.llm.page_tokens import (
    EDGE,
    FURNITURE,
    INLINE_TAGS,
    PLAIN,
    TEXT,
    Token,
    tokenize_page,
)

TRAINING_PAGES = 5_000
PRIOR_TOKENS = 20
# Maximum penalties, measured in words, for a regular tag, an EDGE tag, and either kind inside an article.
TAG_COST = 3.0
EDGE_COST = 100.0
ARTICLE_TAG_COST = 0.1
# Score bonus for the element a page marks as its main content, equivalent to one short paragraph.
MARKUP_HINT_WEIGHT = 40

Feature = tuple[str, str, str]


def _prior(role: str, kind: str, name: str) -> float:
    """Return the prior probability that a token with this feature is content."""
    if role == FURNITURE:
        return 0.001
    if role == EDGE:
        return 0.1 if name in ("article", "main") else 0.6
    return 0.3 if name == "a" else 0.9


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts in the labelled pages for each (role, kind, element) feature."""

    counts: Mapping[Feature, tuple[int, int]]

    def of(self, feature: Feature) -> float:
        (role, kind, _), (content, total) = feature, self.counts.get(feature, (0, 0))
        content_prob = (content + PRIOR_TOKENS * _prior(*feature)) / (
            total + PRIOR_TOKENS
        )
        return (
            content_prob
            if kind == TEXT
            else (EDGE_COST if role == EDGE else TAG_COST) * (content_prob - 1)
        )


def best_region(scores: Sequence[float]) -> slice:
    """Return the first contiguous region with the highest sum, or an empty slice if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, position + 1)
    return region


def _token_size(token: Token) -> int:
    return len(token.text.split()) if token.kind == TEXT else 1


def _blocks(tokens: Sequence[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token positions and whitespace-normalized text between block tags, excluding boilerplate text."""
    breaks = [
        index
        for index, token in enumerate(tokens)
        if token.kind != TEXT and token.name not in INLINE_TAGS
    ]
    for start, end in zip([-1, *breaks], [*breaks, len(tokens)]):
        words = "".join(
            token.text for token in tokens[start + 1 : end] if token.role != FURNITURE
        ).split()
        if words:
            yield range(start + 1, end), " ".join(words)


def _feature(token: Token) -> Feature:
    return token.role, token.kind, token.name


def _score_tokens(tokens: Sequence[Token], weights: TokenWeights) -> list[float]:
    """Return each token's learned score, adjusted for markup hints."""
    scores = [_token_size(token) * weights.of(_feature(token)) for token in tokens]
    scores = [
        max(score, -ARTICLE_TAG_COST) if token.article else score
        for token, score in zip(tokens, scores)
    ]
    marked_positions = [
        position for position, token in enumerate(tokens) if token.is_marked
    ]
    text_positions = [
        position for position in marked_positions if tokens[position].kind == TEXT
    ]
    if total := sum(scores[position] for position in text_positions):
        for position in text_positions:
            scores[position] *= 1 + MARKUP_HINT_WEIGHT / total
        # Cancel the bonus for regions that cross the marked element's boundary.
        for position in (marked_positions[0], marked_positions[-1]):
            scores[position] -= MARKUP_HINT_WEIGHT * (tokens[position].role == EDGE)
    return scores


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text of the blocks that overlap the highest-scoring region, one per line."""
    tokens = tokenize_page(html)
    best = best_region(_score_tokens(tokens, weights))
    return "\n".join(
        text
        for block, text in _blocks(tokens)
        if block.start < best.stop and best.start < block.stop
    )


def _article_text(html: str) -> str:
    """Return the text of the article with over half of the page's plain, non-link words, or an empty string."""
    tokens = tokenize_page(html)
    word_counts = Counter()
    for token in tokens:
        if (token.role, token.kind) == (PLAIN, TEXT) and token.name != "a":
            word_counts[token.article] += _token_size(token)
    dominant = {
        article
        for article, count in word_counts.most_common(1)
        if article and 2 * count > word_counts.total()
    }
    return "\n".join(
        text
        for _, text in _blocks([token for token in tokens if token.article in dominant])
    )


def _content_flags(tokens: Sequence[Token], text: str) -> list[bool]:
    """Flag content tokens: words whose block is a line of ``text``, and tags with content on both sides."""
    lines = set(text.split("\n"))
    content_positions = {
        position
        for positions, block in _blocks(tokens)
        if block in lines
        for position in positions
    }
    span = range(
        min(content_positions, default=0), max(content_positions, default=-1) + 1
    )
    return [
        (
            position in content_positions and token.role != FURNITURE
            if token.kind == TEXT
            else position in span
        )
        for position, token in enumerate(tokens)
    ]


def _count_features(piece: pa.RecordBatch) -> Columns:
    content, total = Counter(), Counter()
    for html, text in zip(piece["html"].to_pylist(), piece["text"].to_pylist()):
        tokens = tokenize_page(html)
        for token, is_content in zip(tokens, _content_flags(tokens, text)):
            content[_feature(token)] += _token_size(token) * is_content
            total[_feature(token)] += _token_size(token)
    return {
        "feature": list(total),
        "content": [content[feature] for feature in total],
        "total": list(total.values()),
    }


def label_by_markup(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Sample about ``sample_size`` pages and return ``html, text`` for those whose markup identifies the article."""

    def label_batch(piece: pa.RecordBatch) -> Columns:
        return {
            "html": piece["html"],
            "text": [_article_text(html) for html in piece["html"].to_pylist()],
        }

    sample = pages.filter(uniform("page_id") * pages.count() < sample_size)
    utf8_pages = sample.select(F.make_valid_utf8("html").alias("html"))
    return map_texts(
        utf8_pages, label_batch, "html STRING, text STRING", "html"
    ).filter("text != ''")


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit weights on a bounded DataFrame of ``html`` and its main ``text`` (one block per line), skipping null text."""
    examples = labelled_pages.select("html", "text").filter("text IS NOT NULL")
    counts = map_texts(
        examples,
        _count_features,
        "feature ARRAY<STRING>, content BIGINT, total BIGINT",
        "html",
    )
    rows = counts.groupBy("feature").agg(F.sum("content"), F.sum("total")).collect()
    return TokenWeights(
        {tuple(feature): (content, total) for feature, content, total in rows}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row, without truncating pages or shuffling.

    The text contains the blocks of the highest-scoring region, one per line, with character references decoded and
    whitespace collapsed. Scripts, styles, forms, ads and comments in the region are excluded. Ties go to the first
    region. Null, empty and text-free pages produce an empty string, and malformed HTML is parsed on a best-effort
    basis. Duplicate rows and null IDs or URLs are processed normally. Empty input returns an empty DataFrame.
    """

    def extract_batch(piece: pa.RecordBatch) -> Columns:
        texts = [extract_page_text(html, weights) for html in piece["html"].to_pylist()]
        return {"page_id": piece["page_id"], "url": piece["url"], "text": texts}

    utf8_pages = pages.select("page_id", "url", F.make_valid_utf8("html").alias("html"))
    return map_texts(
        utf8_pages, extract_batch, "page_id BIGINT, url STRING, text STRING", "html"
    )
