"""Tokenize a web page into a flat sequence of tags and text runs, each with a role inferred from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

# Token roles. FURNITURE is boilerplate identified by name (menus, ads, etc.), and EDGE is a layout tag that breaks
# continuous text. Everything else is PLAIN, regardless of its position on the page.
FURNITURE = "furniture"
EDGE = "edge"
PLAIN = "plain"
START, END, TEXT = "start", "end", "text"

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
ROOT_TAGS = frozenset(["", "html", "body"])
SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# ARIA roles and words in class names and ids that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Class names with these words are modifiers (e.g. "has-sidebar") and do not identify the element itself.
DESCRIPTIVE_NAMES = frozenset("category has no tag with without".split())
# An element with this many times the word count of the rest of the page may wrap the content, regardless of its name.
LEAD = 10
_HIDING_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag or a text run. For text, ``name`` is the tag of the enclosing link or block element.

    ``article`` is the id of the enclosing article element, or 0 if there is none. ``is_marked`` is true if the token
    belongs to the single element that the page marks as its main content.
    """

    kind: str
    name: str
    role: str
    text: str = ""
    article: int = 0
    is_marked: bool = False


class _Element(NamedTuple):
    """An HTML element and the ids of its nearest ancestors of each kind, including itself; 0 is the page root.

    ``box`` is the layout container, ``named`` the boilerplate element, and ``article`` and ``main`` the elements of
    those types. Containers with the same chain of ancestor tags and classes share a ``path``.
    """

    tag: str = ""
    holder: str = "body"
    is_shown: bool = True
    box: int = 0
    path: int = 0
    named: int = 0
    article: int = 0
    main: int = 0


class _TextRun(NamedTuple):
    """A run of non-link text."""

    position: int
    words: int
    element: _Element


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return any(
        DESCRIPTIVE_NAMES.isdisjoint(words) and not BOILERPLATE_NAMES.isdisjoint(words)
        for words in split_names
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> bool:
    # Inside an article, a header contains the title and a nested article is a reader comment.
    if tag in BOILERPLATE_TAGS or tag in (
        "form",
        "article" if parent.article else "header",
    ):
        return True
    return tag not in ROOT_TAGS and _has_boilerplate_name(attributes)


def _is_layout(tag: str) -> bool:
    return tag not in PROSE_TAGS and tag not in INLINE_TAGS and tag not in VOID_TAGS


class _Tokenizer(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found: list[tuple[str, str, _Element, str]] = []
        self.elements = [_Element()]
        self.open = [_Element()]
        self.open_tags: Counter[str] = Counter()
        self.paths: dict[tuple[int, str, str | None], int] = {}
        self.runs: list[_TextRun] = []

    def _emit(self, kind: str, element: _Element) -> None:
        if element.is_shown:
            self.found.append((kind, element.tag, element, ""))
        elif (
            self.open[-1].is_shown
            and element.tag not in INLINE_TAGS
            and element.tag not in HIDDEN_TAGS
        ):
            self.found.append((END, "p", self.open[-1], ""))

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self.open[-1]
        element_id = len(self.elements)
        holder = parent.holder if tag in INLINE_TAGS and tag != "a" else tag
        if not parent.is_shown or _is_hidden(tag, attributes):
            return _Element(tag, holder, is_shown=False)
        *_, box_id, path_id, boilerplate_id, article_id, main_id = parent
        if _is_layout(tag):
            path_key = path_id, tag, attributes.get("class") or attributes.get("id")
            box_id = element_id
            path_id = self.paths.setdefault(path_key, len(self.paths) + 1)
        if not article_id and "main" in (tag, attributes.get("role")):
            boilerplate_id, main_id = 0, element_id
        elif _is_boilerplate(tag, attributes, parent):
            boilerplate_id = element_id
        article_id = element_id if tag == "article" else article_id
        self.elements.append(
            _Element(
                tag, holder, True, box_id, path_id, boilerplate_id, article_id, main_id
            )
        )
        return self.elements[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SIBLING_CLOSED_TAGS and self.open[-1].tag == tag:
            self.handle_endtag(tag)
        elif (
            tag not in INLINE_TAGS
            and tag not in VOID_TAGS
            and tag not in HIDDEN_TAGS
            and self.open[-1].holder == "p"
        ):
            self.handle_endtag("p")
        element = self._element(tag, dict(attrs))
        self._emit(END if tag in VOID_TAGS else START, element)
        if tag not in VOID_TAGS:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        depth = self.open_tags[tag]
        while depth and self.open_tags[tag] == depth:
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            self._emit(END, closed)

    def handle_data(self, data: str) -> None:
        parent = self.open[-1]
        if parent.is_shown:
            if parent.holder != "a" and (num_words := len(data.split())):
                self.runs.append(_TextRun(len(self.found), num_words, parent))
            self.found.append((TEXT, parent.holder, parent, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may fail on it."""
        return self.parse_bogus_comment(start, report)

    def _wrapper(self) -> int:
        """Return the id of an apparent boilerplate element that wraps the content (e.g. a page-wide form), or 0."""
        word_counts: Counter[int] = Counter()
        for run in self.runs:
            word_counts[run.element.named] += run.words
        ids_with_h1 = {
            element.named for element in self.elements if element.tag == "h1"
        }
        ids_with_content = {
            element.named
            for element in self.elements
            if max(element.article, element.main) > element.named
        }

        def get_signals(element_id: int) -> tuple[bool, bool]:
            return element_id in ids_with_h1, element_id in ids_with_content

        def is_candidate(element_id: int) -> bool:
            has_boilerplate_tag = (
                self.elements[element_id].tag in BOILERPLATE_TAGS
                or self.elements[element_id].tag == "header"
            )
            is_dominant = word_counts[element_id] > LEAD * (word_counts[0] + 1)
            if not any(get_signals(element_id)):
                return (
                    is_dominant and not has_boilerplate_tag and not any(get_signals(0))
                )
            if all(get_signals(element_id)) and 0 not in ids_with_h1:
                return True
            return (
                is_dominant
                or not has_boilerplate_tag
                and get_signals(element_id) >= get_signals(0)
                and word_counts[element_id] > word_counts[0]
            )

        candidates = (
            element_id
            for element_id in word_counts
            if element_id and is_candidate(element_id)
        )
        return max(
            candidates,
            key=lambda element_id: word_counts[element_id]
            * (LEAD if any(get_signals(element_id)) else 1),
            default=0,
        )

    def _running(self, runs: list[_TextRun], marked_id: int | None) -> set[int]:
        """Return the token positions inside continuous text: from a headline to its body, and within a container.

        Eligible containers are main elements, those holding a headline or its body, the one with the most words, and
        any with the same path as one of these. Other repeated containers are treated as comment or teaser lists, and
        an article is never merged into its parent.
        """
        continuous_positions = set()
        box_ids = set()
        word_counts = Counter()
        for run in runs:
            word_counts[run.element.box] += run.words
        for (start, _, title), (end, _, body) in pairwise(runs):
            if title.holder == "h1" != body.holder and title.article in (
                0,
                body.article,
            ):
                continuous_positions.update(range(start, end))
                box_ids.update(
                    box_id
                    for box_id in (title.box, body.box)
                    if self.elements[box_id].tag not in ROOT_TAGS
                )
        box_ids.update(run.element.main for run in runs if run.element.main)
        box_ids.update(box_id for box_id, _ in word_counts.most_common(1))
        root_by_path = {
            self.elements[box_id].path: self.elements[box_id].path for box_id in box_ids
        }
        for (parent_path_id, tag, _), path_id in self.paths.items():
            if parent_path_id in root_by_path and tag != "article":
                root_by_path[path_id] = root_by_path[parent_path_id]
        last_run_by_root, last_marked_position = {}, -1
        for run in runs:
            if run.element.path in root_by_path:
                previous_run = last_run_by_root.get(root_by_path[run.element.path], run)
                # Don't merge separate containers on either side of the marked content: they are not one text.
                if (
                    previous_run.element.box == run.element.box
                    or last_marked_position <= previous_run.position
                ):
                    continuous_positions.update(
                        range(previous_run.position, run.position)
                    )
                last_run_by_root[root_by_path[run.element.path]] = run
            if marked_id in (run.element.article, run.element.main):
                last_marked_position = run.position
        return continuous_positions

    def _marked(self, runs: list[_TextRun]) -> int | None:
        """Return the id of the main element, falling back to the page's only article, or None.

        The article is rejected if it is a teaser or the headline is outside it.
        """
        main_ids = {run.element.main for run in runs} - {0}
        article_ids = {run.element.article for run in runs} - {0}
        if main_ids or len(article_ids) != 1:
            return min(main_ids, default=None)
        (article_id,) = article_ids
        if ids_with_h1 := {
            run.element.article for run in runs if run.element.holder == "h1"
        }:
            return article_id if article_id in ids_with_h1 else None
        # A teaser starts or ends with a link to the full story.
        enclosing_tags = [
            name
            for _, name, element, text in self.found
            if element.article == article_id and text.strip()
        ]
        return None if "a" in (enclosing_tags[0], enclosing_tags[-1]) else article_id

    def tokens(self) -> list[Token]:
        content_ids = 0, self._wrapper()
        runs = [run for run in self.runs if run.element.named in content_ids]
        marked_id = self._marked(runs)
        continuous_positions = self._running(runs, marked_id)
        tokens = []
        for position, (kind, name, element, text) in enumerate(self.found):
            article_id = 0 if kind != TEXT and name == "article" else element.article
            is_marked = marked_id in (element.article, element.main)
            if element.named in content_ids:
                role = (
                    EDGE
                    if kind != TEXT
                    and _is_layout(name)
                    and position not in continuous_positions
                    else PLAIN
                )
                tokens.append(Token(kind, name, role, text, article_id, is_marked))
            elif not element.article and position not in continuous_positions:
                tokens.append(Token(kind, name, FURNITURE, text, article_id, is_marked))
            elif (
                kind != TEXT
                and name not in INLINE_TAGS
                and tokens
                and tokens[-1][:2] != (END, "p")
            ):
                # Collapse embedded boilerplate to a paragraph break so it doesn't split the surrounding text.
                tokens.append(Token(END, "p", PLAIN, "", tokens[-1].article, is_marked))
        return tokens


def tokenize_page(html: str) -> list[Token]:
    """Return the visible tokens of possibly malformed HTML, decoding entities and adding omitted end tags."""
    parser = _Tokenizer()
    # Python rejects integer strings with thousands of digits, and no code point needs more than seven.
    parser.feed(re.sub(r"&#\d{100,};?", "\ufffd", html))
    parser.close()
    return parser.tokens()
