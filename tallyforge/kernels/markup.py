"""HTML element selection built on the standard library's parser."""

from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have an end tag.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Start tags that implicitly close an open paragraph.
BLOCK_TAGS = set(
    "address article aside blockquote dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main menu nav ol p pre section table ul".split()
)
# Start tags that implicitly close an open sibling, and the containers that limit the search for that sibling.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
CONTAINER_TAGS = {"dl", "menu", "ol", "table", "ul"}


@dataclass(eq=False)
class Element:
    """An HTML element whose contents are given by offsets into the page's element and text lists."""

    page: "Page"
    tag: str
    attributes: dict[str, str | None]
    start: tuple[int, int]
    end: tuple[int | None, int | None] = (None, None)

    @property
    def text(self) -> str:
        return "".join(self.page.texts[self.start[1] : self.end[1]]).strip()

    def all(self, *selectors: str) -> list["Element"]:
        """Return descendants matching a chain of ``TAG`` or ``TAG.CLASS.CLASS`` selectors, in document order."""
        matches = [self]
        for selector in selectors:
            tag, *classes = selector.split(".")
            descendants = (
                node
                for parent in matches
                for node in self.page.elements[parent.start[0] : parent.end[0]]
            )
            candidates = dict.fromkeys(node for node in descendants if node.tag == tag)
            matches = [
                node
                for node in candidates
                if set(classes) <= set((node.attributes.get("class") or "").split())
            ]
        return matches

    def first_text(self, *selectors: str) -> str | None:
        return next((element.text for element in self.all(*selectors)), None)

    def first_attribute(self, name: str, *selectors: str) -> str | None:
        return next(
            (element.attributes.get(name) for element in self.all(*selectors)), None
        )


class Page(HTMLParser):
    """A parsed HTML page. Omitted end tags are inferred as in a browser, and script content is not parsed as HTML."""

    def __init__(self, html: str | None):
        super().__init__()
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self.scripts: list[str] = []
        self.root = Element(self, "", {}, (0, 0))
        self._open = [self.root]
        self.feed(html or "")
        self.close()

    def _close_nearest(self, tags: set[str]) -> None:
        nearest = next(
            (
                node.tag
                for node in reversed(self._open)
                if node.tag in tags or node.tag in CONTAINER_TAGS
            ),
            None,
        )
        if nearest in tags:
            self.handle_endtag(nearest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_nearest({"p"})
        if tag in IMPLICITLY_CLOSED_TAGS:
            self._close_nearest(IMPLICITLY_CLOSED_TAGS[tag])
        self.elements.append(
            Element(self, tag, dict(attrs), (len(self.elements) + 1, len(self.texts)))
        )
        self._open.append(self.elements[-1])
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._open.pop().end = (len(self.elements), len(self.texts))
                return

    def handle_data(self, data: str) -> None:
        (
            self.scripts if self._open[-1].tag in ("script", "style") else self.texts
        ).append(data)
