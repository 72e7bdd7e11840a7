"""Parse an HTML page into leaf blocks: runs of text, each with its chain of ancestor elements."""

import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Elements that do not break the flow of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
# Elements whose content a browser never renders as page text.
HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Maps each start tag to the elements it implicitly closes (their end tags are optional).
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe the page rather than the element's role.
_STATE_CLASS = re.compile(
    r"^(?:has|no|with|without|tag|category)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
# Names often include a generic prefix or suffix, as in "pagefooter" and "commentlist".
_NAME_STEM = re.compile(
    r"(?:page|site|top|main|sub|user)?(.{2,}?|.)(?:area|block|box|container|list|wrap|wrapper)?"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the word stems of its class, id and role."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    is_shown: bool = True


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, decoded and trimmed, with whitespace collapsed."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("body", (), None)
        self._open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        # Parent of the currently open link. An unclosed link ends when this element closes.
        self._link_parent: Element | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row end the block.
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif (
            tag in INLINE_TAGS
            and tag not in VOID_TAGS
            and attrs
            and _is_hidden(dict(attrs))
        ):
            self._open_element(tag, dict(attrs))
        elif tag == "a":
            self._link_parent = self._element if "href" in dict(attrs) else None
        elif tag not in INLINE_TAGS and tag not in ("html", "head", "body"):
            if tag not in HIDDEN_TAGS and self._element.is_shown:
                self.end_block()
            while tag not in HIDDEN_TAGS and self._element.tag in (
                "p",
                *CLOSED_BY.get(tag, ()),
            ):
                self._close_element()
            if tag not in VOID_TAGS:
                self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if self._open.get(tag):
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._element.is_shown:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._link_parent:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._element, min(self._link_chars / len(text), 1.0))
            )
        self._pieces, self._link_chars = [], 0

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        name_stems = ()
        is_visible = self._element.is_shown and tag not in HIDDEN_TAGS
        if attributes:
            labels = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            name_stems = _extract_name_stems(labels)
            is_visible = is_visible and not _is_hidden(attributes)
        self._element = Element(tag, name_stems, self._element, is_visible)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _close_element(self) -> str:
        if self._element.is_shown:
            self.end_block()
        closed, self._element = self._element, self._element.parent
        self._open[closed.tag] -= 1
        if closed is self._link_parent:
            self._link_parent = None
        return closed.tag


@lru_cache(maxsize=4096)
def _extract_name_stems(labels: str) -> tuple[str, ...]:
    role_labels = " ".join(
        label for label in labels.split() if not _STATE_CLASS.search(label)
    )
    return tuple(
        _NAME_STEM.fullmatch(word.lower())[1]
        for word in _NAME_WORDS.findall(role_labels)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
