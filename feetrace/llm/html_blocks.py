"""Parse a web page into blocks of visible text, each linked to its element in the DOM tree.

Malformed markup is handled as in browsers: paragraphs, list items and cells close where the next
begins, an end tag closes everything open inside its element, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that a start tag implicitly closes, innermost first, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "tr": ["td", "th", "tr"],
}
_IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"]}

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    "alert alertdialog aside complementary contentinfo dialog footer menu menubar nav navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer "
    "discussion disqus foot footer gdpr login menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset(["header", "masthead"])

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "tag-social" describe an element's context, not its purpose.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Overlong numeric references can exceed Python's int parsing limit and are not valid code points.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")


class ElementKind(Enum):
    """The semantic category of an element, inferred from its markup."""

    FURNITURE = auto()
    NAMED_FURNITURE = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. `box` is its nearest block-level ancestor or itself; `depth` is that box's."""

    tag: str
    parent: Element | None = None
    mark: ElementKind | None = None
    depth: int = 0
    unseen: bool = False
    linked: bool = False
    classes: str | None = None
    box: Element | None = None

    @property
    def outer(self) -> Element | None:
        """The nearest enclosing block-level element."""
        return self.parent and self.parent.box


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block tags, with its link density."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements (root first), both in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD", html))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.boxes


@lru_cache(maxsize=4096)
def _classify_element(tag: str, role: str | None, names: str) -> ElementKind | None:
    words = set(map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names))))
    if tag in ("html", "body"):
        return None
    if tag in _BOILERPLATE_TAGS_AND_ROLES or role in _BOILERPLATE_TAGS_AND_ROLES:
        return ElementKind.FURNITURE
    if "main" in (tag, role):
        return ElementKind.MAIN
    if tag == "form" or words & _BOILERPLATE_NAMES:
        return ElementKind.NAMED_FURNITURE
    if tag == "header" or role == "banner" or words & _HEADER_NAMES:
        return ElementKind.HEADER
    return ElementKind.ARTICLE if "article" in (tag, role) else None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("")
        self._current.box = self._current
        self.blocks: list[Block] = []
        self.boxes = [self._current]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_invisible_inline = self._current.unseen and not self._current.box.unseen
        if tag in _BLOCK_TAGS and not in_invisible_inline:
            self.end_block()
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.box.tag == end_tag:
                    self.handle_endtag(end_tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent, attributes = self._current, dict(attrs)
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        invisible = parent.unseen or tag in _IGNORED_TAGS or hidden
        element = Element(tag, parent, depth=parent.depth, unseen=invisible)
        element.linked, element.box = (
            parent.linked or tag == "a" and "href" in attributes,
            parent.box,
        )
        if tag in _BLOCK_TAGS:
            # Ignore heading ids: they are derived from the heading text and may contain any word.
            names = [
                attributes.get("class"),
                None if tag in HEADING_TAGS else attributes.get("id"),
            ]
            element.mark = _classify_element(
                tag, attributes.get("role"), " ".join(filter(None, names))
            )
            element.classes = attributes.get("class")
            element.box, element.depth = element, parent.depth + 1
            self.boxes.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            if self._current.box is self._current and not self._current.unseen:
                self.end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._texts.append(data)
            if self._current.linked:
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a block, discarding it if it is only whitespace."""
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1), self._current.box)
            )
        self._texts, self._linked = [], 0
