"""Classify a page's blocks as boilerplate (page furniture), likely article content, or other."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from enum import Enum, auto
from itertools import pairwise

from feetrace.llm.html_blocks import HEADING_TAGS, Block, Element, ElementKind

_PAGE_TAGS = ("", "html", "body")
# Matches headings of comment and related-article sections in a few languages.
_POST_ARTICLE_PATTERN = re.compile(
    r"\W*\d*\W*(?:(?:readers?\W+)?comments?|replies|leave a (?:reply|comment)|kommentare"
    r"|commentaires?|comentarios?|related(?: articles| posts| stories)?)\W*\d*\W*",
    re.IGNORECASE,
)


class PageRegion(Enum):
    """The region of the page that contains a block."""

    FURNITURE = auto()
    DECLARED_ARTICLE = auto()
    INFERRED_ARTICLE = auto()
    ELSEWHERE = auto()


def assign_regions(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[PageRegion]:
    """Return the region of each block, given all the page's block `elements` in document order."""
    kinds = _inherited_kinds(blocks, elements)
    headline = _find_headline(blocks, kinds)
    char_counts = _count_non_link_chars(
        [block for block in blocks if not kinds[block.element]], elements
    )
    article = _find_article(
        elements, char_counts, headline.element if headline else None, kinds
    )

    is_declared = article.mark in (ElementKind.ARTICLE, ElementKind.MAIN)
    article_elements = {article}
    for elem in elements:
        # Treat an article nested in the main article as a comment. An inferred article may
        # continue in sibling elements with the same CSS classes.
        is_comment = elem.mark is article.mark is ElementKind.ARTICLE
        is_continuation = (
            elem.outer is article.outer
            and elem.classes
            and elem.classes == article.classes
        )
        if (
            elem.outer in article_elements
            and not is_comment
            or is_continuation
            and not is_declared
        ):
            article_elements.add(elem)

    def classify_block(block: Block) -> PageRegion:
        in_article = block.element in article_elements
        is_article_headline = (
            block is headline and in_article and article.tag not in _PAGE_TAGS
        )
        if kinds[block.element] and not is_article_headline:
            return PageRegion.FURNITURE
        if not in_article:
            return PageRegion.ELSEWHERE
        return (
            PageRegion.DECLARED_ARTICLE if is_declared else PageRegion.INFERRED_ARTICLE
        )

    return list(map(classify_block, blocks))


def tree_distance(left: Element, right: Element, limit: int) -> int:
    """Return the length of the tree path between two block elements, capped at `limit`."""
    distance = 0
    while left is not right and distance < limit:
        left, right = (
            (left.outer, right) if left.depth >= right.depth else (left, right.outer)
        )
        distance += 1
    return distance


def _find_headline(
    blocks: Sequence[Block], kinds: dict[Element, ElementKind | None]
) -> Block | None:
    """Return the first h1 outside boilerplate and headers.

    Fall back to the last link-free h1 in a header, since the site title usually comes first.
    """
    headings = [block for block in blocks if block.element.tag == "h1"]
    content_headings = [block for block in headings if not kinds[block.element]]
    header_headings = [
        block for block in headings if kinds[block.element] is ElementKind.HEADER
    ]
    return next(
        iter(
            content_headings
            + [block for block in reversed(header_headings) if not block.link_share]
        ),
        None,
    )


def _count_non_link_chars(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Counter[Element]:
    """Count the non-link characters in each element, including its descendants."""
    char_counts: Counter[Element] = Counter()
    for block in blocks:
        char_counts[block.element] += round(len(block.text) * (1 - block.link_share))
    for elem in reversed(elements[1:]):
        char_counts[elem.outer] += char_counts[elem]
    return char_counts


def _ancestors(element: Element | None) -> list[Element]:
    ancestors = []
    while element and (element := element.outer):
        ancestors.append(element)
    return ancestors


def _inherited_kinds(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> dict[Element, ElementKind | None]:
    """Map each element to `FURNITURE` if in boilerplate, else `HEADER` if in a header, else None.

    Name-based hints are ignored for elements that wrap the article, such as a page-wide form.
    """
    char_counts = _count_non_link_chars(blocks, elements)
    content_ancestors = set()
    for elem in reversed(elements):
        if (
            elem in content_ancestors
            or elem.tag == "h1"
            or elem.mark is ElementKind.MAIN
        ):
            content_ancestors.add(elem.outer)
    first_children = {
        elem for previous, elem in pairwise(elements) if elem.outer is previous
    }
    post_article_sections = {
        block.element.outer
        for block in blocks
        if block.element.tag in HEADING_TAGS and block.element in first_children
        if len(block.text) < 40 and _POST_ARTICLE_PATTERN.fullmatch(block.text)
    }
    kinds: dict[Element, ElementKind | None] = {}
    for elem in elements:
        has_hint = (
            elem.mark is ElementKind.NAMED_FURNITURE
            or elem in post_article_sections
            and elem not in content_ancestors
        )
        wraps_article = (
            elem in content_ancestors
            and 3 * char_counts[elem] > char_counts[elements[0]]
        )
        if elem.mark is ElementKind.FURNITURE or has_hint and not wraps_article:
            kinds[elem] = ElementKind.FURNITURE
        else:
            kinds[elem] = kinds.get(elem.outer) or (
                elem.mark if elem.mark is ElementKind.HEADER else None
            )
    return kinds


def _find_article(
    elements: Sequence[Element],
    char_counts: Counter[Element],
    headline: Element | None,
    kinds: dict[Element, ElementKind | None],
) -> Element:
    """Return the element most likely to be the article.

    Prefer one declared in the markup. Otherwise use the headline's nearest ancestor with a third
    of the non-link text or, without a headline, the innermost container with two thirds of it.
    """
    ancestors = _ancestors(headline)
    total_chars = char_counts[elements[0]]
    for kind in (ElementKind.ARTICLE, ElementKind.MAIN):
        if declared_ancestor := next(
            (elem for elem in ancestors if elem.mark is kind), None
        ):
            return declared_ancestor
        declared = [elem for elem in elements if elem.mark is kind and not kinds[elem]]
        largest = max(declared, key=char_counts.__getitem__, default=None)
        if largest and (
            3 * char_counts[largest] > total_chars
            or len(declared) == 1
            and not headline
        ):
            return largest
    for elem in ancestors:
        if (
            char_counts[elem] > char_counts[headline]
            and 3 * char_counts[elem] >= total_chars
            and elem.tag not in _PAGE_TAGS
        ):
            return elem
    if headline and not kinds[headline]:
        return elements[0]
    child_counts = Counter(elem.outer for elem in elements if char_counts[elem])
    containers = (
        elem
        for elem in reversed(elements)
        if child_counts[elem] and 3 * char_counts[elem] > 2 * total_chars
    )
    return next(containers, elements[0])
