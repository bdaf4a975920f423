"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier assigns each block its log odds of being content, which become the capacity of its edge
to the source or sink. Adjacent blocks and DOM siblings are connected by edges, so a short line among
paragraphs is kept and an isolated sentence among menus is dropped. Maximum flow then finds the
labelling with the lowest total cost.

The log odds combine a block's page region, derived from the markup, with its shape features. The
shape term is learned from the corpus itself, using blocks that the markup identifies as examples.

Edge cases: null, empty or all-boilerplate HTML produces empty text. A block is excluded when the
costs tie. Pages are processed row by row, so null ids, null URLs and duplicate rows are preserved.
Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from feetrace.llm.min_cut import min_cut_source_side
from feetrace.llm.page_layout import PageRegion, assign_regions, tree_distance
from feetrace.llm.rows import bounded_sample
from feetrace.llm.text import sanitize_text
from feetrace.llm.workers import map_texts

# Log odds of being content.
_REGION_LOG_ODDS = {
    PageRegion.FURNITURE: -12.0,
    PageRegion.ELSEWHERE: -4.0,
    PageRegion.INFERRED_ARTICLE: 1.5,
    PageRegion.DECLARED_ARTICLE: 4.5,
}
_TEXT_TAG_LOG_ODDS = 1.0
_HEADLINE_LOG_ODDS = 2.0
_LINK_LIST_LOG_ODDS = -6.0
_MAX_SHAPE_LOG_ODDS = 2.5
# Edge cut costs for adjacent blocks (indexed by tree distance) and for non-adjacent siblings.
_NEIGHBOUR_COSTS = (1.5, 1.2, 1.2, 0.5, 0.3, 0.1)
_SIBLING_COST = 0.6
_CAPACITY_UNIT = 0.01

_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Per-shape counts are smoothed towards a heuristic prior with the weight of this many blocks.
_PRIOR_BLOCKS = 50

Shape = tuple[int, int, int]


def get_block_shape(block: Block) -> Shape:
    """Return a block's length bucket (0-6), link density bucket (0-3) and sentence-ending flag."""
    length_bucket = min((len(block.text) // 8).bit_length(), 6)
    return (
        length_bucket,
        min(int(4 * block.link_share), 3),
        int(block.text.endswith(_SENTENCE_ENDS)),
    )


@dataclass(frozen=True)
class BlockClassifier:
    """Scores blocks using counts keyed by `(*shape, label)`, where label 1 means content."""

    counts: Mapping[tuple[int, ...], int] = field(default_factory=dict)

    def odds(self, block: Block, region: PageRegion) -> float:
        """Return the log odds that `block` is content."""
        shape = get_block_shape(block)
        tag = block.element.tag
        length_bucket, link_bucket, ends_sentence = shape
        prior = _PRIOR_BLOCKS / (
            1 + exp(2.5 - 0.8 * length_bucket + 1.5 * link_bucket - ends_sentence)
        )
        content_count = self.counts.get((*shape, 1), 0) + prior
        boilerplate_count = self.counts.get((*shape, 0), 0) + _PRIOR_BLOCKS - prior
        return (
            _REGION_LOG_ODDS[region]
            + max(
                -_MAX_SHAPE_LOG_ODDS,
                min(log(content_count / boilerplate_count), _MAX_SHAPE_LOG_ODDS),
            )
            + _TEXT_TAG_LOG_ODDS
            * (tag in _PARAGRAPH_TAGS or tag in ("li", "td", "th") and not link_bucket)
            + _HEADLINE_LOG_ODDS * (tag == "h1")
            + _LINK_LIST_LOG_ODDS * (link_bucket == 3 and tag not in _PARAGRAPH_TAGS)
        )


def train_block_classifier(
    pages: DataFrame, sample_pages: int = 2_000
) -> BlockClassifier:
    """Fit the classifier on at most `sample_pages` pages, deriving labels from their markup."""

    def extract_examples(html: str) -> list[tuple[int, ...]]:
        blocks, elements = parse_blocks(html)
        return [
            (*get_block_shape(block), int(region is PageRegion.DECLARED_ARTICLE))
            for block, region in zip(blocks, assign_regions(blocks, elements))
            if region in (PageRegion.DECLARED_ARTICLE, PageRegion.FURNITURE)
        ]

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_examples, html_batch.to_pylist()),
            pa.list_(pa.list_(pa.int32())),
        )

    sample = bounded_sample(
        pages.select("page_id", "url", "html"), sample_pages, "page_id", "url"
    )
    examples = map_texts(
        pages.sparkSession, sanitize_text("html"), extract_batch, "array<array<int>>"
    )
    counts = (
        sample.select(examples.alias("all"))
        .select(F.explode("all"))
        .groupBy("col")
        .count()
    )
    return BlockClassifier(
        {tuple(example): count for example, count in counts.collect()}
    )


def extract_content_blocks(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> list[str]:
    """Return the text of each content block, in document order."""
    blocks, elements = parse_blocks(html)
    log_odds = map(classifier.odds, blocks, assign_regions(blocks, elements))
    content_indices = min_cut_source_side(
        [round(score / _CAPACITY_UNIT) for score in log_odds],
        ((u, v, round(cost / _CAPACITY_UNIT)) for u, v, cost in _block_edges(blocks)),
    )
    return [blocks[i].text for i in sorted(content_indices)]


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Return `page_id`, `url` and main `text` for each row, with blank lines between blocks."""

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        content_blocks = (
            extract_content_blocks(html, classifier) for html in html_batch.to_pylist()
        )
        return pa.array(map("\n\n".join, content_blocks), pa.string())

    text = map_texts(pages.sparkSession, sanitize_text("html"), extract_batch, "string")
    return pages.select("page_id", "url", text.alias("text"))


def _block_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges to each block's predecessor and, if not adjacent, previous sibling."""
    last_by_parent: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance = tree_distance(
                blocks[i - 1].element, block.element, len(_NEIGHBOUR_COSTS) - 1
            )
            yield i - 1, i, _NEIGHBOUR_COSTS[distance]
        if (sibling := last_by_parent.get(block.element.outer, i)) < i - 1:
            yield sibling, i, _SIBLING_COST
        last_by_parent[block.element.outer] = i
