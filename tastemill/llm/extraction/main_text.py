"""Main text extraction that separates content blocks from boilerplate with a minimum cut.

Classifier scores are the capacities of the source and sink edges. Smoothness edges connect each
block to the next block and to its previous sibling, skipping anything nested in between. As a
result, a link among paragraphs is kept, while the same link among other links is dropped.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tastemill.llm.arrays import iter_text_slices
from tastemill.llm.extraction.blocks import HEADING_TAGS, Block, Element, parse
from tastemill.llm.extraction.classifier import Weights, score_blocks
from tastemill.llm.extraction.min_cut import min_cut_source_set
from tastemill.llm.words import text_or_empty

# Cap on the tree distance between two blocks, in edges.
_MAX_TREE_DISTANCE = 12


def main_text(html: Column | str, weights: Weights = Weights()) -> Column:
    """Extract the article text from a column of full HTML pages of any length.

    Removes menus, headers, footers, sidebars, notices, ads, forms, user comments, hidden elements,
    scripts, styles and markup. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines in page order; `<br>` ends a block.

    Returns an empty string for null or empty pages and for pages without an article. Malformed
    markup is parsed on a best-effort basis. A block whose two labels tie on cost is dropped. The
    result is deterministic, depends only on this column and requires no shuffle.
    """

    @arrow_udf("string")
    def extract_article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for row_slice in iter_text_slices(pages):
                texts = [
                    extract_main_text(page, weights)
                    for page in pages[row_slice].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return extract_article(text_or_empty(html))


def extract_main_text(page: str, weights: Weights = Weights()) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse(page)
    scores = score_blocks(elements, blocks, weights)
    content_indices = min_cut_source_set(
        scores, _smoothness_edges(elements, blocks, weights)
    )
    return "\n".join(blocks[i].text for i in sorted(content_indices))


def _smoothness_edges(
    elements: Sequence[Element], blocks: Sequence[Block], weights: Weights
) -> Iterator[tuple[int, int, int]]:
    last_block_by_parent: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(elements, blocks[i - 1].element, block.element)
            if elements[blocks[i - 1].element].tag in HEADING_TAGS - {"h1"}:
                # A subheading should get the same label as the block that follows it.
                yield i - 1, i, 3 * weights.proximity
            yield i - 1, i, weights.neighbors + weights.proximity // max(
                distance - 1, 1
            )
        parent = elements[block.element].parent
        if last_block_by_parent.get(parent, i) < i - 1:
            yield last_block_by_parent[parent], i, weights.proximity // 2
        last_block_by_parent[parent] = i


def _tree_distance(elements: Sequence[Element], a: int, b: int) -> int:
    distance = 0
    while a != b and distance < _MAX_TREE_DISTANCE:
        if elements[a].depth < elements[b].depth:
            a, b = b, a
        a, distance = elements[a].parent, distance + 1
    return distance
