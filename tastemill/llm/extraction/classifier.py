"""Linear classifier that scores blocks as content or boilerplate from text and outline features."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass, fields

from tastemill.llm.extraction.blocks import Block, Element
from tastemill.llm.extraction.outline import (
    PARAGRAPH_CHARS,
    Outline,
    ends_with_punctuation,
    match_boilerplate_names,
)

_NOTICE_RE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)"
    r"|our newsletter|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABELS = frozenset(
    {"ad", "advert", "advertisement", "sponsored", "sponsored content"}
)


@dataclass(frozen=True)
class Weights:
    """Linear classifier weights, in hundredths of the log-odds that a block is content. The
    defaults were fitted with `train_weights` on synthetic pages covering many layouts.

    The weights from `core` to `inset` correspond to the `Outline` flags. `bare_inset` applies to
    inset text outside a paragraph, and `closing_inset` to an inset after the main text flow.
    `length` and `links` scale with the block's length and link density.

    The penalty for labeling two consecutive blocks differently is `neighbors`, plus `proximity`
    divided by their distance in the tree.
    """

    bias: int = -899
    core: int = 1075
    furniture: int = -1060
    named: int = -941
    hinted: int = -479
    thread: int = -1151
    inset: int = -330
    bare_inset: int = -879
    closing_inset: int = -612
    length: int = 304
    punctuated: int = 143
    headline: int = 474
    links: int = -295
    link_list: int = -475
    link_item: int = -508
    notice: int = -801
    advert_label: int = -619
    neighbors: int = 20
    proximity: int = 100


# Names of the per-block feature weights, in the order returned by `extract_block_features`.
FEATURES = tuple(field.name for field in fields(Weights))[:-2]
get_feature_weights = operator.attrgetter(*FEATURES)


def score_blocks(
    elements: Sequence[Element], blocks: Sequence[Block], weights: Weights
) -> list[int]:
    """Return a score for each block. Positive scores indicate content."""
    coefs = get_feature_weights(weights)
    return [
        round(sum(map(operator.mul, coefs, row)))
        for row in extract_block_features(elements, blocks)
    ]


def extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[tuple[float, ...]]:
    """Return each block's feature vector, in `FEATURES` order, with values between 0 and 1."""
    outline = Outline(elements, blocks)

    def is_in_main_flow(block: Block) -> bool:
        element_idx = block.element
        is_excluded = (
            outline.in_inset[element_idx]
            or outline.in_furniture[element_idx]
            or outline.in_named[element_idx]
        )
        return outline.in_core[element_idx] and not is_excluded and block.link_share < 1

    last_flow_idx = max(
        (i for i, block in enumerate(blocks) if is_in_main_flow(block)), default=0
    )

    def build_feature_vector(block_idx: int, block: Block) -> tuple[float, ...]:
        element_idx = block.element
        is_short = len(block.text) < PARAGRAPH_CHARS
        strong_match, weak_match = match_boilerplate_names(block.names)
        is_paragraph = outline.in_core[element_idx] and not outline.is_bare(block)
        return (
            1,
            outline.in_core[element_idx],
            outline.in_furniture[element_idx],
            outline.in_named[element_idx] or strong_match,
            outline.in_hinted[element_idx] or weak_match,
            outline.in_thread[element_idx],
            outline.in_inset[element_idx],
            (outline.in_inset[element_idx] or bool(block.names))
            and outline.is_bare(block),
            outline.in_inset[element_idx] and block_idx > last_flow_idx,
            min(len(block.text) / PARAGRAPH_CHARS, 1),
            ends_with_punctuation(block),
            elements[element_idx].tag == "h1",
            block.link_share,
            block.link_share > 0.6 and block.n_links >= 3,
            block.link_share > 0.6 and elements[element_idx].tag == "li",
            is_short and not is_paragraph and _NOTICE_RE.search(block.text) is not None,
            is_short and block.text.lower() in _ADVERT_LABELS,
        )

    return [build_feature_vector(i, block) for i, block in enumerate(blocks)]
