"""Page layout analysis: locate the article container and classify the remaining regions.

The article container (the core) is selected from body text, headings and position. Tags and names
only bias that selection. Those of the core's ancestors are ignored afterwards, because they
describe the layout or state of the whole page rather than a region of it.
"""

import itertools
import math
import re
from collections import Counter
from collections.abc import Sequence

from tastemill.llm.extraction.blocks import HEADING_TAGS, Block, Element

# Keywords in ids, classes and roles: strong boilerplate indicators, weak indicators that may also
# be an article's topic, and indicators of the article itself.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense adslot advert adverts advertisement aside breadcrumb breadcrumbs byline comment"
    " commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer"
    " gdpr login menu menubar modal nav navbar navigation newsletter notice overlay pager"
    " pagination popup promo replies respond share sidebar signup sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_BOILERPLATE_HINT_WORDS = _BOILERPLATE_WORDS | frozenset(
    "advertising alert banner copyright disclaimer discussion foot form masthead rail recommended"
    " related reply search sharing side social tags trending".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")

# Elements that HTML defines as outside the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Elements that form all or part of a single text unit, as opposed to containers of several.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_ROOT_TAGS = ("", "html", "body")

# Score multiplier for a candidate container that starts with the given heading.
_HEADING_FACTORS = {"h1": 3.0, "h2": 2.0, "h3": 1.5}
# Length of a full paragraph, and maximum length of a label such as a name or date, in characters.
PARAGRAPH_CHARS, _LABEL_CHARS = 300, 40


def match_boilerplate_names(names: str) -> tuple[bool, bool]:
    """Return whether any name is at least half boilerplate words (a strong match), and whether any
    contains a hint word (a weak match)."""
    if not names:
        return False, False
    token_sets = [_tokenize_names(name) for name in names.split()]
    strong_match = any(
        words and 2 * len(words & _BOILERPLATE_WORDS) >= len(words)
        for words in token_sets
    )
    return strong_match, any(words & _BOILERPLATE_HINT_WORDS for words in token_sets)


def ends_with_punctuation(block: Block) -> bool:
    """Return whether the block ends with sentence-final punctuation or a colon."""
    return block.text.rstrip("\"'”’»)").endswith((".", "!", "?", ":", "。"))


class Outline:
    """Per-element flags for the page regions that each element belongs to.

    - `in_core`: in the article container, or the headline directly above it.
    - `in_furniture`: in tag-identified boilerplate, such as a menu, footer, form or page header.
    - `in_named`, `in_hinted`: in an element with a strong or weak `match_boilerplate_names` match.
    - `in_thread`: in one of several similar siblings that each have a label, such as comments.
    - `in_inset`: in a named `div` inside the core but outside its main text flow.
    """

    def __init__(self, elements: Sequence[Element], blocks: Sequence[Block]) -> None:
        self.elements, self.blocks = elements, blocks
        self._prose = self._own(
            [len(block.text) * (1 - block.link_share) for block in blocks]
        )
        self._n_blocks = self._totals(self._own([1] * len(blocks)))
        self._in_article = self._inside(
            [element.tag == "article" for element in elements]
        )
        is_boilerplate = list(map(self._is_furniture, elements))
        strong_matches, weak_matches = zip(
            *(match_boilerplate_names(element.names) for element in elements)
        )
        # Ignore weak matches on sections: they are named after topics, which may be hint words.
        weak_matches = [
            match and element.tag != "section"
            for match, element in zip(weak_matches, elements)
        ]
        is_form = [element.tag == "form" for element in elements]
        is_record = self._records()

        is_unlikely = [any(flags) for flags in zip(strong_matches, is_form, is_record)]
        best_idx = self._best_container(self._inside(is_boilerplate), is_unlikely)
        self.in_core = self._core_flags(
            None if best_idx is None else self._around(best_idx)
        )
        core_path = set() if best_idx is None else set(self._path(best_idx))

        def propagate_flags(flags: Sequence[bool]) -> list[bool]:
            return self._inside(
                [flag and i not in core_path for i, flag in enumerate(flags)]
            )

        self.in_furniture = propagate_flags(
            [any(flags) for flags in zip(is_boilerplate, is_form)]
        )
        self.in_named, self.in_hinted, self.in_thread = map(
            propagate_flags, (strong_matches, weak_matches, is_record)
        )
        self.in_inset = self._insets(core_path)

    def is_bare(self, block: Block) -> bool:
        """Return whether a block is directly in a container, not a paragraph, list item or cell."""
        tag = self.elements[block.element].tag
        return tag not in _TEXT_TAGS and tag not in _TABLE_TAGS

    def _is_furniture(self, element: Element) -> bool:
        """Return whether an element is structural boilerplate.

        A header inside an article holds its title and is not boilerplate. An article nested in
        another is treated as a comment.
        """
        is_in_article = self._in_article[element.parent]
        words = _tokenize_names(element.names)
        if element.tag == "header" or (
            words == {"header"} and element.tag not in _ROOT_TAGS
        ):
            return not is_in_article and not (words & _CONTENT_WORDS) - {"main"}
        return element.tag in _BOILERPLATE_TAGS or (
            element.tag == "article" and is_in_article
        )

    def _records(self) -> list[bool]:
        """Flag similar siblings that each contain a label or link plus other text, but no title."""

        def is_label(block: Block) -> bool:
            is_short = len(block.text) <= _LABEL_CHARS and not ends_with_punctuation(
                block
            )
            is_plain_text = self.is_bare(block) or self.elements[block.element].tag in (
                "p",
                "li",
            )
            return block.link_share == 1 or (is_short and is_plain_text)

        n_labels = self._totals(self._own(list(map(is_label, self.blocks))))
        n_titles = self._totals(
            [element.tag in ("h1", "h2") for element in self.elements]
        )
        signatures = {
            i: (element.parent, element.tag, _tokenize_names(element.names))
            for i, element in enumerate(self.elements)
            if 0 < n_labels[i] < self._n_blocks[i] <= 5 * n_labels[i]
            and element.tag in ("article", "div", "li")
            and not n_titles[i]
        }
        counts = Counter(signatures.values())
        return [counts[signatures.get(i)] > 1 for i in range(len(self.elements))]

    def _best_container(
        self, is_excluded: Sequence[bool], is_unlikely: Sequence[bool]
    ) -> int | None:
        """Return the index of the highest-scoring article container, or None if there is none.

        The score grows with the square root of the non-link text length, where text in child
        containers counts half. A leading heading raises it, and text before the container lowers it.
        """
        elements = self.elements
        containers = [0] * len(self.elements)
        for i, element in enumerate(elements):
            is_multi_block = self._n_blocks[i] > 1 and element.tag not in _TEXT_TAGS
            is_container = is_multi_block or element.tag in ("article", "main")
            containers[i] = i if is_container else containers[element.parent]

        char_counts: Counter[int] = Counter()
        boosts: dict[int, float] = {}
        text_offsets: dict[int, float] = {}
        offset = 0.0
        prev_boost = 1.0
        in_unlikely = self._inside(is_unlikely)
        for block in self.blocks:
            element_idx = block.element
            container = containers[block.element]
            if is_excluded[element_idx] or (
                in_unlikely[element_idx] and not in_unlikely[container]
            ):
                continue
            n_chars = len(block.text) * (1 - block.link_share)
            boost = _HEADING_FACTORS.get(elements[element_idx].tag, 1.0)
            boosts[container] = max(
                boost, boosts.get(container, boost if boost > 1 else prev_boost)
            )
            char_counts[container] += n_chars
            text_offsets.setdefault(container, offset)
            if container and not is_unlikely[container]:
                parent_container = containers[elements[container].parent]
                char_counts[parent_container] += n_chars / 2
                text_offsets.setdefault(parent_container, offset)
            offset, prev_boost = offset + n_chars, boost

        in_landmark = self._inside(list(map(_is_landmark, elements)))

        def score_container(idx: int) -> float:
            text_score = char_counts[idx] / (
                1 + text_offsets[idx] / (2 * PARAGRAPH_CHARS)
            )
            markup_weight = (1 + in_landmark[idx] / 2 + 3 * self._in_article[idx]) / (
                1 + 2 * in_unlikely[idx]
            )
            return math.sqrt(text_score) * boosts.get(idx, 1.0) * markup_weight

        # An article with a headline takes precedence, even over a much longer comment thread.
        titled_articles = [
            i for i in +char_counts if self._in_article[i] and boosts.get(i) == 3
        ]
        return max(titled_articles or +char_counts, key=score_container, default=None)

    def _around(self, container_idx: int) -> int:
        """Expand a container to its enclosing article or, for a section, to its parent container."""
        path = self._path(container_idx)
        articles = (i for i in path if self.elements[i].tag == "article")
        fallbacks = (
            i
            for i, parent in itertools.pairwise(path)
            if self.elements[i].tag != "section"
            or self.elements[parent].tag in _ROOT_TAGS
        )
        return next(itertools.chain(articles, fallbacks), container_idx)

    def _core_flags(self, core_idx: int | None) -> list[bool]:
        if core_idx is None:
            return [False] * len(self.elements)
        flags = self._inside(
            [
                _is_core_or_similar_sibling(self.elements[core_idx], other)
                for other in self.elements
            ]
        )
        tags = [
            self.elements[block.element].tag
            for block in self.blocks
            if flags[block.element]
        ]
        if "h1" not in tags:
            title_tags = (
                ("h1",) if HEADING_TAGS.intersection(tags[:1]) else ("h1", "h2")
            )
            for prev_idx, next_idx in itertools.pairwise(
                block.element for block in self.blocks
            ):
                flags[prev_idx] |= (
                    self.elements[prev_idx].tag in title_tags and flags[next_idx]
                )
        return flags

    def _insets(self, core_path: set[int]) -> list[bool]:
        """Flag elements in named `div`s that are inside the core but outside its main text flow.

        A `div` is part of the main flow if it has a content name, shares its names with a `div` on
        `core_path`, or if the `div`s with its names hold most of the text.
        """
        div_names = [""] * len(self.elements)
        for i, element in enumerate(self.elements):
            is_named_div = (
                element.tag == "div" and element.names and self.in_core[element.parent]
            )
            element_names = (
                "" if is_named_div and _is_landmark(element) else element.names
            )
            div_names[i] = element_names if is_named_div else div_names[element.parent]
        char_counts: Counter[str] = Counter()
        for name, n_chars in itertools.compress(
            zip(div_names, self._prose), self.in_core
        ):
            char_counts[name] += n_chars
        threshold = 0.6 * char_counts.total()
        flow_names = {
            "",
            *(div_names[i] for i in core_path),
            *(name for name in char_counts if char_counts[name] > threshold),
        }
        return [name not in flow_names for name in div_names]

    def _path(self, element_idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, ending at the root."""
        path = [element_idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def _inside(self, flags: Sequence[bool]) -> list[bool]:
        """Propagate each element's flag to all of its descendants."""
        result = list(flags)
        for i, element in enumerate(self.elements):
            result[i] = result[i] or result[element.parent]
        return result

    def _own(self, block_values: Sequence[float]) -> list[float]:
        """Sum per-block values by the element that directly contains each block."""
        result = [0.0] * len(self.elements)
        for block, value in zip(self.blocks, block_values):
            result[block.element] += value
        return result

    def _totals(self, element_values: Sequence[float]) -> list[float]:
        """Sum per-element values over each element's subtree."""
        result = list(element_values)
        for i in range(len(result) - 1, 0, -1):
            result[self.elements[i].parent] += result[i]
        return result


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(map(str.lower, _WORD_RE.findall(names))) if names else frozenset()


def _is_landmark(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        _tokenize_names(element.names) & _CONTENT_WORDS
    )


def _is_core_or_similar_sibling(core: Element, other: Element) -> bool:
    """Return whether `other` is the core or a sibling with matching markup, as is common for sections."""
    if core.tag == "section":
        return (other.tag, other.parent) == (core.tag, core.parent)
    return other is core or (
        bool(core.names) and core.tag != "article" and other == core
    )
