"""Fault-tolerant parsing of HTML into a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches a comment, a raw-text or non-rendered element, a tag, or a declaration. Every alternative
# can also terminate at the end of the input, which keeps matching linear in time.
_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)(?:.*?</\1\s*>|.*)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories: block-level, inline, void (no end tag) and non-text. Any other element
# is treated as block-level unless it appears inside running text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main"
    " menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark"
    " math nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var"
    " wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_TAGS_CLOSED_BY_BLOCK = HEADING_TAGS | {"p"}
_PROSE_TAGS = _TAGS_CLOSED_BY_BLOCK | {"li", "pre"}

_SEMANTIC_ATTRIBUTES = ("id", "class", "role", "itemprop")


@dataclass(slots=True)
class Element:
    """A block-level element. `names` joins its semantic attribute values, such as its class."""

    tag: str
    names: str
    parent: int
    depth: int


@dataclass(slots=True)
class Block:
    """The text between two block tags. `element` is the index of the containing element. If a
    single inline element wraps all of the text, `names` holds that inline element's names.
    """

    text: str
    element: int
    link_share: float
    n_links: int
    names: str


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements (root first, parents before children) and blocks in page order."""
    parser = _BlockParser()
    parts = _MARKUP_RE.split(page.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    """An open tag, with the index of its block element and the names of its inline element."""

    tag: str
    element: int
    hidden: bool
    names: str


class _BlockParser:
    """Tracks the stack of open tags and buffers the text of the current block."""

    def __init__(self) -> None:
        self.elements = [Element("", "", 0, 0)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", 0, False, "")]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_texts: list[str] = []
        self._inline_names: set[str] = set()

    def start(self, tag: str, raw_attrs: str) -> None:
        in_foreign_content = self._n_open["math"] or self._n_open["svg"]
        in_text = tag not in _BLOCK_TAGS and (
            self._inline_names or self._current().tag in _PROSE_TAGS
        )
        is_inline = (
            tag in _INLINE_TAGS
            or tag in _NON_TEXT_TAGS
            or in_foreign_content
            or in_text
        )
        if not is_inline:
            self.end_block()
        if tag in _VOID_TAGS or (raw_attrs[-1:] == "/" and raw_attrs[-2:-1] in " \"'"):
            return
        if tag == "a":
            self._close("a")
        while not is_inline and (
            (parent_tag := self._current().tag) in _TAGS_CLOSED_BY_BLOCK
            or parent_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(parent_tag)

        _, element, hidden, parent_names = self._open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        # Ignore the id of a heading or paragraph: it is an anchor named after the topic.
        if tag in _TAGS_CLOSED_BY_BLOCK:
            attributes.pop("id", None)
        names = " ".join(
            attributes[name] for name in _SEMANTIC_ATTRIBUTES if name in attributes
        )
        if not is_inline:
            self.elements.append(
                Element(tag, names, element, self._current().depth + 1)
            )
            element = len(self.elements) - 1
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        self._open.append(
            _OpenTag(tag, element, hidden, (parent_names or names) if is_inline else "")
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_block()
        if tag in HEADING_TAGS and self._current().tag in HEADING_TAGS:
            tag = self._current().tag
        # A misnested inline end tag must not close the blocks opened inside that element.
        self._close(
            tag,
            within_block=tag in _INLINE_TAGS
            and tag != "a"
            and not self._open[-1].hidden,
        )

    def add_text(self, raw_text: str) -> None:
        if not self._open[-1].hidden:
            text = _unescape_html(raw_text)
            self._texts.append(text)
            if text.strip():
                self._inline_names.add(self._open[-1].names)
                if self._n_open["a"]:
                    self._link_texts.append(text)

    def end_block(self) -> None:
        if self._texts:
            text = " ".join("".join(self._texts).split())
            link_text = " ".join(self._link_texts)
            if text:
                link_density = min(len(" ".join(link_text.split())) / len(text), 1.0)
                names = self._inline_names.pop() if len(self._inline_names) == 1 else ""
                element = self._open[-1].element
                n_links = len(self._link_texts)
                self.blocks.append(Block(text, element, link_density, n_links, names))
            self._texts, self._link_texts, self._inline_names = [], [], set()

    def _current(self) -> Element:
        return self.elements[self._open[-1][1]]

    def _close(self, tag: str, within_block: bool = False) -> None:
        """Close the innermost open `tag`, if any, along with all tags still open inside it."""
        remaining = self._n_open[tag] - 1
        while 0 <= remaining < self._n_open[tag]:
            if self._open[-1].element != self._open[-2].element:
                if within_block:
                    return
                self.end_block()
            self._n_open[self._open.pop()[0]] -= 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _unescape_html(text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated but stay out of range."""
    if "&" not in text:
        return text
    return html.unescape(re.sub(r"(?<=&#)0*(\d{1,8})\d*", r"\1", text))
