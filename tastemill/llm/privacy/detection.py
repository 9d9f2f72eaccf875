"""The personal data of whole texts, and the texts without it.

Only the text column is read and nothing is shuffled. Null and empty texts have no spans, texts of
any length are read whole, and repeated rows get the same result each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tastemill.llm.arrays import iter_text_slices
from tastemill.llm.privacy.patterns import (
    PII_PATTERNS,
    SPANS_TYPE,
    Span,
    find_pattern_spans,
)
from tastemill.llm.privacy.tagger import Tagger
from tastemill.llm.words import text_or_empty

_DETECTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean, by_tagger: boolean>>"
_DETECTOR_FIELDS = [pa.field(name, pa.bool_()) for name in ("by_pattern", "by_tagger")]
_DETECTIONS_TYPE = pa.list_(pa.struct([*SPANS_TYPE.value_type, *_DETECTOR_FIELDS]))


def detect_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    """A text's spans by kind and start, each found `by_pattern`, `by_tagger` or by both.

    Every match of the patterns counts. The tagger adds the spans that overlap none of those and
    could be what it takes them for: it cannot add up a check digit, so that is done afterwards.
    """

    @arrow_udf(_DETECTIONS_SCHEMA)
    def find_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_text_slices(texts):
                yield pa.array(_detect_spans(texts[part], tagger), _DETECTIONS_TYPE)

    return find_personal_data(text_or_empty(text))


def masked(text: Column | str, spans: Column | str) -> Column:
    """The text with each of its `spans` replaced by its kind, as in `<email>`.

    Spans that overlap become one mask, named after the first. Null is the empty text, or no spans.
    """

    @arrow_udf("string")
    def mask_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            for part in iter_text_slices(texts):
                rows = map(_mask_text, texts[part].to_pylist(), found[part].to_pylist())
                yield pa.array(rows, pa.string())

    return mask_spans(text_or_empty(text), spans)


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    order = list(dict.fromkeys([*PII_PATTERNS, *tagger.kinds]))
    finds = []
    for text, matched, tagged in zip(
        texts, find_pattern_spans(texts), tagger.tag(texts)
    ):
        confirmed = set(tagged)
        own = [(*span, True, span in confirmed) for span in matched]
        if tagged:
            own += [
                (*span, False, True)
                for span in _filter_tagger_spans(text.as_py(), matched, tagged)
            ]
        finds.append(sorted(own, key=lambda find: (order.index(find[0]), find[1])))
    return finds


def _filter_tagger_spans(
    text: str, matched: list[Span], tagged: list[Span]
) -> Iterator[Span]:
    taken = np.zeros(len(text), bool)
    for span in matched:
        taken[span.start : span.end] = True
    for span in tagged:
        kind = PII_PATTERNS.get(span.kind)
        stretch = slice(span.start, span.end)
        if not taken[stretch].any() and (kind is None or kind.plausible(text[stretch])):
            yield span


def _mask_text(text: str, spans: list[dict] | None) -> str:
    pieces, position = [], 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if span["start"] >= position:
            pieces += [text[position : span["start"]], f"<{span['kind']}>"]
        position = max(position, span["end"])
    return "".join([*pieces, text[position:]])
