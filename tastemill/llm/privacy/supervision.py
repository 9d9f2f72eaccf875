"""Weak supervision: generate labeled PII spans from an unlabeled corpus.

Corpus excerpts are labeled with the regex patterns. To cover formats the patterns miss, synthetic
PII values are inserted between words, along with hard negatives such as dates, prices, versions and
hashes. Human-labeled spans can supplement or replace these examples.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tastemill.llm.arrays import iter_text_slices
from tastemill.llm.frames import sample_by_hash
from tastemill.llm.privacy.patterns import (
    SPANS_SCHEMA,
    SPANS_TYPE,
    Span,
    luhn_checksum,
    find_pattern_spans,
)
from tastemill.llm.words import text_or_empty
from tastemill.plans.scratch import materialize_with_count

# Templates for synthetic values. # is a digit, <n> a digit from 2 to 9, <byte> a number up to 255,
# <hex> up to four hex digits, <word> a word, <user> an email username and <top> a top-level domain.
PII_TEMPLATES = {
    "email": (
        "<user>@<word>.<top>",
        "<user>@<word>#.<word>.<top>",
        "<user> [at] <word> [dot] <top>",
        "<user>[at]<word>[dot]<top>",
        "<user> (at) <word> (dot) <top>",
        "<user>(at)<word>.<top>",
        "<user> [at] <word>.<word>.<top>",
        "<user> @ <word>.<top>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "<byte>[.]<byte>[.]<byte>[.]<byte>",
        "<byte>.<byte>.<byte>[.]<byte>",
        "2###:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>",
        "2###:<hex>::<hex>:<hex>",
    ),
    "card": (
        "<n>###############",
        "<n>### #### #### ####",
        "<n>###-####-####-####",
        "<n>###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (<n>##) ###-####",
        "+<n># ## #### ####",
        "+<n>##########",
        "(<n>##) ###-####",
        "<n>##-###-####",
        "<n>##.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "######",
    "##########",
    "(19##)",
    "19##-20##",
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/20##",
    "1#:##:##",
    "#.#.",
    "v#.##.#",
    "$#,###.##",
    "## ### ###",
    "+##.#%",
    "978-#-###-#####-#",
    "<hex><hex><hex><hex><hex><hex><hex>",
    '<word> = "<hex><hex><hex><hex><hex><hex>"',
    "@<word>",
    "[<word>]",
    "(<word>)",
    "www.<word>.<top>",
    "https://<word>.<top>/<word>",
    "<user>",
    "<noise>",
)
_EMAIL_USER_TEMPLATES = (
    "<word>",
    "<word>.<word>",
    "<word>_<word>",
    "<word>##",
    "<word>.##",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "info")

_PLACEHOLDER_RE = re.compile(r"#|<\w+>")
_EXCERPT_CHARS = 56
_LABELED_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})


def build_weakly_labeled_examples(
    docs: DataFrame,
    max_documents: int = 2_000,
    n_examples: int = 12_000,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Build about `n_examples` tagger training rows, each with a short `text` and its `spans`.

    Examples come from at most `max_documents` distinct texts, sampled by hash. Null text is treated
    as empty, other columns are ignored, and an empty input produces no examples.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    sample, n_texts = materialize_with_count(sample_by_hash(texts, max_documents, seed))
    n_per_text = -(-n_examples // max(n_texts, 1))

    def make_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            examples = []
            for row, spans in zip(rows.to_pylist(), find_pattern_spans(rows["text"])):
                rng = random.Random(row["lot"])
                examples += [
                    _make_example(row["text"], spans, rng) for _ in range(n_per_text)
                ]
            yield pa.RecordBatch.from_pylist(examples, _LABELED_SCHEMA)

    seeded = sample.withColumn("lot", xxhash64(lit(seed), "text"))
    return seeded.mapInArrow(make_examples, f"text string, spans {SPANS_SCHEMA}")


def generate_synthetic_value(
    kind: str | None, words: list[str], rng: random.Random
) -> str:
    """Generate a PII value of `kind`, or a hard negative for None. It may reuse some of `words`."""

    def random_string(alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len)))

    def random_word() -> str:
        reuse_word = words and rng.random() < 0.5
        word = (
            rng.choice(words)
            if reuse_word
            else random_string(string.ascii_lowercase, 2, 9)
        )
        return word.capitalize() if rng.random() < 0.1 else word

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "<n>": lambda: random_string(string.digits[2:], 1, 1),
        "<byte>": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "<hex>": lambda: random_string("0123456789abcdef", 2, 4),
        "<word>": random_word,
        "<user>": lambda: render_template(rng.choice(_EMAIL_USER_TEMPLATES)),
        "<top>": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "<noise>": lambda: random_string(
            f"{string.ascii_letters}{string.punctuation}0123é语", 1, 14
        ),
    }

    def render_template(template: str) -> str:
        return _PLACEHOLDER_RE.sub(lambda match: generators[match[0]](), template)

    value = render_template(
        rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES)
    )
    if kind == "card":
        return (
            f"{value[:-1]}{-luhn_checksum(re.sub('[^0-9]', '', value[:-1]) + '0') % 10}"
        )
    return value


def _make_example(text: str, pattern_spans: list[Span], rng: random.Random) -> dict:
    """Sample an excerpt and label its `pattern_spans`, or insert synthetic values if it has none."""
    anchor_on_span = pattern_spans and rng.random() < 0.3
    anchor = (
        rng.choice(pattern_spans).start if anchor_on_span else rng.randint(0, len(text))
    )
    start = max(anchor - rng.randrange(_EXCERPT_CHARS), 0)
    end = start + _EXCERPT_CHARS
    if overlapping := [
        span for span in pattern_spans if span.start < end and start < span.end
    ]:
        start = min(start, *(span.start for span in overlapping))
        end = max(end, *(span.end for span in overlapping))
        spans = [
            Span(kind, begin - start, stop - start) for kind, begin, stop in overlapping
        ]
        return {"text": text[start:end], "spans": spans}

    tokens = text[start:end].split(" ")
    words = re.findall("[a-z]{2,10}", text[start:end])
    kind = rng.choice([*PII_TEMPLATES, "email", "phone", None, None])
    for _ in range(rng.randint(0, 1 if kind else 3)):
        tokens[rng.randrange(len(tokens))] = generate_synthetic_value(None, words, rng)
    if kind is None:
        return {"text": " ".join(tokens), "spans": []}
    insert_idx = rng.randint(0, len(tokens))
    opening, closing = rng.choice([("", "")] * 6 + [("", "."), ("", ","), "<>", '""'])
    prefix = " ".join([*tokens[:insert_idx], opening])
    value = generate_synthetic_value(kind, words, rng)
    span = Span(kind, len(prefix), len(prefix) + len(value))
    return {
        "text": prefix + value + " ".join([closing, *tokens[insert_idx:]]),
        "spans": [span],
    }
