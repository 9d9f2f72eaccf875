"""Regex patterns for standard PII formats, and validators that detections of each kind must pass."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_OBFUSCATED_AT_RE = re.compile(r" ?[\[({](?:at|@)[\])}] ?| (?:at|@) ", re.IGNORECASE)
_OBFUSCATED_DOT_RE = re.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", re.IGNORECASE)
_EMAIL_RE = re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+")
_PHONE_RE = re.compile(r"[+(0-9][ ()./0-9-]+[0-9]")
_IPV4_RE = re.compile(r"[0-9]+(\.[0-9]+){3}")


class Span(NamedTuple):
    """A character range in a text that contains one kind of PII."""

    kind: str
    start: int
    end: int


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of a card number, a multiple of 10 if the number is valid."""
    return sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2]
    )


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_card_number(found: str, least_digits: int = 16) -> bool:
    digits = _extract_digits(found)
    return least_digits <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0


def _has_three_digit_octets(found: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in found.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_plausible_email(found: str) -> bool:
    return bool(
        _EMAIL_RE.fullmatch(
            _OBFUSCATED_DOT_RE.sub(".", _OBFUSCATED_AT_RE.sub("@", found))
        )
    )


def _is_plausible_ip(found: str) -> bool:
    try:
        return not ipaddress.ip_address(
            _OBFUSCATED_DOT_RE.sub(".", found)
        ).is_unspecified
    except ValueError:
        return False


def _is_plausible_phone(found: str) -> bool:
    is_formatted = _PHONE_RE.fullmatch(found) and not (
        found.isdigit() or _IPV4_RE.fullmatch(found)
    )
    return bool(is_formatted) and 9 <= len(_extract_digits(found)) <= 14


@dataclass(frozen=True)
class PiiPattern:
    """The standard format of one kind of PII: a regex `pattern` whose matches must pass `valid`.

    `plausible` is a looser check for non-standard formats. `leading` is the character class that
    the pattern repeats at its start.
    """

    pattern: str
    valid: Callable[[str], bool]
    plausible: Callable[[str], bool]
    leading: str | None = None

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches that pass validation.

        A pattern that fails at the start of a run of `leading` characters fails throughout that
        run. Skipping the rest of the run keeps the search linear.
        """
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.leading}){self.pattern}") if self.leading else regex
        )
        position = 0
        while match := regex.match(text, position) or run_start_regex.search(
            text, position
        ):
            position = match.end()
            if self.valid(match[0]):
                yield match


PII_PATTERNS = {
    "email": PiiPattern(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        valid=bool,
        plausible=_is_plausible_email,
        leading="[A-Za-z0-9._%+-]",
    ),
    "ip": PiiPattern(
        r"[0-9]+(\.[0-9]+){3}",
        valid=_has_three_digit_octets,
        plausible=_is_plausible_ip,
        leading="[0-9]",
    ),
    "card": PiiPattern(
        r"[0-9]([ -]?[0-9])+",
        valid=_is_card_number,
        plausible=lambda found: bool(_PHONE_RE.fullmatch(found))
        and _is_card_number(found, 15),
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=lambda found: 8 <= len(_extract_digits(found)) <= 15,
        plausible=_is_plausible_phone,
    ),
}


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's regex-matched spans, by kind and start. Different kinds may overlap."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pii_pattern in PII_PATTERNS.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, pii_pattern.pattern)
        ).to_pylist():
            matches = pii_pattern.matches(texts[text_idx].as_py())
            spans[text_idx] += [Span(kind, *match.span()) for match in matches]
    return spans
