"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# The domain is optional only so that a long run of letters without one is consumed in one match.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every PII span contains a match of this pattern, so texts without a match can be skipped.
PII_PREFILTER_PATTERN = r"@|[0-9][ .-]?[0-9]|\+[0-9]"


class Span(NamedTuple):
    """A code point range from ``start`` to ``end`` (exclusive) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def find_pii_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    detectors = (
        (EMAIL_PATTERN, lambda match: match[1]),
        (IP_PATTERN, lambda match: all(map(_is_valid_octet, match[0].split(".")))),
        (CARD_PATTERN, lambda match: _is_card_number(_extract_digits(match[0]))),
        (PHONE_PATTERN, lambda match: 9 <= len(_extract_digits(match[0])) <= 15),
    )
    for kind, (pattern, is_valid) in zip(PII_KINDS, detectors):
        if pattern is not EMAIL_PATTERN or "@" in text:
            for match in filter(is_valid, pattern.finditer(text)):
                yield Span(kind, *match.span(), f"[{kind.upper()}]")


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0") or "0"
    return len(significant_digits) <= 3 and int(significant_digits) <= 255


def _is_card_number(digits: list[int]) -> bool:
    luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
