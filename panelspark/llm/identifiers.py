"""Detect email addresses, IP addresses, card numbers and phone numbers in text in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Domains are matched first because searching for local parts takes quadratic time on long words.
    """
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` per identifier, ordered by ``IDENTIFIER_KINDS``, then position.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is not
    retried.
    """
    identifiers = [("email", *span) for span in _find_email_spans(text)]
    numeric_rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        identifiers += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return identifiers


def normalise_identifier(kind: str, value: str) -> str:
    """Return a canonical ``kind:value`` key: digits only for cards and phones, else lowercase."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"
