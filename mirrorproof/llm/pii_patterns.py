"""Regex detection of structured PII: email addresses, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

# These patterns backtrack at most once over any character, regardless of input length.
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each valid match, ordered by start within each kind.

    Matches of the same kind never overlap. Substrings of an invalid match are not retried.
    """
    detectors = (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    )
    return [
        *_find_emails(text),
        *(
            (kind, *match.span())
            for kind, pattern, is_valid in detectors
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for its local part without overlapping a prior address."""
    search_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Validate the digit count and Luhn checksum."""
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return len(digits) in CARD_DIGITS and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return len(_extract_digits(match)) in PHONE_DIGITS


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in string.digits]
