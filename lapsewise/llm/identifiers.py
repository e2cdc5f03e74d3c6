"""Detect direct identifiers (PII) in text by pattern matching."""

import re
import string
from collections.abc import Collection, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
NAME = "name"

_MAILBOX_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_CANDIDATE = re.compile(rb"[+0-9][+0-9 ().-]{6,}")
_IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_WORD_BYTE = rb"[0-9A-Za-z\x80-\xff]"


class Identifier(NamedTuple):
    """A byte span that identifies a person, account or device."""

    kind: str
    start: int
    end: int

    def entity(self, text: bytes) -> bytes:
        """Return a normalized entity key that ignores case and number formatting."""
        value = text[self.start : self.end]
        value = (
            _extract_digits(value) if self.kind in ("card", "phone") else value.lower()
        )
        return self.kind.encode() + b":" + value


def _extract_digits(number: bytes) -> bytes:
    return number.translate(None, b"+ ().-")


def _is_ip(address: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in address.split(b".")]
    return all(len(octet) <= 3 and int(b"0" + octet) <= 255 for octet in octets)


def _is_card(number: bytes) -> bool:
    if not 12 <= len(number := _extract_digits(number)) <= 19:
        return False
    digits = [byte - ord("0") for byte in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_phone(number: bytes) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _find_emails(text: bytes) -> Iterator[Identifier]:
    """Find emails by scanning outwards from each @. Unlike a single regex, this is always O(n)."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text) if b"@" in text else ():
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_BYTES))
        min_start = domain.end() if start < at_index else at_index + 1
        if start < at_index:
            yield Identifier("email", start, domain.end())


def name_pattern(names: Collection[str]) -> re.Pattern[bytes] | None:
    """Compile a whole-word, ASCII case-insensitive regex for ``names``, or return None if empty."""
    choices = [
        re.escape(name.encode())
        for name in sorted(names, key=len, reverse=True)
        if name
    ]
    pattern = b"(?<!%b)(?:%b)(?!%b)" % (_WORD_BYTE, b"|".join(choices), _WORD_BYTE)
    return re.compile(pattern, re.IGNORECASE) if choices else None


def find_identifiers(
    text: bytes, name_regex: re.Pattern[bytes] | None = None
) -> list[Identifier]:
    """Return the identifiers in UTF-8 text, sorted by start offset and then in ``KINDS`` order.

    Within a kind, candidates are leftmost and non-overlapping. IP addresses require octets up to
    255, cards 12 to 19 digits with a valid Luhn checksum, and phone numbers a leading plus and 9
    to 15 digits. Invalid candidates are discarded without retrying their substrings.
    """
    found = list(_find_emails(text))
    numeric_spans = [
        candidate.span() for candidate in _NUMERIC_CANDIDATE.finditer(text)
    ]
    numeric_rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        matches = (
            match for span in numeric_spans for match in pattern.finditer(text, *span)
        )
        found += [
            Identifier(kind, *match.span()) for match in matches if is_valid(match[0])
        ]
    if name_regex:
        found += [
            Identifier(NAME, *match.span()) for match in name_regex.finditer(text)
        ]
    return sorted(found, key=lambda identifier: identifier.start)
