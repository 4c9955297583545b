"""Parsers that expand an anchor to the full span of a PII value.

Each parser takes the text, the anchor's `start` and `end`, and `floor`, the offset up to which the
text has already been consumed for that kind of PII. It returns the candidate span and whether it
passed validation. The span is consumed either way, so no part of a rejected number is parsed again.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class Match(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], Match | None]

DIGITS = frozenset(string.digits)
ALPHANUMERIC = frozenset(string.ascii_letters) | DIGITS
EMAIL_LOCAL_CHARS = ALPHANUMERIC | set("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | set("-")
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":")
SECRET_CHARS = ALPHANUMERIC | set("_-+/=.~!$%&*#@^")
USER_INFO_CHARS = ALPHANUMERIC | set("._~%!$&'()*+,;=:-")

# Separators allowed between a keyword and its value, as in "account no.: " or "token = '".
NUMBER_PREFIX_PATTERN = re.compile(r"(?i: ?(?:number|no|nr|id)\b)?[ .:#=]{1,4}")
SECRET_PREFIX_PATTERN = re.compile(r"""["']? {0,2}[:=] {0,2}["']?""")
# A house number and up to three capitalised words immediately before the street suffix.
STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]{0,20}){1,3} \Z"
)
MAX_ADDRESS_LENGTH = 80


def email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address around an at-sign: a local part and a domain of two or more labels."""
    span_start = _skip_backward(text, start, EMAIL_LOCAL_CHARS, floor)
    labels, span_end = _parse_dotted_parts(text, end, HOST_LABEL_CHARS)
    return (
        Match(span_start, span_end) if span_start < start and len(labels) >= 2 else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv4 address around a digit and a dot: four octets, each at most 255."""
    span_start = _skip_backward(text, start, DIGITS, floor)
    octets, span_end = _parse_dotted_parts(text, span_start, DIGITS, most=4)
    if len(octets) < 4:
        return None
    return Match(
        span_start,
        span_end,
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a Luhn-checked card number of 16 to 19 digits, allowing single spaces or hyphens."""
    span_end = _find_digit_groups_end(text, start)
    digits = _extract_digits(text[start:span_end])
    return Match(start, span_end, 16 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an international phone number of 8 to 15 digits, starting at a plus sign."""
    span_end = _find_phone_number_end(text, start + 1)
    return Match(start, span_end, 8 <= len(_extract_digits(text[start:span_end])) <= 15)


def local_phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a phone number of 7 to 15 digits with no country code, after a keyword or `tel:`."""
    if not (prefix := NUMBER_PREFIX_PATTERN.match(text, end)):
        return None
    span_end = _find_phone_number_end(text, prefix.end())
    return Match(
        prefix.end(),
        span_end,
        7 <= len(_extract_digits(text[prefix.end() : span_end])) <= 15,
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an IPv6 address around a colon, requiring word boundaries and at least three groups."""
    span_start = _skip_backward(text, start, IPV6_CHARS, floor)
    span_end = _skip_forward(text, end, IPV6_CHARS)
    groups = list(filter(None, text[span_start:span_end].split(":")))
    if len(groups) < 3 or not is_whole_word(text, span_start, span_end):
        return Match(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return Match(span_start, span_end, False)
    return Match(span_start, span_end)


def street_address(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a house number and street name ending in a suffix such as "Street"."""
    prefix = STREET_PREFIX_PATTERN.search(
        text, max(floor, start - MAX_ADDRESS_LENGTH), start
    )
    return Match(prefix.start(), end) if prefix else None


def url_login(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the username and optional password between a URL's scheme and host."""
    span_end = _skip_forward(text, end, USER_INFO_CHARS)
    return (
        Match(end, span_end)
        if span_end > end and text.startswith("@", span_end)
        else None
    )


def iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a mod-97-checked IBAN after a keyword: 15 to 34 alphanumerics, optionally grouped."""
    if not (prefix := NUMBER_PREFIX_PATTERN.match(text, end)):
        return None
    candidate, position = "", prefix.end()
    while (
        len(candidate) < 34
        and (group_end := _skip_forward(text, position, ALPHANUMERIC)) > position
    ):
        candidate += text[position:group_end]
        if (
            15 <= len(candidate) <= 34
            and candidate[:2].isalpha()
            and _passes_mod_97(candidate)
        ):
            return Match(prefix.end(), group_end)
        position = group_end + text.startswith(" ", group_end)
    return None


def account(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an account or identity number of 6 to 20 digits after a keyword."""
    if not (prefix := NUMBER_PREFIX_PATTERN.match(text, end)):
        return None
    span_end = _find_digit_groups_end(text, prefix.end())
    return Match(
        prefix.end(),
        span_end,
        6 <= len(_extract_digits(text[prefix.end() : span_end])) <= 20,
    )


def secret(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a secret assigned to a keyword: 8 or more characters with both letters and digits."""
    if not (prefix := SECRET_PREFIX_PATTERN.match(text, end)):
        return None
    value = text[prefix.end() : _skip_forward(text, prefix.end(), SECRET_CHARS)].rstrip(
        ".!"
    )
    is_valid = (
        len(value) >= 8
        and any(map(str.isalpha, value))
        and any(map(str.isdigit, value))
    )
    return Match(prefix.end(), prefix.end() + len(value), is_valid)


def is_whole_word(text: str, start: int, end: int) -> bool:
    return (
        not text[max(start - 1, 0) : start].isalnum()
        and not text[end : end + 1].isalnum()
    )


def _skip_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _skip_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _parse_dotted_parts(
    text: str, start: int, allowed: frozenset[str], most: int | None = None
) -> tuple[list[str], int]:
    """Return up to `most` non-empty parts separated by single dots, and their end offset."""
    parts, end = [], start
    while (
        len(parts) != most and (part_end := _skip_forward(text, start, allowed)) > start
    ):
        parts.append(text[start:part_end])
        end = part_end
        start = end + text.startswith(".", end)
    return parts, end


def _find_digit_groups_end(text: str, start: int) -> int:
    """Return the end offset of a run of digit groups separated by single spaces or hyphens."""
    end = _skip_forward(text, start, DIGITS)
    while (
        end > start
        and text.startswith((" ", "-"), end)
        and text[end + 1 : end + 2] in DIGITS
    ):
        end = _skip_forward(text, end + 1, DIGITS)
    return end


def _find_phone_number_end(text: str, start: int) -> int:
    return _skip_backward(
        text, _skip_forward(text, start, PHONE_CHARS), PHONE_CHARS - DIGITS, start
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(code: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )
