"""Parsers that expand an anchor match into a span of personally identifiable information (PII).

Each parser takes the text, the anchor's offsets, and ``floor``, the lowest offset it may scan back
to. It returns a :class:`ParseResult`, reads only the text around the anchor and never backtracks.
"""

from __future__ import annotations

import ipaddress
import string
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_UPPERCASE_AND_DIGITS = _DIGITS | set(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _LOCAL_PART_CHARS | set(":~!$&*=")
_SECRET_CHARS = _ALPHANUMERIC | set("_-+/=!@#$%^&*")
_HEX_DIGITS = frozenset(string.hexdigits)
_IPV6_CHARS = _HEX_DIGITS | set(":.")
_CUE_SEPARATORS = frozenset(" \t:=#.\"'")


class ParseResult(NamedTuple):
    """The span a parser consumed and whether it is valid. Valid or not, it is never rescanned."""

    start: int
    end: int
    valid: bool


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address around an ``@``: a local part and a domain of two or more labels."""
    span_start = _scan_backward(text, start, _LOCAL_PART_CHARS, floor)
    span_end, labels = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    if span_start == start or len(labels) < 2:
        return ParseResult(floor, floor, False)
    return ParseResult(span_start, span_end, True)


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address from its first digit: four dot-separated octets of at most 255."""
    span_end, parts = _scan_groups(text, start, _DIGITS, ".", most=4)
    octets = (part.lstrip("0") or "0" for part in parts)
    return ParseResult(
        start, span_end, len(parts) == 4 and all(int(n[:4]) <= 255 for n in octets)
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number from its first digit: 16 to 19 digits that pass the Luhn check.

    Digit groups may be separated by single spaces or dashes.
    """
    span_end, groups = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(
        start, span_end, 16 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number of 8 to 15 digits, anchored at a ``+`` and a digit."""
    span_end, n_digits = _scan_phone_number(text, start + 1)
    return ParseResult(start, span_end, 8 <= n_digits <= 15)


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits with no country code after a cue such as ``tel:``."""
    span_start = _scan_forward(text, end, _CUE_SEPARATORS)
    span_end, n_digits = _scan_phone_number(text, span_start)
    return ParseResult(span_start, span_end, 7 <= n_digits <= 15)


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and its ``@``."""
    span_end = _scan_forward(text, end, _USER_INFO_CHARS)
    return ParseResult(end, span_end, span_end > end and text.startswith("@", span_end))


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a full or compressed IPv6 address of at least three groups, anchored at a colon."""
    span_start = _scan_backward(text, start, _HEX_DIGITS, floor)
    if text[span_start - 1 : span_start].isalnum() or (
        span_start == start and not text.startswith(":", end)
    ):
        # This colon ends a label such as "host:". Consume only the anchor, as an address may follow.
        return ParseResult(start, end, False)
    span_end = _scan_forward(text, end, _IPV6_CHARS)
    address = text[span_start:span_end].rstrip(".")
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(span_start, span_end, False)
    span_end = span_start + len(address)
    n_groups = sum(map(bool, address.split(":")))
    return ParseResult(
        span_start,
        span_end,
        n_groups >= 3 and is_whole_word(text, span_start, span_end),
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a compact or space-separated IBAN after its cue and validate the check digits."""
    span_start = span_end = _scan_forward(text, end, _CUE_SEPARATORS)
    number = ""
    for group in _scan_groups(text, span_start, _UPPERCASE_AND_DIGITS, " ", most=9)[1]:
        span_end += len(group) + bool(number)
        number += group
        if (
            15 <= len(number) <= 34
            and number[:2].isalpha()
            and _iban_mod97(number) == 1
        ):
            return ParseResult(span_start, span_end, True)
    return ParseResult(start, end, False)


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account number after a cue such as ``account no``.

    A valid number has at most 34 characters, including at least six digits.
    """
    span_start = _scan_forward(text, end, _CUE_SEPARATORS)
    span_end, _ = _scan_groups(text, span_start, _UPPERCASE_AND_DIGITS, "-")
    return ParseResult(
        span_start,
        span_end,
        span_end - span_start <= 34 and _count_digits(text[span_start:span_end]) >= 6,
    )


def credential(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a secret assigned with ``:`` or ``=`` after a cue such as ``password``.

    A valid secret has at least 8 characters and is not purely alphabetic.
    """
    span_start = _scan_forward(text, end, _CUE_SEPARATORS)
    if {":", "="}.isdisjoint(text[end:span_start]):
        return ParseResult(start, end, False)
    span_end = _scan_forward(text, span_start, _SECRET_CHARS)
    return ParseResult(
        span_start,
        span_end,
        span_end - span_start >= 8 and not text[span_start:span_end].isalpha(),
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and up to three name words before a suffix such as ``Street``."""
    span_start = start
    for n_name_words in range(4):
        if span_start <= floor or text[span_start - 1] != " ":
            break
        word_end = span_start - 1
        span_start = _scan_backward(text, span_start - 1, _ALPHANUMERIC, floor)
        word = text[span_start:word_end]
        if n_name_words and len(word) <= 6 and (word.isdigit() or word[:-1].isdigit()):
            return ParseResult(span_start, end, True)
        if word[:1] not in _UPPERCASE_AND_DIGITS:
            break
    return ParseResult(start, end, False)


def is_whole_word(text: str, start: int, end: int) -> bool:
    """Return whether the span has no adjacent letter or digit on either side."""
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, list[str]]:
    """Scan up to ``most`` groups of ``allowed`` characters delimited by single separators.

    Return the end offset of the last group and the list of groups.
    """
    span_end, groups = pos, []
    while (
        len(groups) != most and (group_end := _scan_forward(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        span_end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return span_end, groups


def _scan_phone_number(text: str, pos: int) -> tuple[int, int]:
    """Scan a phone number up to its last digit and return its end offset and digit count."""
    number = text[pos : _scan_forward(text, pos, _PHONE_CHARS)].rstrip(" ().-")
    return pos + len(number), _count_digits(number)


def _count_digits(characters: str) -> int:
    return sum(character in _DIGITS for character in characters)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _iban_mod97(number: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in number[4:] + number[:4]))
        % 97
    )
