"""Identifier detection in text: PII with a known format, and candidates that must be classified by context.

All searches run in time linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Span = tuple[int, int]

PII_KINDS = ("email", "ip", "card", "phone")
MIN_CANDIDATE_LENGTH = 6

_CONTEXT_LENGTH = 60
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE_PATTERN = re.compile(
    r"""
    (?<![\w@.+-]) (?:\((?=[0-9]++\)\ ?[0-9]))?     # the start of a token, or of an area code
    (?=[\w.+-]*?[0-9@]) [\w@.+-]++                 # a token with a digit or an at sign
    (?:(?<=[0-9])(?:\)\ ?|\ \(?)[0-9][\w.-]*+)*+   # further groups of digits
    """,
    re.VERBOSE,
)
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


def mentions(text: str) -> list[tuple[str | None, int, int, str, list[str]]]:
    """Return ``(kind, start, end, value, patterns)`` for each PII match, then each candidate that overlaps no match."""
    if not any(char in text for char in "@0123456789"):
        return []
    finders = (
        _find_emails,
        _find_ip_addresses,
        _find_card_numbers,
        _find_phone_numbers,
    )
    spans = [
        (kind, *span)
        for kind, finder in zip(PII_KINDS, finders)
        for span in finder(text)
    ]
    pii_mask = bytearray(len(text))
    for _, start, end in spans:
        pii_mask[start:end] = b"\1" * (end - start)
    spans += [
        (None, start, end)
        for start, end in _find_candidates(text)
        if 1 not in pii_mask[start:end]
    ]
    return [
        (kind, start, end, text[start:end], _extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each ``@`` to avoid testing every word as a local part."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD_PATTERN.finditer(text):
        if len(match[0]) >= 16 and 16 <= len(digits := _extract_digits(match[0])) <= 19:
            luhn_sum = sum(digits[-1::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            if luhn_sum % 10 == 0:
                yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _find_candidates(text: str) -> Iterator[Span]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        start = match.end() - len(match[0].lstrip(".-"))
        end = match.start() + len(match[0].rstrip(".+-"))
        if end - start >= MIN_CANDIDATE_LENGTH:
            yield start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns: one or two neighbouring words, with ``_`` as the mention's placeholder."""
    words_before = _LETTERS_PATTERN.findall(
        text[max(start - _CONTEXT_LENGTH, 0) : start].lower()
    )
    words_after = _LETTERS_PATTERN.findall(text[end : end + _CONTEXT_LENGTH].lower())
    return [
        " ".join(
            [
                *words_before[len(words_before) - num_before :],
                "_",
                *words_after[:num_after],
            ]
        )
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(words_before) and num_after <= len(words_after)
    ]
