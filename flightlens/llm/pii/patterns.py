"""Strict patterns for PII identifiable by format alone, and loose patterns that generate candidates for the rest."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


BASE_KINDS = ("email", "ip", "card", "phone")

_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAIL_NAME_CHARACTER = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile(r"[^0-9]+")

_AT = r"(?: ?[\[({]at[\])}] ?| ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_NAME = r"[\w.%+-]{1,64}+"
_LABEL = r"[\w-]{1,63}+"
# Try North American, French, British and German formats before generic ones, so matches end even if more digits follow.
_TELEPHONE_FORMS = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"0\d(?: \d\d){4}",
    r"0\d\d \d{4} \d{4}",
    r"(?:\+\d\d |0)\d{2,4}/\d{5,8}",
    r"\d{7,15}|\d{3}-\d{4}(?!-)",
    r"\+?\(?\d(?:[ .()/-]{0,2}\d){6,14}",
)

# These patterns favour recall and may overlap: one digit sequence can be a candidate for three kinds.
CANDIDATE_PATTERNS = {
    "mailbox": re.compile(
        rf"(?<![\w.%+-]){_NAME}(?:{_DOT}{_NAME}){{0,3}}"
        rf"(?:{_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{1,4}}| at {_LABEL}(?:{_DOT}{_LABEL}){{1,4}})",
        re.IGNORECASE,
    ),
    "network": re.compile(
        r"(?<![\w:])(?=[A-Fa-f:]{0,39}\d)(?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{1,4}(?![\w:])"
        r"|\b\d{1,3}(?:\[\.\]\d{1,3}){3}\b",
        re.ASCII,
    ),
    "account": re.compile(r"\b(?:\d{8,19}|\d{4}(?:[ -]\d{4,6}){2,3})\b", re.ASCII),
    "telephone": re.compile(rf"(?<![\w+])(?:{'|'.join(_TELEPHONE_FORMS)})\b", re.ASCII),
    "ssn": re.compile(r"\b\d{3}([ -]?)\d{2}\1\d{4}\b", re.ASCII),
    "iban": re.compile(
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b", re.ASCII
    ),
    "birthdate": re.compile(
        r"\b(?:\d{1,4}[./-]\d{1,2}[./-]\d{2,4}|(?:\d{1,2} [A-Z][a-z]{2,8}|[A-Z][a-z]{2,8} \d{1,2},) \d{4})\b",
        re.ASCII,
    ),
    "secret": re.compile(
        r"(?<![\w+-])(?=[\w+-]*\d)(?=[\w+-]*[A-Za-z])[\w+-]{16,}+={0,2}", re.ASCII
    ),
}
KINDS = (*BASE_KINDS, *CANDIDATE_PATTERNS)

# Every span of any kind contains a match for this pattern, so lines without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at|dot)[\])}]| (?i:dot) "
_PREFILTER = re.compile(PREFILTER_PATTERN)
_MAIL_PREFILTER = re.compile(PREFILTER_PATTERN.replace("0-9", ""))


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return _NOT_A_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(text: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_octet(digits: str) -> bool:
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def _find_emails(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield email spans in linear time by scanning left from each ``@``. A plain regex is quadratic on long words."""
    for domain in _MAIL_DOMAIN.finditer(text, start, end):
        email_start = domain.start()
        while email_start > start and _MAIL_NAME_CHARACTER.match(text, email_start - 1):
            email_start -= 1
        if email_start < domain.start():
            yield Span("email", email_start, start := domain.end())


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield spans for email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not retried.
    """
    for line_bounds in _iter_candidate_lines(text):
        yield from _find_emails(text, *line_bounds)
        for match in _IP.finditer(text, *line_bounds):
            if all(map(_is_octet, match[0].split("."))):
                yield Span("ip", *match.span())
        for match in _CARD.finditer(text, *line_bounds):
            if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                yield Span("card", *match.span())
        for match in _PHONE.finditer(text, *line_bounds):
            if 8 <= len(extract_digits(match[0])) <= 15:
                yield Span("phone", *match.span())


def find_candidates(text: str) -> Iterator[Span]:
    """Yield a candidate span for every match of :data:`CANDIDATE_PATTERNS`."""
    for line_bounds in _iter_candidate_lines(text):
        for kind, pattern in CANDIDATE_PATTERNS.items():
            if kind != "mailbox" or _MAIL_PREFILTER.search(text, *line_bounds):
                yield from (
                    Span(kind, *match.span())
                    for match in pattern.finditer(text, *line_bounds)
                )
