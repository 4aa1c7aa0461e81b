"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, URL schemes, digits and context keywords. A
small parser expands each anchor to the full span and validates it. Text away from anchors is scanned only once.
"""

import functools
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from flagfall.llm.spans import SPAN_FIELDS, redact_spans
from flagfall.llm.tasks import apply_to_texts

Span = tuple[int, int]

# Arguments: the text, the anchor's start and end offsets, and the minimum allowed start offset of the span.
Expander = Callable[[str, int, int, int], Span | None]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HOUSE_AND_STREET = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]{1,24}){1,3}\Z")
_MAX_STREET_LENGTH = 90
_SPAN_TYPE = pa.struct(SPAN_FIELDS)


@dataclass(frozen=True)
class Parser:
    """Detection rule for one PII kind: lowercase ``anchors``, a span expander and a validator for the matched text."""

    anchors: Sequence[str]
    expand: Expander
    is_valid: Callable[[str], bool] = bool


def _scan_backward(
    text: str, position: int, floor: int, characters: frozenset[str] | str
) -> int:
    while position > floor and text[position - 1] in characters:
        position -= 1
    return position


def _make_anchor_expander(regex: str, back_over: str = "") -> Expander:
    """Build an expander that matches ``regex`` at the anchor, after scanning back over any ``back_over`` characters."""
    pattern = re.compile(regex)

    def expand(text: str, start: int, end: int, floor: int) -> Span | None:
        match = pattern.match(text, _scan_backward(text, start, floor, back_over))
        return match and match.span()

    return expand


def _make_cue_expander(
    regex: str,
    gap: str = r"(?i:\x20?(?:number|no\.?|nr\.?|#))?(?:\x20is)?[:=\x20]{1,3}",
) -> Expander:
    """Build an expander that matches ``regex`` after the anchor and ``gap``. Keyword anchors cannot start mid-word."""
    pattern = re.compile(f"{gap}({regex})")

    def expand(text: str, start: int, end: int, floor: int) -> Span | None:
        match = (
            None
            if start and text[start - 1 : start + 1].isalpha()
            else pattern.match(text, end)
        )
        return match and match.span(1)

    return expand


def _make_email_expander(dot_regex: str, padding: str = "") -> Expander:
    domain_pattern = re.compile(
        rf"(?:{padding})?[A-Za-z0-9-]++(?:(?:{dot_regex})[A-Za-z0-9-]++)++"
    )

    def expand(text: str, start: int, end: int, floor: int) -> Span | None:
        mailbox_end = _scan_backward(text, start, floor, padding)
        mailbox_start = _scan_backward(text, mailbox_end, floor, _MAILBOX_CHARACTERS)
        match = domain_pattern.match(text, end) if mailbox_start < mailbox_end else None
        return match and (mailbox_start, match.end())

    return expand


def _expand_street_address(text: str, start: int, end: int, floor: int) -> Span | None:
    if text[end : end + 1].isalpha() or not text[start + 1].isupper():
        return None
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    )
    return match and (match.start(), end)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_digits(text)) <= max_digits


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


PARSERS = {
    "email": Parser(["@"], _make_email_expander(r"\.")),
    "ip": Parser(
        [f"{digit}." for digit in string.digits],
        _make_anchor_expander(r"[0-9]++(?:\.[0-9]++){3}", back_over=string.digits),
        _is_ip_address,
    ),
    "card": Parser(
        string.digits,
        _make_anchor_expander(r"[0-9](?:[\x20-]?[0-9])++"),
        _is_card_number,
    ),
    "phone": Parser(
        ["+"],
        _make_anchor_expander(r"\+[0-9][\x20().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
    "spelled_email": Parser(
        ["[at]", "(at)"],
        _make_email_expander(r"\.|\x20?[\[(](?i:dot)[\])]\x20?", padding=" "),
    ),
    "url_login": Parser(["://"], _make_cue_expander(r"[^\s/?#@]++(?=@)", gap="")),
    "local_phone": Parser(
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_cue_expander(r"\(?[0-9][\x20().0-9-]+[0-9]"),
        _make_digit_count_validator(7, 15),
    ),
    "iban": Parser(
        ["iban"],
        _make_cue_expander(
            r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
        ),
        _is_iban,
    ),
    "ssn": Parser(
        ["ssn", "social security"],
        _make_cue_expander(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b"),
    ),
    "account": Parser(
        ["account", "acct"],
        _make_cue_expander(r"[0-9](?:-?[0-9])++\b"),
        _make_digit_count_validator(6, 18),
    ),
    "address": Parser(
        [" street", " avenue", " road", " lane", " boulevard", " drive"],
        _expand_street_address,
    ),
}

# PII kinds detected by pattern alone. The others require a context cue.
BASE_KINDS = ("email", "ip", "card", "phone")


def pii_spans(text: Column | str) -> Column:
    """Return the PII spans in the full text, sorted by start offset and then ``PARSERS`` order. Null text has none.

    Spans of the same kind are leftmost, non-overlapping matches. A span that fails validation is dropped and is not
    rescanned for that kind. Spans of different kinds may overlap.
    """
    return apply_to_texts(
        _scan_texts, "array<struct<kind: string, start: bigint, end: bigint>>", text
    )


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``. Null and duplicate ids are allowed; other columns are ignored."""
    return docs.select("doc_id", pii_spans("text").alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder, preserving all rows and columns. Null text stays null."""
    return docs.withColumn("text", redact_spans("text", pii_spans("text")))


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for rank, (kind, parser) in enumerate(PARSERS.items()):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append((rank, kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _scan_texts(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    return pa.array(
        list(map(_scan, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())),
        pa.list_(_SPAN_TYPE),
    )


def _scan(text: str, lower_case: str) -> list[tuple[str, int, int]]:
    matches, cursors = [], [0] * len(PARSERS)
    for last_index, (length, parsers) in _automaton().iter(lower_case):
        anchor_start = last_index + 1 - length
        for rank, kind, parser in parsers:
            if anchor_start >= cursors[rank] and (
                span := parser.expand(text, anchor_start, last_index + 1, cursors[rank])
            ):
                start, end = span
                cursors[rank] = end
                if parser.is_valid(text[start:end]):
                    matches.append((start, rank, kind, end))
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
