"""Tests for PII detection and redaction. All addresses and numbers are fictitious."""

import hashlib
import random
import re

from flagfall.llm import queries
from flagfall.llm.pii import redact_pii
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    stored_rows,
    write_corpus,
)

FRAGMENTS = [
    *"@@...  --+()0179",
    "a",
    "b.c",
    "😀",
    "٣",
    "\n",
    "255.",
    "256",
    "1.2.3",
    "4242 4242",
    "00000000",
    "+12",
]


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(digit) << pos % 2)))
            for pos, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

REDACTIONS = {
    "write to kim.doe [at] mail [dot] example.": "write to [SPELLED_EMAIL].",
    "ftp://kim:pw@localhost/x": "ftp://[URL_LOGIN]@localhost/x",
    "Phone: (555) 010-0199, hotel 5550100199": "Phone: [LOCAL_PHONE], hotel 5550100199",
    "IBAN GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432": "IBAN [IBAN], IBAN GB83WEST12345698765432",
    "İİ SSN is 123-45-6789 not ssn 000-45-6789": "İİ SSN is [SSN] not ssn 000-45-6789",
    "account no. 0012-3456 of account 7": "account no. [ACCOUNT] of account 7",
    "at 12b Old Mill Road, a 3 Day road trip": "at [ADDRESS], a 3 Day road trip",
    "root@10.0.0.1 and 10.0.0.256": "[EMAIL] and 10.0.0.256",
}


def reference_spans(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{pii_type}:{match.start()}:{match.end()}")
        for pattern_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(span for *_, span in spans)
    counts = (
        sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(4)
    )
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def test_anchor_expansion_matches_reference_regexes(spark, tmp_path, city_archive):
    rng = random.Random(8)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(2000, 8000)
    ] + stored_rows(city_archive)
    rows += [
        (9000, "é " * 400_000 + "late@mail.example"),
        (9001, f"1.2.{'0' * 5000}3.4 1.2.3.{'9' * 5000}"),
    ]
    spans_df = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=make_edge_case_docs(spark, rows))
    )
    expected = [
        (doc_id, *reference_spans(text)) for doc_id, text, *_ in EDGE_CASE_ROWS + rows
    ]
    assert all(
        sum(row[col_index] for row in expected) > 100 for col_index in (1, 2, 3, 4)
    )
    assert_same_rows(spans_df, expected)


def test_redacts_validated_contextual_matches_and_preserves_other_text(spark):
    redacted_df = redact_pii(make_edge_case_docs(spark, enumerate(REDACTIONS)))
    assert_same_rows(
        redacted_df, make_edge_case_docs(spark, enumerate(REDACTIONS.values()))
    )
