"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.corpus import read_corpus_table
from airshed.llm.pii import (
    BASE_PII_TYPES,
    find_personal_data,
    redact_personal_data,
    redact_text,
    find_pii_spans,
)
from airshed.llm.queries import personal_data_report
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents


def is_card(candidate):
    digits = [int(char) for char in reversed(re.findall("[0-9]", candidate))]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 10 <= len(re.findall("[0-9]", phone)) <= 15,
    ),
]
FRAGMENTS = [
    *"@.+- ()a_é🙂1٣\n",
    *(
        "0",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "x@y.z",
        "4111111111111111",
        "4111 ",
        "+1 555 010 0199",
    ),
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def reference_base_spans(text):
    matches = [
        (match.start(), type_index, match.end())
        for type_index, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (BASE_PII_TYPES[type_index], start, end)
        for start, type_index, end in sorted(matches)
    ]


@settings(max_examples=2000)
@given(TRICKY_TEXTS)
def test_anchored_search_matches_full_scan(text):
    assert [
        span for span in find_pii_spans(text) if span.kind in BASE_PII_TYPES
    ] == reference_base_spans(text)
    assert reference_base_spans(redact_text(text)) == []


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("write ann [AT] example [dot] org now", "write <MASKED_EMAIL> now"),
        ("see ftp://ann:hunter2@files/x", "see ftp://<URL_LOGIN>@files/x"),
        ("pay 4111 1111 1111 1111 1227 123", "pay <EMBEDDED_CARD> 1227 123"),
        ("10.0.0.1 4111111111111111", "<IP> <EMBEDDED_CARD>"),
        ("Tel.: (555) 010-0199.", "Tel.: <LOCAL_PHONE>."),
        ("Social Security number is 219-09-9999", "Social Security number is <SSN>"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC X", "IBAN: <IBAN> BIC X"),
        ("Account no. 0012-345678, thanks", "Account no. <ACCOUNT>, thanks"),
        ("at 221B Old Baker Street, Springfield, IL 62704 today", "at <ADDRESS> today"),
        ("🙂 ann@example.org, +1 (555) 010-0199", "🙂 <EMAIL>, <PHONE>"),
    ],
)
def test_redacts_pii_detected_by_context_and_format(text, masked):
    assert redact_text(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "see https://example.org/a@b and the hotel 5550100199",
        "SSN 000-12-3456, IBAN GB83 WEST 1234 5698 7654 32, account 12",
        "3 cars on the street and 12 Angry Streetcars",
        "1.2.3.256 and 4111111111111112 and +1 555",
        "9" * 100_000 + ".1.1.1 " + "@" * 100_000,
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_spans(text) == []


def test_query_matches_full_scan(spark, medium_dir):
    expected = []
    for doc_id, text in collect_rows(
        read_corpus_table(spark, medium_dir).select("doc_id", "text")
    ):
        spans = reference_base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in BASE_PII_TYPES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(personal_data_report(spark, medium_dir).drop("spans"), expected)


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    assert_same_rows(
        find_personal_data(odd_docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert_same_rows(redact_personal_data(odd_docs), collect_rows(odd_docs))
    assert (
        find_personal_data(no_docs).collect()
        == redact_personal_data(no_docs).collect()
        == []
    )


def test_detects_pii_at_end_of_long_text(spark):
    [(_, spans)] = collect_rows(
        find_personal_data(documents(spark, [(1, f"{LONG_TEXT} a@b.cd")]))
    )
    assert spans == [
        {"kind": "email", "start": len(LONG_TEXT) + 1, "end": len(LONG_TEXT) + 7}
    ]
