"""Test anchor-based PII detection against regexes. All PII and secrets here are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from wardstar.llm.pii import PiiScanner, find_personal_data, redact_personal_data


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def luhn_sum(digits):
    return sum(
        sum(divmod(n * (1 + index % 2), 10)) for index, n in enumerate(reversed(digits))
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and luhn_sum(extract_digits(text)) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_pii_spans_equal_leftmost_regex_matches():
    parts = [*"@@....--  ++()aé7٣🙂:", "b.c", "0", "00255", "256", "1.2.", "4111"]
    parts.append("4111111111111111")
    rng = random.Random(0)
    scanner = PiiScanner()
    kinds_seen = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        expected = find_reference_spans(text)
        assert [
            span for span in scanner.spans(text) if span[0] in REFERENCE_RULES
        ] == expected, text
        kinds_seen.update(kind for kind, *_ in expected)
    assert kinds_seen == set(REFERENCE_RULES)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("🙂 mailto:jo.b@example.org.", "🙂 mailto:<EMAIL>."),
        ("at 10.0.0.1, +1 (555) 555-0100!", "at <IP>, <PHONE>!"),
        ("pay 4111-1111-1111-1111 now", "pay <CARD> now"),
        (
            "tel:555-0100 or Fax no. (030) 5550100",
            "tel:<LOCAL_PHONE> or Fax no. <LOCAL_PHONE>",
        ),
        ("from [2001:db8::7]", "from [<IPV6>]"),
        ("lives at 12b Old Mill Road, here", "lives at <ADDRESS>, here"),
        ("ftp://jo:pw1@files.example.org/a", "ftp://<LOGIN>/a"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 thanks", "IBAN: <IBAN> thanks"),
        (
            "Account number 0012-3456; SSN 000-12-3456",
            "Account number <ACCOUNT>; SSN <ACCOUNT>",
        ),
        ('access_token = "0a1b2c3d4e5f"', 'access_token = "<SECRET>"'),
    ],
)
def test_redacts_full_span_for_each_pii_kind(text, redacted):
    assert PiiScanner().redacted(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0.1 of 2024-05-06 at 10:30:15, 999.1.1.1, me@home, 3 + 4, std::add::face",
        "4111 1111 1111 1112 and IBAN GB83 WEST 1234 5698 7654 32",
        "the accountant 1234567 took the road; password: forgotten; https://example.org/@jo",
        "1" * 100_000 + "@" * 100_000 + "999." * 50_000 + "a:" * 50_000,
    ],
    ids=["numbers", "wrong check digits", "cues without values", "long runs"],
)
def test_no_false_positives_on_pii_like_text(text):
    assert PiiScanner().spans(text) == []


def test_edge_case_rows(spark):
    rows = make_edge_case_documents()
    documents_df = create_documents_df(spark, [*rows, (9, "é a@b.cd")])
    result_rows = find_personal_data(documents_df).collect()
    actual = [(doc_id, list(map(tuple, spans))) for doc_id, spans in result_rows]
    assert_same_rows(
        actual, [*((doc_id, []) for doc_id, _ in rows), (9, [("email", 2, 8)])]
    )
    expected_df = create_documents_df(spark, [*rows, (9, "é <EMAIL>")])
    assert_same_rows(redact_personal_data(documents_df), expected_df)


def test_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
    assert redact_personal_data(create_documents_df(spark, [])).collect() == []
