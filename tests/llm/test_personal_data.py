"""All addresses and numbers in these tests are synthetic or published example values."""

import hashlib
import random
import re

import pytest

from duebell.llm.personal_data import find_personal_data
from duebell.llm.queries import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_from_texts,
    uses_python_workers,
    sample_folder,
    sample_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    spans_per_doc = collect_by_id(
        find_personal_data(documents_from_texts(spark, texts)), "spans"
    )
    return [[tuple(span.values()) for span in doc_spans] for doc_spans in spans_per_doc]


def test_base_pii_types_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"0123456789....  --+@_()a\n🙂é",
        "255",
        "256",
        "000",
        "a@b.c",
        "1.2.",
        "+1 202 555",
    ]
    fragments += ["4111 1111 1111 1111", "99999999999", "0000000000007."]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    expected = [reference_spans(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)
    actual = [
        [span[:3] for span in spans if span[0] in REFERENCE_RULES]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == expected


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0, 19, 0.7)],
        "4111-1111-1111-1112": [],
        "Visa 4111111111111111": [("card", 5, 21, 1.0)],
        "version 10.2.3.4": [("ip", 8, 16, 0.5)],
        "🙂 192.0.2.1 is the server": [("ip", 2, 11, 1.0)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.8)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE88370400440532013000": [],
        "BE68 5390 0754 7034 2024": [("iban", 0, 19, 0.8)],
        "ES91 2100 0418 4502 0005 1332 50 EUR": [("iban", 0, 29, 0.8)],
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": [("iban", 0, 38, 0.8)],
        "LY83 0020 4800 0020 1001 2036 1": [("iban", 0, 31, 0.8)],
        "SSN 078-05-1120": [("ssn", 4, 15, 0.6)],
        "SSN 666-05-1120": [],
        "part 078-05-1120": [],
        "routing 123456780": [("routing", 8, 17, 0.6)],
        "routing 123456781": [],
        "call (202) 555-0143": [("landline", 5, 19, 0.6)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 1.0)],
    }
    assert dict(zip(cases, detect_spans(spark, cases))) == cases


@pytest.mark.parametrize("filler", ["a", "7", "7 ", "a.", "+1", "x@"])
def test_detects_match_after_long_repetitive_prefix_without_hanging(spark, filler):
    prefix = filler * 400_000
    [spans] = detect_spans(spark, [f"{prefix}; ann@mail.test"])
    assert [span[:3] for span in spans] == [
        ("email", len(prefix) + 2, len(prefix) + 15)
    ]


def test_locates_all_spans_in_text_with_many_matches(spark):
    text = "é 10.0.0.1 " * 30_000
    [spans] = detect_spans(spark, [text])
    assert [span[:3] for span in spans] == reference_spans(text)


def test_report_matches_reference_and_uses_no_python_workers(spark):
    report_df = personal_data_report(spark, sample_folder())
    assert not uses_python_workers(report_df)
    expected = []
    for row in sample_rows():
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_by_id(report_df, *report_df.columns[1:]) == expected
    assert any(row[-1] for row in expected)
