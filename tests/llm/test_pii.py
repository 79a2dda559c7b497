"""Tests for PII detection against reference regexes, and for redaction. All PII is synthetic."""

import hashlib
import random
import re

import pytest

from lotline.llm import pii, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.helpers import get_physical_plan, collect_row_counts


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(found)[::-1])
    )
    return 13 <= len(extract_digits(found)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, *texts):
    spans_df = pii.find_personal_data(documents(spark, enumerate(texts)))
    return [row.spans for row in spans_df.orderBy("doc_id").collect()]


def test_basic_spans_match_reference_regexes(spark):
    fragments = "a@b.cd|x|@|.|+|-|_| | |\n|é|\U0001f600|0|25|256|007.|1.2.3.4|4111 1111 1111 1111|"
    fragments = (fragments + "+1 (258) 555-0156|+49|378282246310005").split("|")
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [text for _, text in EDGE_CASE_ROWS]
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_DETECTORS]
        for spans in collect_spans(spark, *texts)
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_handles_long_repetitive_texts_and_many_spans(spark):
    repetitive_texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
    ]
    *spans_per_text, email_spans = collect_spans(
        spark, *repetitive_texts, "é a@b.cd" * 20_000
    )
    assert [len(spans) for spans in spans_per_text] == [0, 0, 0, 1]
    assert [span.start for span in email_spans] == list(range(2, 160_000, 8))


def test_validates_matches_by_checksum_and_context(spark):
    expected_kinds = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "card 4111 1111 1111 1112": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "see 123-45-6789": [],
        "Call (258) 555-0156": ["local_phone"],
        "call about order 258-555-0156": [],
        "password=madeup0123456789": ["credential"],
        "built from madeup0123456789": [],
    }
    spans_per_text = collect_spans(spark, *expected_kinds)
    assert {
        text: [span.kind for span in spans]
        for text, spans in zip(expected_kinds, spans_per_text)
    } == expected_kinds


def test_iban_span_excludes_trailing_uppercase_words_and_digits(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
        "PL61 1090 1014 0000 0712 1981 2874",
        "DE89 3704 0044 0532 0130 00",
        "BE68539007547034",
    ]
    cases = [
        (iban, suffix) for iban in ibans for suffix in ("", " BIC", " 2025", " EUR 5")
    ]
    spans_per_text = collect_spans(spark, *map("".join, cases))
    offsets = [
        [span[1:3] for span in spans if span.kind == "iban"] for spans in spans_per_text
    ]
    assert offsets == [[(0, len(iban))] for iban, _ in cases]


def test_context_adjusts_score_without_dropping_basic_spans(spark):
    spans_per_text = collect_spans(
        spark, "version 1.2.3.4", "at 1.2.3.4", "1.2.3.4 is the server"
    )
    assert [spans[0].score for spans in spans_per_text] == pytest.approx(
        [0.3, 0.6, 0.95]
    )


def test_redaction_replaces_only_detected_spans(spark, odd_documents, no_documents):
    cases = {
        "\ufeff\U0001f600 a@b.cd\ufeff 1.2.3.4\ufeff": "\ufeff\U0001f600 <EMAIL>\ufeff <IP>\ufeff",
        "x1.2.3.4y5.6.7.8@b.cd!": "<EMAIL>!",
        "1.2.3.4+49 30 5550156": "<IP><PHONE>",
        "4111-1111-1111-1111": "<CARD>",
    }
    redacted_df = pii.redact_personal_data(documents(spark, enumerate(cases))).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted_df.collect()] == list(cases.values())
    assert collect_row_counts(
        pii.redact_personal_data(odd_documents)
    ) == collect_row_counts(odd_documents)
    assert pii.redact_personal_data(no_documents).count() == 0


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = queries.personal_data(spark, sample_dir)
    assert sorted(row[:6] for row in result.collect()) == sorted(expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
