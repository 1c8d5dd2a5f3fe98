"""PII detection and redaction tests. All addresses, numbers and secrets are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from platelot.llm.pii import detect_pii, fit_span_model, redact_pii_text
from platelot.llm.pii_examples import generate_seed_examples
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.test_query_plans import explain_plan


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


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


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_seed_examples(spark))


def test_certain_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0129 .-+@()_a😀é\n",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "a@b.c",
        "x.org",
        "+1 (555",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+491234567890",
        "000000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    docs = documents(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "pii_spans", lit("replaced")
    )
    detected_df = detect_pii(docs.repartition(8), model)
    assert not re.search("Python|Arrow|Pandas", explain_plan(detected_df))
    for row in detected_df.collect():
        assert [span[:3] for span in row.pii_spans if span.certain] == reference_spans(
            row.text or ""
        )


def test_handles_long_inputs_and_many_matches_without_stack_overflow(spark, model):
    long_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    docs = documents(spark, [*long_texts, "é a@b.cc " * 10_000]).repartition(5)
    spans_by_doc = collect_by_doc_id(detect_pii(docs, model), "pii_spans")
    assert [sum(span.certain for span in spans) for spans in spans_by_doc] == [
        0,
        0,
        0,
        1,
        10_000,
    ]
    assert spans_by_doc[-1][-1][:3] == ("email", 89_993, 89_999)


def test_redaction_depends_on_format_and_context(spark, model):
    key = "9f2c41d07be35a68c1d94e0f7a3b5c6d8e901234"
    redactions = {
        "Mail jo [at] example [dot] org 😀 or jo@example.org.": "Mail [EMAIL] 😀 or [EMAIL].",
        "Please call 2025550143 or (202) 555-0188": "Please call [PHONE] or [PHONE]",
        f'token = "{key}"': 'token = "[SECRET]"',
        "SSN 000-12-3456, IBAN DE00 1234 5678 1234 5678 90": "SSN [SSN], IBAN [IBAN]",
        "+1 (202) 555-0143 from 2001:db8::8a2e:7334": "[PHONE] from [IP]",
    }
    non_pii_texts = [
        None,
        "",
        "Order no. 2025550143",
        f"commit {key}",
        "On 2024-01-15 at 10:30:00",
    ]
    non_pii_texts += [
        "some 1234567812345678 here",
        "It costs 1.250.000 EUR",
        "License, Version 2.0.",
    ]
    redacted_df = redact_pii_text(
        documents(spark, [*redactions, *non_pii_texts]), model
    )
    assert collect_by_doc_id(redacted_df, "text") == [
        *redactions.values(),
        *non_pii_texts,
    ]


def test_recall_and_precision_on_held_out_examples(spark, model):
    rows = detect_pii(generate_seed_examples(spark, 1000, seed=1), model).collect()
    true_positives = sum(bool(row.spans and row.pii_spans) for row in rows)
    assert true_positives >= 0.95 * sum(bool(row.spans) for row in rows)
    model_positives = [
        row for row in rows if any(not span.certain for span in row.pii_spans)
    ]
    assert sum(bool(row.spans) for row in model_positives) >= 0.95 * len(
        model_positives
    )


def test_untrained_model_detects_only_certain_spans(spark):
    untrained_model = fit_span_model(generate_seed_examples(spark, 0))
    redacted_df = redact_pii_text(
        documents(spark, ["a@b.cc, call 555-0143"]), untrained_model
    )
    assert collect_by_doc_id(redacted_df, "text") == ["[EMAIL], call 555-0143"]
