"""Test standard PII formats against reference regexes, and the tree model on held-out sentences.

All addresses, numbers and credentials in this file are synthetic.
"""

import random
import re

import pytest

from pith.llm.pii import find_pii, fit_pii_model, redact_pii
from pith.llm.pii_examples import generate_synthetic_examples
from tests.helpers import multiset, frame, rows
from tests.llm.helpers import (
    documents,
    preserves_clashing_columns,
    get_executed_plan,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STANDARD_FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def standard_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_FORMS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def detect_spans(spark, model, texts):
    spans_df = find_pii(
        with_clashing_columns(documents(spark, enumerate(texts))), model
    )
    return [row.spans for row in sorted(spans_df.collect())]


def test_standard_formats_match_reference_regexes_on_random_text(spark, model):
    fragments = [
        *"@.-+_ 😀\n(0",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0255",
        "4111 1111 1111 1111",
        "+1 (988) 555-2485",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(1500)]
    texts.append(" ".join(rng.choices(fragments, k=20_000)))
    actual = [
        [span[:3] for span in spans if span.base]
        for spans in detect_spans(spark, model, texts)
    ]
    assert actual == list(map(standard_spans, texts))


def test_detects_no_pii_in_empty_or_long_repetitive_texts(spark, model):
    texts = [
        None,
        "",
        "1" * 10**6,
        "a" * 10**6,
        "a." * 10**5,
        "1 " * 10**5,
        "+1" + "(" * 10**5,
    ]
    assert detect_spans(spark, model, texts) == [[]] * len(texts)


def test_recall_and_precision_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=1).collect()
    ground_truth = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    all_spans = list(
        enumerate(detect_spans(spark, model, [row.text for row in examples]))
    )
    detected_spans = {(n, *span[:3]) for n, spans in all_spans for span in spans}
    model_spans = {
        (n, *span[:3]) for n, spans in all_spans for span in spans if not span.base
    }
    assert len(detected_spans & ground_truth) >= 0.93 * len(ground_truth)
    assert len(model_spans & ground_truth) >= 0.93 * len(model_spans)


def test_redaction_depends_on_format_and_context(spark, model):
    non_pii_texts = [
        None,
        "It was released on 2024-05-17 at 12:30:45, and pi is 3.141592.",
        "Your order 2025550143 has been shipped.",
        "See commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b for more.",
        "Note: something follows.",
    ]
    cases = [(text, text) for text in non_pii_texts] + [
        ("Please call 2025550143 today.", "Please call <PHONE> today."),
        ("😀 We are on (202) 555-0143.", "😀 We are on <PHONE>."),
        ("Write to jane [at] example [dot] com soon", "Write to <EMAIL> soon"),
        ('token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', 'token = "<SECRET>"'),
        ("My SSN is 078-05-1120", "My SSN is <NATIONAL_ID>"),
        (
            "Card 4111.1111.1111.1111, host 2001:db8:85a3::8a2e",
            "Card <CARD>, host <IP>",
        ),
        ("a@10.0.0.1 and +1 202 555 0143", "<EMAIL> and <PHONE>"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text, _ in 2 * cases])
    )
    redacted_df = redact_pii(docs_df.repartition(1), model)
    assert rows(redacted_df.select("text")) == multiset(
        *((text,) for _, text in 2 * cases)
    )
    assert preserves_clashing_columns(redacted_df)


def test_detection_plan_has_no_python_udfs_or_shuffles(spark, model):
    plan = get_executed_plan(
        find_pii(spark.range(5).selectExpr("id AS doc_id", "string(id) AS text"), model)
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert find_pii(documents(spark, []), model).isEmpty()


def test_untrained_model_detects_only_standard_formats(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    untrained_model = fit_pii_model(frame(spark, [(None, None)], schema))
    assert detect_spans(spark, untrained_model, ["call (202) 555-0143 a@b.c"]) == [
        [("email", 20, 25, True)]
    ]
