"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stakebook.llm.boosting import (
    fit_boosted_trees,
    calibrate,
    logistic,
    find_threshold_at_precision,
)
from stakebook.llm.jobs import run_personal_data
from stakebook.llm.pii import PiiDetector
from stakebook.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    read_table_rows,
)
from tests.support import get_final_plan, create_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def is_valid_match(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return tuple(
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    )


def test_trees_learn_feature_interaction_and_sql_predictions_match(spark):
    features = np.random.default_rng(0).integers(-5, 10, (600, 2))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > -2)
    trees = fit_boosted_trees(features, labels, count=10, depth=2)
    margins = sum(tree.apply(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    sql_margins_df = create_df(spark, "a int, b int", features.tolist()).selectExpr(
        " + ".join(tree.sql("ab") for tree in trees)
    )
    assert [margin for (margin,) in sql_margins_df.collect()] == pytest.approx(margins)


def test_calibration_recovers_coefficients_and_thresholds_meet_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    assert calibrate(
        margins, rng.random(20_000) < logistic(0.5 * margins - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)

    probabilities = np.array([0.9, 0.8, 0.6, 0.4, 0.2])
    labels = np.array([1, 1, 0, 1, 0])
    assert [
        find_threshold_at_precision(probabilities, labels, precision)
        for precision in (1, 0.6)
    ] == pytest.approx([0.7, 0.3])
    assert find_threshold_at_precision(probabilities, 1 - labels, 0.9) == float("inf")


def test_base_spans_match_reference_regexes(cluster, detector):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_%\n😀é٣",
        "a",
        "kim",
        "1",
        "00",
        "255",
        "256",
        "x@y.z",
        "10.0.0.1",
        "+1 (202) 555-0143",
    ]
    fragments += ["4111 1111 1111 1111", "4222222222222", "0000000000000000000000007"]
    rows = [
        *edge_case_documents(),
        *((n, "".join(rng.choices(fragments, k=n % 40))) for n in range(800)),
    ]
    spans_df = detector.find(documents(cluster, rows))
    assert Counter(
        (
            row.doc_id,
            tuple((span.kind, span.start, span.end) for span in row.spans if span.base),
        )
        for row in spans_df.collect()
    ) == Counter((doc_id, find_reference_spans(text)) for doc_id, text in rows)
    assert not re.search("Python|Pandas|Arrow", get_final_plan(spans_df))


def test_long_inputs_avoid_stack_overflow_and_catastrophic_backtracking(
    spark, detector
):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "1." * 150_000,
        "a:" * 150_000,
        "+1" + " " * 300_000,
    ]
    rows = list(
        enumerate(
            [*long_texts, "x@" + "y." * 150_000 + "z", "kim@example.org " * 20_000]
        )
    )
    span_counts_df = detector.find(documents(spark, rows)).selectExpr(
        "doc_id", "size(filter(spans, span -> span.base))"
    )
    assert dict(span_counts_df.collect()) == {
        **dict.fromkeys(range(6), 0),
        3: 37_500,
        6: 1,
        7: 20_000,
    }


def test_redaction_depends_on_format_and_context(spark, detector):
    redactions = {
        "😀 Write to kim@example.org or kim [at] example [dot] org.": "😀 Write to [EMAIL] or [EMAIL].",
        "Please call me on 202 555 0143 tonight.": "Please call me on [PHONE] tonight.",
        "It was (202) 555-0143, or +1 (202) 555-0143.": "It was [PHONE], or [PHONE].",
        "From 192.0.2.17 4111111111111111 was used.": "From [IP] [CARD] was used.",
        "Login from 2001:db8::8a2e:7334 with 4111.1111.1111.1111": "Login from [IP] with [CARD]",
        "+12025550143@example.org": "[EMAIL]",
        "+1 (202) 555-0143@example.org.": "[PHONE].",
    }
    non_pii_texts = [
        "Your order 202 555 0143 is ready.",
        "On 2021-03-14 at 10:45:30, 1914-1918, 3.141592 and 12 500 000.",
    ]
    rows = list(enumerate([*redactions, *non_pii_texts, None]))
    redacted_df = detector.redact(documents(spark, [*rows, rows[0]]))
    expected = list(enumerate([*redactions.values(), *non_pii_texts, ""]))
    assert collect_multiset(redacted_df, "*") == Counter([*expected, expected[0]])


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, count=2000, seed=1)
    ground_truth = {
        (row.doc_id, *span) for row in examples_df.collect() for span in row.spans
    }
    spans = [
        (row.doc_id, span)
        for row in detector.find(examples_df).collect()
        for span in row.spans
    ]
    model_spans = {(doc_id, *span[:3]) for doc_id, span in spans if not span.base}
    assert len(model_spans & ground_truth) >= 0.97 * len(model_spans)
    assert len(
        {(doc_id, *span[:3]) for doc_id, span in spans} & ground_truth
    ) >= 0.95 * len(ground_truth)


def test_empty_training_set_and_empty_input(spark):
    untrained = PiiDetector.fit(generate_synthetic_examples(spark, count=0))
    assert untrained.find(documents(spark, [])).isEmpty()
    assert (
        untrained.redact(documents(spark, [(1, "a@b.c (202) 555-0143")])).first().text
        == "[EMAIL] (202) 555-0143"
    )


def test_job_matches_reference_regexes(spark, corpus_dir):
    actual = sorted(run_personal_data(spark, corpus_dir).collect())
    for row, (doc_id, text) in zip(
        actual,
        sorted(read_table_rows(corpus_dir, "documents", "doc_id", "text")),
        strict=True,
    ):
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
        ]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )

        # In this corpus, the model only adds card numbers that are adjacent to another number.
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if span in base_spans] == base_spans
        for kind, start, end in (
            span.split(":") for span in spans if span not in base_spans
        ):
            assert kind == "card" and is_valid_match(kind, text[int(start) : int(end)])
