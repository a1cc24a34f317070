"""Tests for the secret scanner's rules, CNN and threshold. All credentials are synthetic."""

import random
import re
import string

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
    random_text,
)
from tests.shops import make_df, values
from tillbook.llm import char_cnn
from tillbook.llm.secret_scan import (
    label_by_rules,
    scan_for_secrets,
    train_secret_detector,
)

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
KEYWORD_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){KEYWORD_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def finding(seed):
    """Generate a labelled finding: bearer tokens are secrets, checksums and file names are not."""
    rng = random.Random(seed)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    file_name = f"{''.join(rng.choices(['re', 'port', 'lo', 'gin'], k=4))}_{seed}.txt"
    prefix, value, is_secret = rng.choice(
        [
            ("Bearer", token, True),
            ("checksum", token, False),
            ("Bearer", file_name, False),
        ]
    )
    return (
        f"{random_text(seed, 5)} {prefix} ",
        value,
        f" {random_text(-seed, 5)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def detector(spark):
    edge_cases = [(None, None, None, False), ("a", "b", "c", None), finding(0)]
    return train_secret_detector(
        make_df(spark, FINDINGS_SCHEMA, [*map(finding, range(1500)), *edge_cases])
    )


def test_cnn_detects_held_out_secrets_from_format_and_context(spark, detector):
    held_out = [finding(seed) for seed in range(5000, 5600)]
    texts = ["".join(example[:3]) for example in held_out]
    spans = values(
        scan_for_secrets(make_corpus(spark, texts), detector), "doc_id", "spans"
    )
    predictions = np.array(
        [
            [span[:3] for span in spans[i]]
            == [("learned", len(before), len(before + value))]
            for i, (before, value, _, _) in enumerate(held_out)
        ]
    )
    labels = np.array([example[3] for example in held_out])
    assert detector.recall >= 0.98
    assert predictions[labels].mean() >= 0.97 and predictions[~labels].mean() <= 0.02


def test_rule_matches_are_reported_regardless_of_cnn_score(spark, detector):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "pa\N{LATIN SMALL LETTER LONG S}swd",
        "secret",
        "AKIA",
    ]
    fragments += [
        *"=:\"' 😀\n",
        " = ",
        "0123456789abcdef",
        "EXAMPLE12345",
        "short",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(2000)]
    texts.append(random_text(1, 30_000) + " token: " + "Ab1" * 5000)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    results = scan_for_secrets(
        make_corpus_with_conflicting_columns(spark, rows), detector
    ).collect()
    rule_spans = [
        (id_, [s[:3] for s in spans if s.kind != "learned"]) for id_, spans in results
    ]
    assert to_sorted_tuples(rule_spans) == to_sorted_tuples(
        (id_, reference_spans(text)) for id_, text in rows
    )
    assert all(0 <= span.probability <= 1 for _, spans in results for span in spans)


def test_rules_label_matches_and_leave_other_candidates_unlabelled(spark):
    documents = make_corpus(
        spark, ["a passwd=notarealone b", "see report_2024_final", "plain", None]
    )
    assert to_sorted_tuples(label_by_rules(documents)) == [
        ("a ", "passwd=notarealone", " b", True),
        ("see ", "report_2024_final", "", None),
    ]


def test_untrained_detector_reports_only_rule_matches(spark):
    untrained_detector = train_secret_detector(label_by_rules(make_corpus(spark, [])))
    documents = make_corpus(spark, ["secret=notarealone and Zx81Qp0Lm3Vt7Ky2"])
    assert scan_for_secrets(documents, untrained_detector).first().spans == [
        ("assign", 0, 18, 0.5)
    ]
    assert scan_for_secrets(make_corpus(spark, []), untrained_detector).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.Network(
        *(w.astype(float) for w in char_cnn.Network.initial(rng))
    )
    windows = rng.integers(256, size=(6, 20))
    labels = rng.random(6) < 0.5

    def loss(**overrides):
        logits = network._replace(**overrides).logits(windows)
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradient(windows, labels)
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_delta = loss(**{name: weights + step}) - loss(**{name: weights - step})
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_platt_scaling_recovers_parameters_and_recall_threshold_generalises():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 4, 40_000)
    labels = rng.random(len(logits)) < char_cnn.sigmoid(0.5 * logits - 1)
    assert char_cnn.fit_platt_scaling(logits, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    calibration_logits, held_out_logits = np.array_split(logits[labels], 2)
    assert (
        held_out_logits >= char_cnn.recall_threshold(calibration_logits, 0.95)
    ).mean() == pytest.approx(0.95, abs=0.01)
