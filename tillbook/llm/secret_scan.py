"""Secret detection using regex rules and a character-level CNN that scores candidates in context.

The rules match well-known credential formats. Any other token that could be a secret is a
candidate, which the CNN classifies together with its surrounding text. The CNN can add findings but
never overrides a rule. Scanning requires no shuffle, and the model size is fixed.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.char_cnn import Detector, fit_detector
from tillbook.llm.corpus import bounded_sample, select_id_and_text
from tillbook.llm.tasks import map_batches, slice_text_batches
from tillbook.session import checkpoint

# Maps each kind to a regex and the minimum length of its capture group. Spans cover the full match.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}
LEARNED_KIND = "learned"
KINDS = (*RULES, LEARNED_KIND)

# A candidate is a long non-word token: it contains a digit or a lowercase-to-uppercase transition.
TOKEN_PATTERN = re.compile(r"[\w+/-][\w+/.-]{10,}[\w+/-]=*", re.ASCII)
NON_WORD_PATTERN = re.compile("[0-9]|[a-z][A-Z]")

# Each CNN input window holds STRETCH candidate characters plus CONTEXT_CHARS on either side.
STRETCH = 48
CONTEXT_CHARS = 24
WINDOW_SIZE = STRETCH + 2 * CONTEXT_CHARS
CANDIDATE_CODE_OFFSET = 128


class Span(NamedTuple):
    """A range of text from `start` to `end`, measured in code points."""

    kind: str
    start: int
    end: int


def train_secret_detector(
    findings: DataFrame, min_recall: float = 0.98, max_examples: int = 20_000
) -> Detector:
    """Train the CNN on findings with columns `before`, `value`, `after` and `is_secret`.

    Training uses at most `max_examples` windows of 96 characters. Findings are deduplicated,
    unlabelled ones are dropped, and null texts are treated as empty. If either class is missing,
    the resulting detector flags nothing.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            examples = [
                (window.tobytes(), is_secret)
                for before, value, after, is_secret in zip(*batch.to_pydict().values())
                for window in encode_windows(
                    before + value + after, len(before), len(before + value)
                )
            ]
            yield list(zip(*examples))

    labelled = findings.select(
        "before", "value", "after", findings["is_secret"].cast("boolean")
    )
    examples = map_batches(
        labelled.fillna("").dropna(), extract_windows, "window binary, label boolean"
    )
    sample = bounded_sample(
        checkpoint(examples.distinct()), max_examples, "window", "label"
    )
    table = sample.toArrow()
    windows = np.frombuffer(b"".join(table["window"].to_pylist()), np.uint8).reshape(
        -1, WINDOW_SIZE
    )
    return fit_detector(windows, table["label"].to_numpy(), min_recall)


def scan_for_secrets(documents: DataFrame, detector: Detector) -> DataFrame:
    """Return `doc_id` and the detected `spans` (`kind`, `start`, `end`, `probability`) for each row.

    Spans are sorted by start, then in `KINDS` order. A long candidate is scanned in full and gets
    the maximum CNN probability over its windows. Null and empty texts have no spans. Duplicate rows
    and null ids are scanned normally, other columns are ignored, and empty input gives empty output.
    """

    def score_candidates(text: str, candidates: list[Span]) -> Iterator[tuple]:
        for span in candidates:
            probability = detector.probabilities(
                encode_windows(text, span.start, span.end)
            ).max()
            if span.kind != LEARNED_KIND or probability >= detector.threshold:
                yield *span, probability

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            yield [
                batch["doc_id"],
                [
                    list(score_candidates(*item))
                    for item in _find_candidates(batch["text"])
                ],
            ]

    spans_type = (
        "array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return map_batches(
        select_id_and_text(documents),
        scan_partition,
        f"doc_id long, spans {spans_type}",
    )


def label_by_rules(documents: DataFrame) -> DataFrame:
    """Return all candidates as findings, with `is_secret` true for rule matches and null otherwise.

    Labelling unmatched candidates as negatives would train the CNN to miss whatever the rules miss.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            findings = [
                (
                    *_extract_with_context(text, start, end),
                    None if kind == LEARNED_KIND else True,
                )
                for text, candidates in _find_candidates(batch["text"])
                for kind, start, end in candidates
            ]
            if findings:
                yield list(zip(*findings))

    schema = "before string, value string, after string, is_secret boolean"
    return map_batches(select_id_and_text(documents), label_partition, schema)


def encode_windows(text: str, start: int, end: int) -> np.ndarray:
    """Encode a candidate and its context as windows of ASCII codes, adding 128 within the candidate."""
    before, value, after = _extract_with_context(text, start, end)
    padded = (before.rjust(CONTEXT_CHARS, "\0") + value + after).ljust(
        max(len(value), STRETCH) + 2 * CONTEXT_CHARS, "\0"
    )
    codes = np.frombuffer(bytearray(padded, "ascii", "replace"), np.uint8)
    codes[CONTEXT_CHARS : CONTEXT_CHARS + len(value)] += CANDIDATE_CODE_OFFSET
    last_start = len(codes) - WINDOW_SIZE
    return np.stack(
        [
            codes[i : i + WINDOW_SIZE]
            for i in [*range(0, last_start, STRETCH), last_start]
        ]
    )


def _extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[max(0, start - CONTEXT_CHARS) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def _find_candidates(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its rule matches and any candidate tokens they do not fully cover."""
    patterns = [*(pattern for pattern, _ in RULES.values()), NON_WORD_PATTERN.pattern]
    # Prefilter with Arrow's regex matcher: it returns no positions but rejects most texts much faster.
    match_flags = zip(
        *(pc.match_substring_regex(texts, pattern).to_pylist() for pattern in patterns)
    )
    for text, (*rule_flags, may_have_tokens) in zip(texts.to_pylist(), match_flags):
        spans = [
            Span(kind, *match.span())
            for (kind, (pattern, min_length)), may_match in zip(
                RULES.items(), rule_flags
            )
            if may_match
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        if may_have_tokens:
            covered = np.zeros(len(text), bool)
            for _, start, end in spans:
                covered[start:end] = True
            spans += [
                Span(LEARNED_KIND, *token.span())
                for token in TOKEN_PATTERN.finditer(text)
                if NON_WORD_PATTERN.search(token[0])
                and not covered[slice(*token.span())].all()
            ]
        yield text, sorted(spans, key=lambda span: span.start)
