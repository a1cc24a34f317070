"""Tests for PII and disclosing-term detection. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import make_corpus
from tests.shops import values
from tillbook.llm.identifiers import find_identifiers


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def is_address(text):
    return all(float(octet) <= 255 for octet in text.split("."))


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", is_address),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_term_spans(texts, policy):
    """Return each text's disclosing-term spans using brute-force pointwise mutual information."""
    words = {text: list(re.finditer(r"[^\W_]+", text)) for text in texts}
    occurrences = Counter(word[0].lower() for text in texts for word in words[text])
    cooccurrences = Counter()
    context_word_counts = Counter()
    supporting_texts = defaultdict(set)
    identifiers = {text: reference_spans(text) for text in words}
    for text in texts:
        for kind, start, end in identifiers[text]:
            value = text[start:end].lower()
            entity = kind, (
                str(extract_digits(value)) if kind in ("card", "phone") else value
            )
            for word in words[text]:
                if (
                    start - policy.window <= word.start()
                    and word.end() <= end + policy.window
                ):
                    cooccurrences[entity, word[0].lower()] += 1
                    context_word_counts[entity] += 1
                    supporting_texts[entity, word[0].lower()].add(text)
    term_spans = defaultdict(set)
    total_words = occurrences.total()
    for (entity, term), count in cooccurrences.items():
        entity_prob = context_word_counts[entity] / total_words
        pmi = math.log2(count / occurrences[term] / entity_prob)
        has_min_support = len(supporting_texts[entity, term]) >= policy.min_texts
        if has_min_support and pmi >= -math.log2(entity_prob) / policy.alpha:
            for text in supporting_texts[entity, term]:
                term_spans[text] |= {
                    (start, end)
                    for start, end in (
                        w.span() for w in words[text] if w[0].lower() == term
                    )
                    if not any(a <= start and end <= b for _, a, b in identifiers[text])
                }
    return term_spans


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [*"a1@.-+ ()😀\n", "0", "255", "256", "0007", "x@y.test", "1.2.3.4"]
    fragments += [
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "+4111111111111111",
        "000000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        "7" * 3000,
        "a@b" + ".c" * 20_000,
        "1 " * 3000,
        "é x@y.test 1.1.1.1" * 3000,
    ]
    spans_df = make_corpus(spark, texts).select(
        "doc_id", find_identifiers(col("text")).alias("spans")
    )
    for doc_id, spans in spans_df.collect():
        assert [(s.kind, s.start, s.end) for s in spans] == reference_spans(
            texts[doc_id]
        )
        assert all(s.value == texts[doc_id][s.start : s.end] for s in spans)
