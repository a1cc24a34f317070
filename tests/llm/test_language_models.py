"""Tests for the PPM and unigram models against in-memory reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    random_text,
)
from tillbook.llm.ppm import BOUNDARY, train_ppm
from tillbook.llm.queries import language_model_scores
from tillbook.llm.scoring import score_documents
from tillbook.llm.unigrams import train_unigrams


def fit_reference_ppm(train_texts, order):
    def count_ngrams(text):
        data = BOUNDARY * order + (text or "").encode() + BOUNDARY
        return Counter(data[i : i + order + 1] for i in range(len(data) - order))

    trie = defaultdict(Counter)
    for text in train_texts:
        for ngram, count in count_ngrams(text).items():
            for skip in range(order + 1):
                trie[ngram[skip:-1]][ngram[-1]] += count

    def probability(ngram):
        escape_prob, excluded = 1, set()
        for counts in filter(
            None, (trie.get(ngram[skip:-1]) for skip in range(order + 1))
        ):
            mass = sum(counts[byte] for byte in counts.keys() - excluded) + len(counts)
            if ngram[-1] in counts:
                return escape_prob * counts[ngram[-1]] / mass
            escape_prob *= len(counts) / mass
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(ngram)) for ngram, n in count_ngrams(text).items()
    )


def fit_reference_unigram(train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log10_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, log10_prob

    return score


def assert_close(actual, expected):
    def sort_key(row):
        return repr(row[0]), row[-1]

    assert [(row[:2], row[2:]) for row in sorted(actual, key=sort_key)] == [
        (row[:2], pytest.approx(row[2:], rel=1e-9))
        for row in sorted(expected, key=sort_key)
    ]


def test_report_matches_reference_models(spark, sample_rows, tmp_path):
    rows = sample_rows[:120]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    train_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    score_unigram = fit_reference_unigram(train_texts)
    score_ppm = fit_reference_ppm(train_texts, 5)
    scores = language_model_scores(spark, str(tmp_path)).drop("bits_per_byte").collect()
    assert_close(
        scores,
        [
            (id_, held_out[id_], *score_unigram(text), score_ppm(text))
            for id_, text in rows
        ],
    )


@pytest.mark.parametrize(
    "training, order, head_size",
    [
        (EDGE_CASE_ROWS[:8] + [(20, random_text(20, 500) + " " + "x" * 40)], 3, 50),
        ([], 1, 0),
    ],
    ids=["small head", "untrained"],
)
def test_edge_case_scores_match_reference_when_model_exceeds_broadcast_head(
    spark, training, order, head_size
):
    train_df = make_corpus_with_conflicting_columns(spark, training)
    train_texts = [text for _, text in training]
    unigram_model, _ = train_unigrams(train_df, head_size)
    models = {"words": unigram_model, "ppm": train_ppm(train_df, order, head_size)}
    rows = [*EDGE_CASE_ROWS, (21, "X" * 40)]
    scores_df = score_documents(
        make_corpus_with_conflicting_columns(spark, rows), models
    )
    score_unigram = fit_reference_unigram(train_texts)
    score_ppm = fit_reference_ppm(train_texts, order)
    expected = [
        (id_, *score_unigram(text)[:2], score_unigram(text)[3], score_ppm(text))
        for id_, text in rows
    ]
    assert_close(scores_df.select("doc_id", "words.*", "ppm.log10").collect(), expected)
    assert score_documents(make_corpus(spark, []), models).collect() == []
