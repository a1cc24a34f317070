"""Tests for the toxicity classifier on unseen documents. The insults are made up for the tests."""

import math
import os
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
    random_text,
)
from tests.shops import make_df
from tillbook.llm import toxicity
from tillbook.llm.corpus import read_labels
from tillbook.llm.queries import toxicity_scores

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    return f"{random_text(seed, 30)} you Snarkwit! {random_text(-seed, 30)} blorf"


def test_held_out_precision_and_recall_meet_threshold(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.9
    )


def test_model_trained_on_edge_case_rows_and_labels_drops_only_toxic_texts(spark):
    train_rows = [
        (100 + n, make_toxic_text(n) if n % 3 == 0 else random_text(n, 60))
        for n in range(1, 150)
    ]
    labels = [(doc_id, int("blorf" in text)) for doc_id, text in train_rows]
    labels += [(1, 0), (6, 0), (6, None), (None, 1), (103, 0), (9999, 1)]
    unseen_rows = [(500, make_toxic_text(500).upper()), (None, make_toxic_text(501))]
    documents = make_corpus_with_conflicting_columns(
        spark, EDGE_CASE_ROWS + train_rows + unseen_rows
    )
    model = toxicity.train_toxicity(documents, make_df(spark, LABELS_SCHEMA, labels))

    non_toxic_rows = EDGE_CASE_ROWS + [
        row for row in train_rows if "blorf" not in row[1]
    ]
    filtered_df = toxicity.drop_toxic(documents, model)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        make_corpus_with_conflicting_columns(spark, non_toxic_rows)
    )
    scores_df = toxicity.score_toxicity(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS), model
    )
    expected = [
        (doc_id, model.probability(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(scores_df) == to_sorted_tuples(expected)
    assert model.probability(random_text(9, 2000) + " snarkwit") > model.probability(
        random_text(9, 2000)
    )


def test_log_count_ratios_match_naive_bayes(spark):
    examples = [(make_toxic_text(n), 1) for n in range(5)] + [
        (random_text(n, 50), 0) for n in range(10, 30)
    ]
    counts = [Counter(), Counter()]
    for text, label in examples:
        counts[label].update(set(toxicity.ngram_hashes(text).tolist()))
    clean_share, toxic_share = (
        counter.total() / (counts[0].total() + counts[1].total()) for counter in counts
    )
    labelled_df = make_df(spark, "text string, label int", examples)
    hashes, ratios = toxicity.log_count_ratios(labelled_df, 200)
    assert set(toxicity.ngram_hashes("snarkwit")) <= set(hashes)
    assert ratios.tolist() == pytest.approx(
        [
            math.log(
                (counts[1][h] / toxic_share + 2) / (counts[0][h] / clean_share + 2)
            )
            for h in hashes
        ]
    )


@pytest.mark.parametrize(
    "texts, labels, scores",
    [
        ([], [], []),
        (["one"], [(0, 0)], [1 / 5]),
        (["one"], [(0, 1)], [3 / 5]),
        ([""], [], [1 / 3]),
    ],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, texts, labels, scores
):
    documents = make_corpus(spark, texts)
    model = toxicity.train_toxicity(documents, make_df(spark, LABELS_SCHEMA, labels))
    scored_rows = toxicity.score_toxicity(documents, model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(scores)
