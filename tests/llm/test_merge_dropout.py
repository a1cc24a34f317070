"""Tests for BPE-dropout: parity with SentencePiece and a naive encoder, and exact round trips."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
    random_text,
)
from tests.shops import make_df, values
from tillbook.llm.merge_dropout import (
    DEFAULT_MODEL_FILE,
    SPACE_MARK,
    PieceModel,
    decode_pieces,
    encode_with_dropout,
    is_skipped,
)
from tillbook.llm.queries import dropout_pieces
from tillbook.llm.tokens import tokenizer_path

TEXT_STRATEGY = st.text() | st.text(f"ab {SPACE_MARK}\n")
LONG_RUNS = [
    "the" * 60,
    " " * 150 + "x",
    "a" * 97,
    "=" * 96,
    "internationalisation" * 8,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(DEFAULT_MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(tokenizer_path(DEFAULT_MODEL_FILE)).read_bytes())


def reference_encode(processor, text, key, dropout):
    """Greedily apply the best-scoring merge not skipped by dropout, rescanning all pairs each step."""
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARK)))
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if piece_id != processor.unk_id() and not is_skipped(
                (key + position) % 2**64, piece_id, dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), i, (position, left + right))
                )
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, i, merged = min(candidates)
        symbols[i : i + 2] = [merged]


def test_zero_dropout_matches_sentencepiece(model, library, sample_rows):
    texts = [text or "" for _, text in sample_rows[:200] + EDGE_CASE_ROWS] + LONG_RUNS
    texts = [text.replace(SPACE_MARK, "") for text in texts]
    assert model.encode(texts, np.arange(len(texts)), 0).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
@pytest.mark.parametrize("stretch", [25, 100_000])
def test_dropout_matches_reference_encoder(
    model, library, monkeypatch, stretch, dropout
):
    monkeypatch.setattr("tillbook.llm.merge_dropout.STRETCH", stretch)
    texts = [random_text(seed, 12) for seed in range(20)] + LONG_RUNS
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, len(texts))
    expected = [
        reference_encode(library, *pair, dropout) for pair in zip(texts, keys.tolist())
    ]
    assert model.encode(texts, keys, dropout).to_pylist() == expected


def test_merge_skip_rate_matches_dropout_rate():
    positions = np.arange(100_000, dtype=np.uint64)
    assert is_skipped(positions, positions % 500, 0.1).mean() == pytest.approx(
        0.1, abs=0.005
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1), dropout=st.floats(0, 1))
def test_encode_decode_round_trip(model, texts, dropout):
    assert (
        model.decode(model.encode(texts, np.arange(len(texts)), dropout)).to_pylist()
        == texts
    )


def test_report_ids_decode_with_sentencepiece(spark, sample_dir, sample_rows, library):
    rows = dropout_pieces(spark, sample_dir).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert sorted((row.doc_id, library.decode(row.ids)) for row in rows) == sorted(
        sample_rows
    )


def test_edge_case_encoding_depends_on_seed_not_partitioning(spark):
    documents = make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    encoded_df = encode_with_dropout(documents, seed=1)
    rows = to_sorted_tuples(encoded_df)
    assert rows == to_sorted_tuples(encode_with_dropout(documents.coalesce(1), seed=1))
    assert rows != to_sorted_tuples(encode_with_dropout(documents, seed=2))
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_tuples(decode_pieces(encoded_df)) == to_sorted_tuples(expected)


def test_decode_handles_null_and_invalid_ids(spark, library):
    rows = [
        (1, None),
        (2, [1, None, *library.encode("fine"), 2]),
        (3, [-1, 10**6, 258]),
    ]
    decoded_df = decode_pieces(make_df(spark, "doc_id long, ids array<int>", rows))
    replacement_chars = "\N{REPLACEMENT CHARACTER}" * 3
    assert values(decoded_df, "doc_id", "text") == {
        1: "",
        2: "fine",
        3: replacement_chars,
    }


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_with_dropout(make_corpus(spark, []))).collect() == []
