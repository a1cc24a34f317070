"""Tests that each token is packed exactly once, without gaps, into near-minimal sequence counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
)
from tests.shops import make_df
from tillbook.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack,
)
from tillbook.llm.queries import packed_pieces


def reference_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = np.array(tokenize(text), "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


def count_contiguous_sequences(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_packs_all_pieces_near_optimally(
    spark, sample_dir, sample_rows, library_ids
):
    packed_rows = packed_pieces(spark, sample_dir).collect()
    pieces = reference_pieces(sample_rows, library_ids, 4096)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        expected
    )
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 4096)
    assert count_contiguous_sequences(packed_rows, 4096) <= min_sequences + 1


def test_edge_case_rows_round_trip_through_sequences(spark, encoding, library_ids):
    packed_df = pack(
        split_into_pieces(
            make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS), encoding, 64
        ),
        64,
        group_size=64,
    )
    rows = packed_df.collect()
    expected = reference_pieces(EDGE_CASE_ROWS, library_ids, 64)
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_contiguous_sequences(rows, 64) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_underfull_bins_are_merged_across_groups(spark):
    lengths = [None, *random.Random(1).choices(range(4), k=400)]
    pieces_df = make_df(
        spark, "length int, offset string, item int", [(n, "old", 7) for n in lengths]
    )
    packed_rows = pack(pieces_df, capacity=1000, group_size=16, fan_in=4).collect()
    assert Counter((row.length, row.item) for row in packed_rows) == Counter(
        (n, 7) for n in lengths
    )
    assert count_contiguous_sequences(packed_rows, 1000) == 1


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_rows = pack(
        make_df(spark, "length int", [(6,)] * 200), capacity=10, group_size=32
    ).collect()
    assert count_contiguous_sequences(packed_rows, 10) == len(packed_rows) == 200


def test_best_fit_picks_tightest_bin_and_rejects_oversized_items():
    assert pack_best_fit([5, 7, 3, 5, 10], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])
    with pytest.raises(ValueError, match="11"):
        pack_best_fit([11], 10)


def test_empty_input_returns_no_rows(spark, encoding):
    assert (
        assemble_sequences(
            pack(split_into_pieces(make_corpus(spark, []), encoding))
        ).collect()
        == []
    )
