"""Tests that subtracting and decoding two sketches recovers the paragraph set difference."""

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_digest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
)
from tests.shops import make_df
from tillbook.llm.paragraph_sketch import (
    NUM_HASH_TABLES,
    DEFAULT_WIDTH,
    compare_versions,
    subtract_fingerprints,
)


def reference_digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), 42), "big", signed=True)
        for line in lines
    }


def make_numbered_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(3)
    pairs = [
        (
            make_numbered_paragraphs(range(5000)),
            make_numbered_paragraphs(range(2, 5001)),
        ),
        (
            make_numbered_paragraphs(range(1500)),
            make_numbered_paragraphs(range(1000, 2500)),
        ),
        ("a\nb\na\n", " b\r\n\n\ta"),
        (None, ""),
        (None, "new"),
    ]
    for _ in range(300):
        pairs.append(
            [
                make_numbered_paragraphs(rng.sample(range(40), rng.randrange(40)))
                for _ in "ab"
            ]
        )
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    versions_df = make_df(spark, "id int, text string, new string", rows)
    return compare_versions(versions_df, ["new"]).orderBy("id").collect()


def test_recovers_exact_set_differences(compared):
    for row in compared:
        old = reference_digests(row.text)
        new = reference_digests(row.new)
        assert row.new_change.removed == sorted(old - new)
        assert row.new_change.added == sorted(new - old)
        assert row.new_change.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.new_fingerprint) == (old == new)
        assert row.fingerprint.count(" ") <= NUM_HASH_TABLES * DEFAULT_WIDTH


def test_sketch_width_scales_with_diff_size_not_text_length(compared):
    assert compared[0].new_change.width == DEFAULT_WIDTH
    assert compared[1].new_change.width == 1024


def test_subtracts_stored_fingerprints_without_source_texts(spark, compared):
    pairs = [(row.fingerprint, row.new_fingerprint) for row in compared] + [
        ("16", "64")
    ]
    fingerprints_df = make_df(spark, "old string, new string", pairs)
    *diffs, mismatched = fingerprints_df.select(
        subtract_fingerprints(col("old"), col("new"))
    ).collect()
    assert mismatched == (None,)
    for row, (change,) in zip(compared, diffs):
        assert change == (
            row.new_change[:3] if row.new_change.width == DEFAULT_WIDTH else None
        )


def test_edge_case_self_comparison_preserves_columns_and_finds_no_changes(spark):
    documents = make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS).withColumn(
        "copy", col("text")
    )
    result_df = compare_versions(documents, ["copy"])
    rows = result_df.collect()
    assert result_df.columns == [*documents.columns, "copy_fingerprint", "copy_change"]
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert all(row.copy_change == ([], [], DEFAULT_WIDTH, 1.0) for row in rows)
    assert all(row.fingerprint == row.copy_fingerprint for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(make_corpus(spark, [])).collect() == []
