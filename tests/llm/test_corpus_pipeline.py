"""End-to-end tests for the corpus pipeline. All insults and addresses are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    to_sorted_tuples,
    random_text,
)
from tests.shops import make_df

LONG_TEXT = random_text(1000, 3000)
CLEAN_ROWS = [(100 + n, random_text(100 + n, 80)) for n in range(60)]
TOXIC_ROWS = [
    (200 + n, f"{random_text(200 + n, 40)} you snarkwit, blorf!") for n in range(30)
]
INJECTED_ROWS = [
    (300, LONG_TEXT),
    (301, LONG_TEXT.replace(" ", "  ")),
    (302, f"{LONG_TEXT} The end."),
    (303, "Go Quillby ada@example.test ba."),
]


def run(spark, data_dir, rows, labels):
    make_corpus_with_conflicting_columns(spark, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out").collect()


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    labels = [(id_, 0) for id_, _ in CLEAN_ROWS[5:]] + [
        (id_, 1) for id_, _ in TOXIC_ROWS[5:]
    ]
    run(
        spark,
        data_dir,
        EDGE_CASE_ROWS + CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS,
        labels,
    )
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_only_expected_documents(spark, stages):
    remaining_ids = {
        doc_id for doc_id, _ in EDGE_CASE_ROWS + CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS
    }
    for stage_df, dropped_ids in zip(
        stages, [dict(TOXIC_ROWS), {2, 301}, {3, 302}, set()]
    ):
        remaining_ids -= set(dropped_ids)
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
        assert stage_df.dtypes == make_corpus_with_conflicting_columns(spark, []).dtypes


def test_packing_uses_sanitised_texts(stages, library_ids):
    texts = [(row.doc_id, row.text) for row in stages[3].collect()]
    assert {(303, "Go [REMOVED] [EMAIL] ba."), *CLEAN_ROWS} <= set(texts)
    expected = [
        (
            doc_id,
            b"".join(id_.to_bytes(4, "little") for id_ in ids[start : start + 4096]),
        )
        for doc_id, ids in ((doc_id, library_ids(text)) for doc_id, text in texts)
        for start in range(0, len(ids), 4096)
    ]
    assert to_sorted_tuples(stages[4].select("doc_id", "ids")) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
