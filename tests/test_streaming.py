"""Streams end at the batch result, however their rows arrive and wherever they are stopped."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import run_duckdb_query, assert_same_rows
from tests.shops import add_export_file, make_edge_case_exports, write_exports
from tillbook.expected import expected_sql
from tillbook.sources.csv_files import write_csv
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.streaming.customer_rollup import stream_customer_rollup
from tillbook.streaming.late_deliveries import stream_late_deliveries
from tillbook.streaming.monthly_revenue import stream_monthly_revenue
from tillbook.streaming.order_state import stream_order_state
from tillbook.streaming.payment_failures import stream_payment_failures
from tillbook.streaming.runner import Pace

STREAMED_EXPORTS = {
    stream_order_state: ["order_updates"],
    stream_monthly_revenue: ["raw_order_items"],
    stream_customer_rollup: ["raw_orders"],
    stream_payment_failures: ["raw_payments"],
    stream_late_deliveries: ["raw_orders", "raw_shipping"],
}
parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMED_EXPORTS, ids=lambda stream: stream.__name__
)


def assert_stream_matches_expected(result, stream, data_dir):
    assert_same_rows(result, run_duckdb_query(data_dir, expected_sql(stream.__name__)))


@parametrize_streams
def test_a_single_file_streams_to_the_batch_result(spark, sample_dir, stream):
    assert_stream_matches_expected(stream(spark, sample_dir), stream, sample_dir)


@parametrize_streams
def test_old_files_restarts_and_a_crash_change_nothing(
    spark, tmp_path, monkeypatch, stream
):
    exports = make_edge_case_exports(seed=2)
    streamed = {name: exports.pop(name) for name in STREAMED_EXPORTS[stream]}
    data_dir = write_exports(tmp_path / "in", exports)

    def arrive(third):
        for name, rows in streamed.items():
            add_export_file(
                data_dir, name, rows[third::3], days_old=30 if third == 2 else 0
            )

    def run():
        return stream(spark, data_dir, str(tmp_path / "out"), Pace(files_per_batch=1))

    arrive(0)
    assert_stream_matches_expected(run(), stream, data_dir)

    upsert = KeyedTable.upsert

    def crash_before_the_batch_is_committed(table, *arguments, **options):
        upsert(table, *arguments, **options)
        if stream.__name__.endswith(table.folder.rpartition("/")[2]):
            raise OSError("power cut")

    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", crash_before_the_batch_is_committed)
        run()
    arrive(2)
    assert_stream_matches_expected(run(), stream, data_dir)


def test_csv_files_can_be_streamed(spark, odd_dir, tmp_path):
    write_csv(
        Exports(spark, odd_dir).read("order_updates"), f"{tmp_path}/order_updates.csv"
    )
    assert_stream_matches_expected(
        stream_order_state(spark, str(tmp_path)), stream_order_state, odd_dir
    )


def test_a_stream_may_start_before_its_first_file(spark, tmp_path):
    (tmp_path / "order_updates.parquet").mkdir()
    assert stream_order_state(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    add_export_file(
        tmp_path, "order_updates", make_edge_case_exports(seed=2)["order_updates"]
    )
    states = stream_order_state(spark, str(tmp_path), f"{tmp_path}/out")
    assert_stream_matches_expected(states, stream_order_state, str(tmp_path))
