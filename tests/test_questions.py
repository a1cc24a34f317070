"""Test the report job's output for each SQL question against the standalone statements."""

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tillbook.jobs.sql_report import sql_report_job
from tillbook.plans.shop import StoredShop
from tillbook.questions.expected_answers import EXPECTED_ANSWERS
from tillbook.questions.library import TOPICS, load_questions, open_session
from tillbook.segments.rfm import score_by_equal_tiles
from tillbook.session import map_concurrently
from tillbook.sources.runs import require_published_run

# Expected ORDER BY clause for each ranked answer; #n refers to the n-th column.
EXPECTED_SORT_ORDERS = {
    "#1": """categories order_statuses payment_methods shipping_methods monthly_totals
        revenue_growth running_revenue new_and_returning order_growth spend_bands discount_bands""",
    "#2 DESC": "category_margins category_shares busiest_weekdays",
    "revenue DESC": "payment_mix sales_by_state top_sub_categories category_leaders",
    "total_revenue DESC": "top_products_by_revenue segment_sizes",
    "profit_margin_pct DESC": "top_products_by_margin",
    "profit_margin_pct": "worst_margins",
    "lifetime_revenue DESC, customer_id": "biggest_spenders",
    "state, lifetime_revenue DESC, customer_id": "biggest_spenders_per_state",
    "round(revenue - prev_order_revenue, 2), customer_id": "shrinking_orders",
    "#4 DESC": """top_products_by_units best_segments_by_state cancellations_by_category
        late_parcels payment_failures""",
    "rfm_sum DESC, customer_id": "best_by_equal_tiles",
    "monetary DESC, customer_id": "win_back_targets",
    "avg_rating DESC": "category_ratings",
    "regexp_extract(#1, '[0-9]+')::INT": "ratings_by_delivery_time",
    "avg_delivery_days": "transit_times",
}


@pytest.fixture(scope="module")
def delivery(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("answers"))
    report_rows = sql_report_job(spark, odd_dir, output_dir, "questioned").collect()
    return require_published_run(spark, output_dir), report_rows


def test_loads_all_52_questions_with_question_text():
    questions = load_questions()
    assert sorted(question.name for question in questions) == sorted(EXPECTED_ANSWERS)
    assert len(questions) == 52
    assert all(question.wording.endswith("?") for question in questions)


@pytest.mark.parametrize(
    "name, order",
    [
        (name, order_by)
        for order_by, names in EXPECTED_SORT_ORDERS.items()
        for name in names.split()
    ],
)
def test_place_column_matches_expected_sort_order(delivery, name, order):
    rows = [row for row in delivery[1] if row.statement == name]
    answer = pa.Table.from_pylist(
        [json.loads(r.result_row) | {"place": r.place} for r in rows]
    )
    with duckdb.connect(
        config={"default_null_order": "nulls_first_on_asc_last_on_desc"}
    ) as db:
        sorted_answer = db.from_arrow(answer).query(
            "answer", f"FROM answer ORDER BY {order}, place"
        )
        assert [row[-1] for row in sorted_answer.fetchall()] == list(
            range(1, len(rows) + 1)
        )


def test_exported_sql_scripts_reproduce_answers_in_new_session(spark, delivery):
    warehouse = delivery[0]
    session = open_session(spark, "questioned")
    scripts = "".join(
        Path(warehouse.path(f"sql/{topic}.sql")).read_text() for topic in TOPICS
    )
    statements = dict(zip(load_questions(), scripts.split(";\n")[:-1], strict=True))

    def assert_matches_stored_answer(question):
        stored_df = warehouse.read(f"answers/{question.title}")
        assert_same_rows(session.sql(statements[question]), stored_df)

    map_concurrently(spark, assert_matches_stored_answer, statements)
    expected_scores_df = score_by_equal_tiles(StoredShop(warehouse).buyers)
    assert_same_rows(session.table("tile_scores"), expected_scores_df)
