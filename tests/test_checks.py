"""Each data quality check detects its target violation in deliberately invalid test data."""

from datetime import date
from decimal import Decimal

import pytest

from tests.shops import make_df, values
from tillbook import schemas
from tillbook.quality.checks import count_violations, find_failing_records
from tillbook.quality.profiles import column_profile
from tillbook.questions.library import load_questions

CUSTOMER = {
    "customer_id": 1,
    "customer_name": "Ada",
    "email": "a",
    "city": "Port",
    "age": 30,
}
PRODUCT = {"product_id": 1, "cost_price": 1, "selling_price": 2}
ORDER = {"order_id": 1, "customer_id": 1, "order_date": date(2030, 1, 1), "revenue": 10}
LINE = {
    "order_item_id": 1,
    "order_id": 1,
    "product_id": 1,
    "quantity": 2,
    "unit_price": 5,
}
LINE |= {"discount": 0, "revenue": Decimal("10.05"), "cost": 2, "profit": 8}
SEGMENT = {
    "customer_id": 1,
    "r_score": 1,
    "f_score": 5,
    "m_score": 3,
    "segment": "Lost",
}


@pytest.fixture(scope="module")
def faulty(spark):
    def make_table(schema, valid_row, *overrides):
        return make_df(
            spark,
            schema,
            [valid_row, *(valid_row | override for override in overrides)],
        )

    return {
        "customers": make_table(
            schemas.CUSTOMERS,
            CUSTOMER,
            {},
            {
                "customer_id": 2,
                "customer_name": None,
                "email": None,
                "city": None,
                "age": None,
            },
        ),
        "products": make_table(schemas.PRODUCTS, PRODUCT, {"selling_price": 1}),
        "orders": make_table(
            schemas.ORDERS_ENRICHED,
            ORDER,
            {"revenue": -1},
            {"order_id": 2, "customer_id": None, "order_date": date(2019, 12, 31)},
            {"order_id": 3, "delivery_date": date(2029, 1, 1)},
        ),
        "order_items": make_table(
            schemas.ORDER_ITEMS_ENRICHED,
            LINE,
            {
                "order_item_id": 2,
                "order_id": 9,
                "product_id": 9,
                "quantity": 0,
                "revenue": -1,
            },
        ),
        "rfm_segments": make_table(
            schemas.RFM_SEGMENTS,
            SEGMENT,
            {"m_score": 6},
            {"customer_id": 9, "segment": "Stray"},
        ),
        "reviews": make_table(
            schemas.REVIEWS, {"review_id": 1}, {"review_id": 2, "rating": 6}
        ),
    }


def get_core_tables(tables):
    return [tables[name] for name in ("customers", "products", "orders", "order_items")]


def test_each_check_counts_one_violation(faulty):
    checks = count_violations(
        *get_core_tables(faulty), faulty["rfm_segments"]
    ).collect()
    assert len({check.check_name for check in checks}) == 19
    assert [
        check for check in checks if (check.violations, check.passed) != (1, False)
    ] == []


def test_each_sanity_check_reports_its_failing_record(faulty):
    assert sorted(
        find_failing_records(*get_core_tables(faulty), faulty["reviews"]).collect()
    ) == [
        ("bad_line_value", 2),
        ("delivery_before_order", 3),
        ("duplicate_customer", 1),
        ("duplicate_order", 1),
        ("line_without_order", 2),
        ("null_city", 2),
        ("null_customer_name", 2),
        ("null_email", 2),
        ("order_without_customer", 2),
        ("price_not_above_cost", 1),
        ("rating_out_of_range", 2),
    ]


def test_sql_quality_questions_find_the_same_failing_records(spark, faulty):
    expected_ids = {
        "repeated_customers": 1,
        "repeated_orders": 1,
        "lines_without_order": 9,
        "orders_without_customer": 2,
        "impossible_lines": 2,
        "deliveries_before_order": 3,
        "ratings_off_scale": 2,
        "products_without_margin": 1,
    }
    questions = {question.name: question for question in load_questions()}
    ctes = ", ".join(f"{table} AS (FROM {{{table}}})" for table in faulty)
    for name, expected_id in expected_ids.items():
        rows = spark.sql(f"WITH {ctes}\n{questions[name].sql}", **faulty).collect()
        assert [row[0] for row in rows] == [expected_id], name


def test_column_profile_counts_code_points_and_skips_nulls(spark):
    df = make_df(spark, "id int, text string", [(1, "a😀"), (1, "a😀"), (2, None)])
    profile = column_profile({"t": df})
    assert values(profile, "column_name", "total_length") == {"id": None, "text": 4}
    assert values(profile, "column_name", "distinct_count") == {"id": 2, "text": 1}
    assert values(profile, "column_name", "null_count") == {"id": 0, "text": 1}
