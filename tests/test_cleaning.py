"""Tests for the cleaning rules against hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.shops import (
    make_raw_export,
    make_df,
    make_edge_case_exports,
    values,
    write_exports,
)
from tillbook.cleaning import tables
from tillbook.plans.shop import open_shop
from tillbook.schemas import SHOP_TABLES


def keys(spark, key_column, *ids):
    return make_df(spark, f"{key_column} long", [(id_,) for id_ in ids])


def rule_counts(result):
    return values(result.rule_counts(), "rule_name", "row_count")


def test_invalid_ages_are_imputed_with_truncated_median_of_deduplicated_rows(spark):
    ages = [12, 13, 100, 101, None, 30, 41]
    records = [{"customer_id": id_, "age": age} for id_, age in enumerate(ages)]
    result = tables.clean_customers(
        make_raw_export(
            spark,
            "raw_customers",
            *records,
            {"customer_id": 0, "age": 99, "email": "later"},
        )
    )
    cleaned_rows = result.rows().orderBy("customer_id").collect()
    assert [row.age for row in cleaned_rows] == [35, 13, 100, 35, 35, 30, 41]
    assert {row.email for row in cleaned_rows} == {"unknown@unknown.com"}
    expected = {"duplicates": 1, "invalid_age": 2, "missing_age": 3, "missing_email": 7}
    assert rule_counts(result) == expected


def test_selling_prices_are_corrected_using_imputed_cost(spark):
    prices = [
        (" toys", 100, 100),
        ("TOYS", 100, 101),
        ("Toys", None, 5),
        ("Books", None, 5),
    ]
    records = [
        {
            "product_id": id_,
            "category": category,
            "cost_price": cost,
            "selling_price": price,
        }
        for id_, (category, cost, price) in enumerate(prices)
    ]
    cleaned_df = tables.clean_products(
        make_raw_export(spark, "raw_products", *records)
    ).rows()
    assert values(cleaned_df, "product_id", "selling_price") == {
        0: 125,
        1: 101,
        2: 125,
        3: 5,
    }


def test_orphan_order_is_dropped_even_if_later_duplicate_is_valid(spark):
    raw_df = make_raw_export(
        spark,
        "raw_orders",
        {"order_id": 1, "customer_id": 404},
        {"order_id": 1, "customer_id": 7},
    )
    assert tables.clean_orders(raw_df, keys(spark, "customer_id", 7)).rows().isEmpty()


def test_delivery_date_is_nulled_only_if_before_order_date(spark):
    order_dates = {1: "2024-01-06", 2: "2024-01-05", 3: "unknown"}
    records = [
        {"order_id": id_, "order_date": order_date, "delivery_date": "2024-01-05"}
        for id_, order_date in order_dates.items()
    ]
    orders = tables.deduplicate_orders(make_raw_export(spark, "raw_orders", *records))
    delivery_date = date(2024, 1, 5)
    assert values(orders, "order_id", "delivery_date") == {
        1: None,
        2: delivery_date,
        3: delivery_date,
    }
    assert set(values(orders, "order_id", "order_status").values()) == {"Unknown"}


def test_median_price_includes_orphan_items_but_excludes_invalid_quantities(spark):
    order_items = [
        (1, 1, 1, None, None, Decimal("0.95")),
        (2, 404, 1, 50, Decimal("10.00"), None),
        (3, 1, 1, 1, Decimal("10.01"), Decimal("-0.1")),
        (4, 1, 1, 51, Decimal("999"), None),
        (5, 1, 2, 1, None, None),
        (6, 1, None, 1, None, None),
        (7, 1, None, 1, Decimal("3"), None),
    ]
    raw_df = make_df(
        spark, make_raw_export(spark, "raw_order_items").schema, order_items
    )
    result = tables.clean_order_items(
        raw_df, keys(spark, "order_id", 1), keys(spark, "product_id", 1, 2)
    )
    assert sorted(result.rows().collect()) == [
        (1, 1, 1, None, Decimal("10.01"), Decimal("0.9")),
        (3, 1, 1, 1, Decimal("10.01"), 0),
    ]
    expected = {
        "invalid_quantity": 1,
        "missing_unit_price": 3,
        "unpriced": 2,
        "orphans": 2,
    }
    assert rule_counts(result) == expected


def test_shipments_are_deduplicated_by_shipping_id_then_order_id(spark):
    pairs = [(1, 10), (1, 20), (2, 20), (3, 20)]
    records = [{"shipping_id": id_, "order_id": order_id} for id_, order_id in pairs]
    result = tables.clean_shipping(
        make_raw_export(spark, "raw_shipping", *records),
        keys(spark, "order_id", 10, 20),
    )
    assert values(result.rows(), "order_id", "shipping_id") == {10: 1, 20: 2}


def test_ratings_are_rounded_half_to_even_and_clipped_to_range(spark):
    ratings = [2.5, 4.0, 5.0, 10.0, None, float("nan")]
    records = [
        {
            "review_id": id_,
            "order_id": id_,
            "customer_id": 1,
            "product_id": 1,
            "rating": rating,
        }
        for id_, rating in enumerate(ratings)
    ]
    cleaned_df = tables.clean_reviews(
        make_raw_export(spark, "raw_reviews", *records),
        keys(spark, "order_id", *range(6)),
        keys(spark, "customer_id", 1),
        keys(spark, "product_id", 1),
    ).rows()
    assert [row.rating for row in sorted(cleaned_df.collect())] == [2, 4, 5, 5, 4, 4]


@pytest.fixture(scope="module")
def repeated_dir(tmp_path_factory):
    exports = make_edge_case_exports(seed=1)
    duplicated_exports = {name: rows[::-1] + rows for name, rows in exports.items()}
    duplicated_exports["raw_order_items"] = exports["raw_order_items"][::-1]
    return write_exports(tmp_path_factory.mktemp("repeated"), duplicated_exports)


@pytest.mark.parametrize("table", SHOP_TABLES)
def test_duplicating_and_reordering_records_does_not_change_output(
    spark, refreshed, odd_dir, repeated_dir, table
):
    assert_same_rows(
        getattr(open_shop(spark, repeated_dir), f"clean_{table}"),
        refreshed(odd_dir).warehouse.read(f"clean_{table}"),
    )
