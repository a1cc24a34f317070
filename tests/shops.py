"""Builders for small shop datasets. All names, addresses and malformed values are synthetic."""

import os
import random
import time
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas

NO_BREAK_SPACE = chr(0xA0)
BIG_ID = 2**40

NAMES = ["Ada Quill", ' "Bo", Jr. ', "Cy\nNext", "back\\slash", "Éowyn", " ", ""]
INVALID_DATES = [
    "",
    "soon",
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
]
STATUSES = ["Delivered"] * 6 + ["Cancelled"] * 2 + ["Returned", "Shipped"]
INVALID_STATUSES = ["Canceled", "on-hold", ""]


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; `schema` may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_raw_export(spark, name, *rows):
    """Create a raw export from dicts, numbering `export_row` in order; omitted columns are null."""
    numbered_rows = [
        {"export_row": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return make_df(spark, schemas.EXPORT_SCHEMAS[name], numbered_rows)


def values(df, key, column):
    """Collect a DataFrame into a dict mapping `key` to `column`."""
    return {row[key]: row[column] for row in df.collect()}


def write_exports(data_dir, tables):
    """Write each export as a single-file directory; exports missing from `tables` are empty."""
    for name in schemas.EXPORT_SCHEMAS:
        add_export_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_export_file(data_dir, name, rows, days_old=0):
    """Add a Parquet file to an export; `days_old` backdates its mtime to simulate a backfill."""
    export_dir = Path(data_dir, f"{name}.parquet")
    export_dir.mkdir(parents=True, exist_ok=True)
    path = export_dir / f"part-{len(list(export_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(schemas.EXPORT_SCHEMAS[name], rows), path)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def make_simple_exports(sales):
    """Build exports with one single-item order per (customer, date, price[, discount]) tuple."""
    orders, order_items = [], []
    for order_id, (customer_id, order_date, price, *discount) in enumerate(
        sales, start=1
    ):
        ids = {
            "order_id": order_id,
            "export_row": order_id,
            "order_item_id": order_id,
            "product_id": 1,
        }
        orders.append(
            ids
            | {
                "customer_id": customer_id,
                "order_date": order_date,
                "order_status": "Shipped",
            }
        )
        amounts = {"unit_price": Decimal(price), "discount": Decimal(*discount)}
        order_items.append(ids | amounts | {"quantity": 1})
    customer_ids = sorted({order["customer_id"] for order in orders})
    return {
        "raw_customers": [
            {"customer_id": n, "state": "North", "export_row": n} for n in customer_ids
        ],
        "raw_products": [
            {"product_id": 1, "category": "Toys", "cost_price": 5, "export_row": 1}
        ],
        "raw_orders": orders,
        "raw_order_items": order_items,
    }


def make_edge_case_exports(seed, num_customers=150, num_orders=700):
    """Build exports with nulls, ties, conflicting duplicates and a hot key on a third of the rows."""
    rng = random.Random(seed)
    num_products = max(num_customers // 4, 1)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_choice(*options):
        return maybe_null(rng.choice(options))

    def random_label(*options):
        formatter = rng.choice(
            [str, str, str.upper, str.lower, f"\t{{}}{NO_BREAK_SPACE}".format]
        )
        return maybe_null(formatter(rng.choice(options)))

    def random_amount(*options):
        return maybe_null(Decimal(rng.choice(options)))

    def random_foreign_key(num_keys):
        return maybe_null(
            BIG_ID + (0 if rng.random() < 1 / 3 else rng.randrange(num_keys + 3))
        )

    def to_raw_date(day):
        return maybe_null(
            rng.choice(INVALID_DATES) if rng.random() < 0.05 else day.isoformat()
        )

    def random_date():
        year = rng.choice([2019, 2023, 2024, 2024])
        month = rng.choice([1, 2, 3, 7, 12])
        return date(year, month, rng.choice([1, 2, 15, 28]))

    def make_shipping_dates(order_date):
        delivery_date = order_date + timedelta(
            rng.choice([-2, 0, 3, 4, 5, 6, 7, 8, 10, 11, 100, 101])
        )
        return {
            "shipping_date": to_raw_date(order_date + timedelta(1)),
            "delivery_date": to_raw_date(delivery_date),
        }

    def make_customer():
        return {
            "customer_name": random_choice(*NAMES),
            "email": random_choice("a@example.test", " ", ""),
            "gender": random_label("Female", "Male", "Other"),
            "age": random_choice(-5, 12, 13, 30, 41, 100, 101),
            "city": random_label("Old  Port", "Old Port", "D'Île-on-sea", ""),
            "state": random_label("North", "South", "Öst", "Zed 3rd"),
            "signup_date": to_raw_date(
                random_date() + timedelta(rng.choice([0, 0, 0, 400]))
            ),
        }

    def make_product():
        category = random_label("Toys", "Men's DIY", "Home & Décor", "Uncosted")
        has_cost = "uncosted" not in (category or "").lower()
        return {
            "product_name": random_choice(*NAMES),
            "category": category,
            "sub_category": random_label(*"ABCDE"),
            "brand": random_choice("acme", " acme ", "Zenith"),
            "cost_price": (
                random_choice(None, random_amount("0", "5.01", "12", "900.02"))
                if has_cost
                else None
            ),
            "selling_price": random_amount("0", "12", "19.99", "2500"),
        }

    def make_order():
        order_date = random_date()
        return make_shipping_dates(order_date) | {
            "customer_id": random_foreign_key(num_customers),
            "order_date": to_raw_date(order_date),
            "order_status": random_label(*STATUSES, *INVALID_STATUSES),
            "payment_id": maybe_null(7),
        }

    def make_order_item(order_item_id):
        return {
            "order_item_id": order_item_id,
            "order_id": random_foreign_key(num_orders),
            "product_id": random_foreign_key(num_products),
            "quantity": random_choice(-1, 0, 1, 1, 1, 2, 3, 50, 51),
            "unit_price": random_amount(
                "-25", "0", "0.05", "19.99", "19.99", "20", "2500"
            ),
            "discount": random_amount(
                "-0.1", "0", "0", "0.1", "0.15", "0.2", "0.3", "0.5", "15"
            ),
        }

    def make_payment():
        return {
            "order_id": random_foreign_key(num_orders),
            "payment_method": random_label("Card", "QR transfer", " "),
            "payment_status": random_label("Success", "Success", "Failed", "Pending"),
            "payment_amount": random_amount(
                "-1", "0.05", "0.06", "19.99", "20.04", "2500"
            ),
        }

    def make_shipment():
        return make_shipping_dates(random_date()) | {
            "order_id": random_foreign_key(num_orders),
            "shipping_method": random_label("Same-Day", "Regular", ""),
            "shipping_cost": random_amount("0", "4.01", "4.02", "49.95"),
        }

    def make_review():
        return {
            "order_id": random_foreign_key(num_orders),
            "customer_id": random_foreign_key(num_customers),
            "product_id": random_foreign_key(num_products),
            "rating": random_choice(
                -1.0, 1.5, 2.5, 3.7, 4.0, 5.0, 10.0, float("nan"), float("inf")
            ),
            "review_date": to_raw_date(random_date()),
        }

    def make_rows_with_duplicates(key_column, num_keys, make_record):
        keys = [
            *range(num_keys),
            *rng.choices(range(num_keys), k=num_keys // 4),
            *[1] * (num_keys // 3),
        ]
        rng.shuffle(keys)
        rows = [
            make_record() | {key_column: BIG_ID + id_, "export_row": i}
            for i, id_ in enumerate(keys)
        ]
        return duplicate_and_shuffle(rows)

    def duplicate_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    raw_orders = make_rows_with_duplicates("order_id", num_orders, make_order)

    def make_update(update_id):
        changed_order = make_order() | {
            "order_id": random_foreign_key(num_orders) or BIG_ID + num_orders + 1
        }
        return (changed_order if rng.random() < 0.8 else rng.choice(raw_orders)) | {
            "update_id": update_id,
            "changed_at": datetime(2026, 1, rng.randint(1, 3), tzinfo=timezone.utc),
        }

    def make_signup_line(line_id):
        fields = [rng.choice(["7", '"8"', "007", "1e3", "", "1" * 19, "9", "9", "9"])]
        fields += rng.choices(
            ["a", "", '""', '"x, ""y"""', " b\\"] * 6 + ['c"', '"d'], k=7
        )
        fields[4] = rng.choice(["31", "31.0", '"-5"', "", "", "forty", "1000", "3.5"])
        record = ",".join((fields + ["extra"])[: rng.choice([7, 8, 8, 8, 8, 9])])
        line_text = random_choice(*[record] * 8, "", "customer_id,customer_name")
        return {"line_id": line_id, "file_name": "week.csv", "line_text": line_text}

    return {
        "raw_customers": make_rows_with_duplicates(
            "customer_id", num_customers, make_customer
        ),
        "raw_products": make_rows_with_duplicates(
            "product_id", num_products, make_product
        ),
        "raw_orders": raw_orders,
        "raw_order_items": [make_order_item(i) for i in range(3 * num_orders)],
        "raw_payments": make_rows_with_duplicates(
            "payment_id", num_orders, make_payment
        ),
        "raw_shipping": make_rows_with_duplicates(
            "shipping_id", num_orders, make_shipment
        ),
        "raw_reviews": make_rows_with_duplicates("review_id", num_orders, make_review),
        "order_updates": duplicate_and_shuffle(
            [make_update(i) for i in range(num_orders // 2)]
        ),
        "signup_csv_lines": [make_signup_line(i) for i in range(num_orders)],
    }


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
