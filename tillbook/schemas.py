"""Schemas for the raw exports and the tables written by a warehouse refresh.

The first column of every table is its key. `export_row` is a record's position in its export;
it records file order, which a distributed read does not preserve.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FRACTION = DecimalType(4, 2)
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by nullable columns given by name and type."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def _to_export_schema(clean_schema: StructType, **raw_types: DataType) -> StructType:
    """Derive a raw export schema, with dates as strings. `raw_types` adds or overrides columns."""
    types = {
        field.name: TEXT if field.dataType == DATE else field.dataType
        for field in clean_schema
    }
    return build_schema(**types | raw_types)


CUSTOMERS = build_schema(
    customer_id=LONG,
    customer_name=TEXT,
    email=TEXT,
    gender=TEXT,
    age=INT,
    city=TEXT,
    state=TEXT,
    signup_date=DATE,
)
PRODUCTS = build_schema(
    product_id=LONG,
    product_name=TEXT,
    category=TEXT,
    sub_category=TEXT,
    brand=TEXT,
    cost_price=MONEY,
    selling_price=MONEY,
)
ORDERS = build_schema(
    order_id=LONG,
    customer_id=LONG,
    order_date=DATE,
    order_status=TEXT,
    shipping_date=DATE,
    delivery_date=DATE,
    payment_id=LONG,
)
ORDER_ITEMS = build_schema(
    order_item_id=LONG,
    order_id=LONG,
    product_id=LONG,
    quantity=INT,
    unit_price=MONEY,
    discount=FRACTION,
)
PAYMENTS = build_schema(
    payment_id=LONG,
    order_id=LONG,
    payment_method=TEXT,
    payment_status=TEXT,
    payment_amount=MONEY,
)
SHIPPING = build_schema(
    shipping_id=LONG,
    order_id=LONG,
    shipping_date=DATE,
    delivery_date=DATE,
    shipping_method=TEXT,
    shipping_cost=MONEY,
)
REVIEWS = build_schema(
    review_id=LONG,
    order_id=LONG,
    customer_id=LONG,
    product_id=LONG,
    rating=INT,
    review_date=DATE,
)

ORDER_ITEMS_ENRICHED = build_schema(
    *ORDER_ITEMS,
    category=TEXT,
    sub_category=TEXT,
    brand=TEXT,
    cost_price=MONEY,
    selling_price=MONEY,
    revenue=MONEY,
    discount_amount=MONEY,
    cost=MONEY,
    profit=MONEY,
    profit_margin=DOUBLE,
)
SOLD_LINES = build_schema(
    *ORDER_ITEMS_ENRICHED, customer_id=LONG, state=TEXT, year_month=TEXT
)
ORDERS_ENRICHED = build_schema(
    *ORDERS,
    revenue=MONEY,
    cost=MONEY,
    profit=MONEY,
    discount_amount=MONEY,
    item_count=LONG,
    distinct_products=LONG,
    profit_margin=DOUBLE,
    order_year=INT,
    order_month=INT,
    order_month_name=TEXT,
    order_week=INT,
    order_day=INT,
    day_of_week=TEXT,
    year_month=TEXT,
    delivery_days=INT,
    payment_method=TEXT,
    payment_status=TEXT,
    shipping_method=TEXT,
    shipping_cost=MONEY,
    city=TEXT,
    state=TEXT,
    customer_order_count=LONG,
    customer_order_seq=LONG,
    is_repeat_customer=BOOLEAN,
    is_first_order=BOOLEAN,
)
CUSTOMER_FEATURES = build_schema(
    *CUSTOMERS,
    order_count=LONG,
    total_revenue=MONEY,
    total_profit=MONEY,
    first_order_date=DATE,
    last_order_date=DATE,
    avg_delivery_days=DOUBLE,
    average_order_value=MONEY,
    is_repeat_customer=BOOLEAN,
    customer_tenure_days=INT,
)
RFM_SEGMENTS = build_schema(
    customer_id=LONG,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    recency=INT,
    frequency=LONG,
    monetary=MONEY,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_score=TEXT,
    rfm_sum=INT,
    segment=TEXT,
    segment_description=TEXT,
)
RFM_SEGMENT_SUMMARY = build_schema(
    segment=TEXT,
    segment_order=INT,
    customer_count=LONG,
    total_revenue=DOUBLE,
    avg_revenue=DOUBLE,
    avg_frequency=DOUBLE,
    avg_recency=DOUBLE,
    pct_of_customers=DOUBLE,
    pct_of_revenue=DOUBLE,
)
CUSTOMER_LIFETIME_VALUE = build_schema(
    customer_id=LONG,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    order_count=LONG,
    total_revenue=MONEY,
    average_order_value=MONEY,
    customer_tenure_days=INT,
    clv=MONEY,
    clv_tier=TEXT,
)

# The seven source tables; each is exported as raw_<name> and stored as clean_<name>.
SHOP_TABLES = (
    "customers",
    "products",
    "orders",
    "order_items",
    "payments",
    "shipping",
    "reviews",
)

SIGNUPS = _to_export_schema(CUSTOMERS)

EXPORT_SCHEMAS = {
    "raw_customers": _to_export_schema(CUSTOMERS, export_row=LONG),
    "raw_products": _to_export_schema(PRODUCTS, export_row=LONG),
    "raw_orders": _to_export_schema(ORDERS, export_row=LONG),
    "raw_order_items": _to_export_schema(ORDER_ITEMS),
    "raw_payments": _to_export_schema(PAYMENTS, export_row=LONG),
    "raw_shipping": _to_export_schema(SHIPPING, export_row=LONG),
    "raw_reviews": _to_export_schema(REVIEWS, rating=DOUBLE, export_row=LONG),
    "order_updates": build_schema(
        StructField("update_id", LONG), *_to_export_schema(ORDERS), changed_at=TIMESTAMP
    ),
    "signup_csv_lines": build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
}

STORED_SCHEMAS = {
    "clean_customers": CUSTOMERS,
    "clean_products": PRODUCTS,
    "clean_orders": ORDERS,
    "clean_order_items": ORDER_ITEMS,
    "clean_payments": PAYMENTS,
    "clean_shipping": SHIPPING,
    "clean_reviews": REVIEWS,
    "order_items_enriched": ORDER_ITEMS_ENRICHED,
    "orders_enriched": ORDERS_ENRICHED,
    "sold_lines": SOLD_LINES,
    "customer_features": CUSTOMER_FEATURES,
    "rfm_segments": RFM_SEGMENTS,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
}
