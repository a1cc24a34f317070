"""Access to the shop's tables, either derived from raw exports or read from a warehouse.

Reports are written against `Shop` and return the same rows with either implementation. Deriving
suits a one-off query on fresh exports; after a refresh, reading from the warehouse avoids rerunning
the cleaning for every report.
"""

from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.cleaning import tables as cleaning
from tillbook.cleaning.audit import CleaningResult
from tillbook.features import orders as order_features
from tillbook.features.customers import (
    PURCHASE_HISTORY_COLUMNS,
    filter_active_customers,
    build_customer_features,
)
from tillbook.features.lines import add_line_amounts
from tillbook.operators.joins import (
    can_broadcast,
    flag_known_in_place,
    lookup_join,
    make_size_aware_lookup,
)
from tillbook.operators.spread import use_shuffle_partitions_for, use_small_splits
from tillbook.segments import rfm
from tillbook.segments.lifetime_value import estimate_lifetime_value
from tillbook.session import checkpoint
from tillbook.sources.exports import Exports
from tillbook.sources.runs import find_published_run
from tillbook.sources.warehouse import Warehouse


class Shop:
    """Interface for the tables that reports read."""

    clean_customers: DataFrame
    clean_products: DataFrame
    clean_orders: DataFrame
    clean_order_items: DataFrame
    clean_payments: DataFrame
    clean_shipping: DataFrame
    clean_reviews: DataFrame
    order_items_enriched: DataFrame
    orders_enriched: DataFrame
    customer_features: DataFrame
    rfm_segments: DataFrame
    customer_lifetime_value: DataFrame

    # Enriched line items and clean payments, shipments and reviews. These may contain orphan rows
    # that reference unknown orders, so they are meant for reports that join to orders anyway.
    lines: DataFrame
    payments: DataFrame
    shipments: DataFrame
    reviews: DataFrame
    # Clean orders that may reference unknown customers, for reports that join to customers anyway.
    order_headers: DataFrame

    # Clean orders with at least their totals, calendar fields and location.
    orders: DataFrame
    # `orders` plus payment and shipping: everything except customer history, which requires a sort.
    fulfilled_orders: DataFrame
    # The purchase history of active customers, in a form that is cheap to read repeatedly.
    buyers: DataFrame
    # Enriched line items of non-cancelled orders, with customer, state and month.
    sold_lines: DataFrame


class StoredShop(Shop):
    """Reads the tables that a refresh wrote to a warehouse."""

    ALIASES = {
        "lines": "order_items_enriched",
        "payments": "clean_payments",
        "shipments": "clean_shipping",
        "reviews": "clean_reviews",
        "order_headers": "clean_orders",
        "orders": "orders_enriched",
        "fulfilled_orders": "orders_enriched",
    }

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def __getattr__(self, name: str) -> DataFrame:
        table = self.ALIASES.get(name, name)
        if table not in schemas.STORED_SCHEMAS:
            raise AttributeError(name)
        return self.warehouse.read(table)

    @property
    def buyers(self) -> DataFrame:
        return filter_active_customers(self.customer_features).select(
            *PURCHASE_HISTORY_COLUMNS
        )


class DerivedShop(Shop):
    """Builds the tables as query plans over the raw exports.

    Attributes are added by left joins on keys that Catalyst knows to be unique, so it can prune
    joins whose columns a report doesn't use. Foreign keys are validated as late as possible, by a
    join that is needed anyway, which keeps all per-order work in one partitioning. Amounts keep
    their wide types until then, so rows that cleaning drops cannot cause an overflow.

    Use `in_place` for reports that read all columns; see `tillbook.cleaning.tables`.
    """

    def __init__(self, exports: Exports, in_place: bool = False):
        self.exports = exports
        self.in_place = in_place
        self._raw = cache(lambda table: exports.read(f"raw_{table}"))

    def cleaning(self, table: str) -> CleaningResult:
        """Clean one of the seven exports, validating it against its derived parent tables."""
        parent_dfs = [
            getattr(self, f"clean_{parent}") for parent in cleaning.PARENT_TABLES[table]
        ]
        return cleaning.CLEANERS[table](self._raw(table), *parent_dfs, self.in_place)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self.cleaning("customers").rows()

    @cached_property
    def clean_products(self) -> DataFrame:
        return self.cleaning("products").rows()

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self.cleaning("orders").rows()

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return self.cleaning("order_items").rows()

    @cached_property
    def clean_payments(self) -> DataFrame:
        return self.cleaning("payments").rows()

    @cached_property
    def clean_shipping(self) -> DataFrame:
        return self.cleaning("shipping").rows()

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return self.cleaning("reviews").rows()

    @cached_property
    def lines(self) -> DataFrame:
        raw_lines = self._raw("order_items")
        listed_products = cleaning.build_price_catalogue(
            raw_lines, self.clean_products
        ).where("listed")
        # The raw products give an upper bound on the catalogue's size and are far cheaper to measure.
        size_bound_df = self._raw("products").drop("product_name")
        join_products = make_size_aware_lookup(
            listed_products, "product_id", raw_lines, size_bound_df
        )
        repaired_lines = cleaning.repair_lines(join_products(raw_lines))
        return add_line_amounts(repaired_lines.where("usable")).select(
            *schemas.ORDER_ITEMS_ENRICHED.names
        )

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.deduplicate_payments(self._raw("payments"), self.in_place)

    @cached_property
    def shipments(self) -> DataFrame:
        shipments = cleaning.deduplicate_shipments(self._raw("shipping"), self.in_place)
        return cleaning.fill_shipping_costs(shipments, in_place=self.in_place)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.cleaning("reviews").candidates.where(
            "known_customer AND known_product"
        )

    @cached_property
    def order_headers(self) -> DataFrame:
        return cleaning.deduplicate_orders(self._raw("orders"), self.in_place)

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        order_ids = self.clean_orders.select("order_id")
        if self.in_place:
            raw_lines = self._raw("order_items")
            matched_lines = flag_known_in_place(
                self.lines, order_ids, "order_id", "known", raw_lines
            ).where("known")
        else:
            matched_lines = lookup_join(self.lines, order_ids, "order_id")
        return matched_lines.to(schemas.ORDER_ITEMS_ENRICHED)

    @cached_property
    def sold_lines(self) -> DataFrame:
        return order_features.sold_lines(self.lines, self.orders).to(schemas.SOLD_LINES)

    @cached_property
    def orders(self) -> DataFrame:
        return order_features.with_customer_location(
            self._priced_orders, self.clean_customers
        )

    @cached_property
    def fulfilled_orders(self) -> DataFrame:
        return order_features.with_customer_location(
            self._fulfilled_orders, self.clean_customers
        )

    @cached_property
    def orders_enriched(self) -> DataFrame:
        # Each task holds its partition of five tables at once.
        order_count = self._raw("orders").count()
        priced_orders = order_features.add_order_totals(
            self.order_headers, self.lines, order_count
        )
        fulfilled_orders = order_features.with_fulfilment(
            priced_orders, self.payments, self.shipments
        )
        timeline = order_features.build_order_timeline(self.order_headers)
        return order_features.enrich_orders(
            fulfilled_orders, timeline, self.clean_customers
        )

    @cached_property
    def customer_features(self) -> DataFrame:
        return build_customer_features(self.clean_customers, self._priced_orders)

    @cached_property
    def buyers(self) -> DataFrame:
        spark = self.exports.spark
        raw_orders = self._raw("orders")
        with use_small_splits(spark), use_shuffle_partitions_for(
            spark, raw_orders.count()
        ):
            # Deduplicating rows with string columns requires a sort, which only duplicate orders need.
            order_headers = cleaning.deduplicate_orders(
                raw_orders, in_place=can_broadcast(spark)
            )
            priced_orders = order_features.add_order_totals(order_headers, self.lines)
            features = build_customer_features(self.clean_customers, priced_orders)
            return checkpoint(
                filter_active_customers(features).select(*PURCHASE_HISTORY_COLUMNS)
            )

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.segment_customers(
            rfm.score_customers(self.buyers), self.clean_customers
        )

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return estimate_lifetime_value(self.buyers, self.clean_customers)

    @cached_property
    def _priced_orders(self) -> DataFrame:
        """Orders with their totals, before the customer foreign key is validated."""
        return order_features.add_order_totals(self.order_headers, self.lines)

    @cached_property
    def _fulfilled_orders(self) -> DataFrame:
        return order_features.with_fulfilment(
            self._priced_orders, self.payments, self.shipments
        )


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Return a `Shop` for the last complete refresh in `data_dir`, falling back to its exports."""
    warehouse = find_published_run(spark, data_dir)
    return StoredShop(warehouse) if warehouse else DerivedShop(Exports(spark, data_dir))
