"""Data quality reports for a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators.joins import union_all
from tillbook.plans.shop import DerivedShop, open_shop
from tillbook.quality import profiles
from tillbook.schemas import SHOP_TABLES
from tillbook.sources.exports import Exports

# Maps each source table used in analyses to its fully processed table.
ANALYSED_TABLES = {
    "customers": "clean_customers",
    "products": "clean_products",
    "orders": "orders_enriched",
    "order_items": "order_items_enriched",
    "reviews": "clean_reviews",
    "shipping": "clean_shipping",
}


def profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven exports. Fails if an export or column is missing."""
    reader = Exports(spark, data_dir)
    table_names = [f"raw_{table}" for table in SHOP_TABLES]
    return profiles.column_profile({name: reader.read(name) for name in table_names})


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and orphan keys for the source system's owners to investigate."""
    reader = Exports(spark, data_dir)
    table_names = [f"raw_{table}" for table in SHOP_TABLES]
    return profiles.audit_keys({name: reader.read(name) for name in table_names})


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule would repair or remove."""
    shop = DerivedShop(Exports(spark, data_dir))
    return union_all(shop.cleaning(table).rule_counts() for table in SHOP_TABLES)


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row, duplicate key and null counts between the raw and processed layers."""
    reader = Exports(spark, data_dir)
    shop = DerivedShop(reader, in_place=True)
    layers = {
        "raw": {table: reader.read(f"raw_{table}") for table in ANALYSED_TABLES},
        "processed": {
            table: getattr(shop, name) for table, name in ANALYSED_TABLES.items()
        },
    }
    return union_all(
        profiles.table_profile(tables).select(lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of statuses, methods, categories and ratings after cleaning."""
    shop = open_shop(spark, data_dir)
    return profiles.value_distributions(
        {
            "order_status": shop.clean_orders,
            "payment_method": shop.clean_payments,
            "shipping_method": shop.clean_shipping,
            "category": shop.clean_products,
            "rating": shop.clean_reviews,
        }
    )
