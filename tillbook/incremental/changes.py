"""Upsert and incremental aggregation helpers for tables whose rows can be updated later.

Each step reads only versions earlier than the one it writes, so it is idempotent and safe to
retry after an interruption.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.types import StructField, StructType

from tillbook.operators.joins import build_key_filter
from tillbook.operators.slices import sum_by_keys
from tillbook.session import checkpoint
from tillbook.sources.keyed_table import KeyedTable


def with_replaced_field(schema: StructType) -> StructType:
    """Extend `schema` with a `replaced` struct that holds the previous version of each row."""
    return StructType([*schema, StructField("replaced", schema)])


def upsert_rows(
    table: KeyedTable, version: int, source: DataFrame, update_condition: Column
) -> DataFrame:
    """Upsert the `source` rows that are new or satisfy `update_condition`, and return them.

    `source` must be unique by key. The condition can use its columns and the stored row as `replaced`.
    """
    (key,) = table.key
    columns = table.schema["replaced"].dataType.names
    if any(stored_version < version for stored_version in table.versions()):
        source = checkpoint(source.select(*columns))
        stored = table.read(before=version, only=build_key_filter(source, key))
        existing = stored.select(key, struct(*columns).alias("replaced"))
        upserts = source.join(existing, key, "left").where(
            isnull("replaced") | update_condition
        )
    else:
        upserts = source.withColumn("replaced", lit(None))
    table.upsert(version, upserts)
    return table.changes(version)


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Return each new row with `sign` 1 and each replaced row as a retraction with `sign` -1."""
    additions = changes.drop("replaced").withColumn("sign", lit(1))
    retractions = changes.where(isnotnull("replaced")).select(
        "replaced.*", lit(-1).alias("sign")
    )
    return additions.unionByName(retractions)


def apply_increments(
    table: KeyedTable, version: int, increments: DataFrame
) -> DataFrame:
    """Add `increments` to the stored totals and return the new totals for the affected keys."""
    stored = table.read(before=version).select(*increments.columns)
    combined = stored.withColumn("_touches", lit(0)).unionByName(
        increments.withColumn("_touches", lit(1))
    )
    return sum_by_keys(combined, *table.key).where(col("_touches") > 0).drop("_touches")
