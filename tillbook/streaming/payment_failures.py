"""Compute weekly failure rates per payment method from the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, trunc, when

from tillbook.cleaning.tables import deduplicate_payments
from tillbook.functions.numbers import cast_to_doubles, percent
from tillbook.incremental.changes import (
    to_signed_deltas,
    apply_increments,
    with_replaced_field,
)
from tillbook.operators.joins import build_key_filter, lookup_join
from tillbook.plans.shop import DerivedShop
from tillbook.reports.payments import FAILED
from tillbook.schemas import DATE, DOUBLE, LONG, MONEY, MONEY_TOTAL, TEXT, build_schema
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import (
    Pace,
    snapshot_lookups,
    upsert_earliest_records,
    run_stream,
)

# `week_start` is null when the order is unknown or undated; these payments are excluded from all totals.
PAYMENTS_SCHEMA = with_replaced_field(
    build_schema(
        payment_id=LONG,
        week_start=DATE,
        payment_method=TEXT,
        payment_status=TEXT,
        payment_amount=MONEY,
        export_row=LONG,
    )
)
FAILURE_RATES_SCHEMA = build_schema(
    week_start=DATE,
    payment_method=TEXT,
    total_transactions=LONG,
    failed_transactions=LONG,
    failed_amount=MONEY_TOTAL,
    failed_rate_pct=DOUBLE,
)


def compute_payment_increments(signed_payments: DataFrame) -> DataFrame:
    """Return increments to the week and method totals: positive for new payments, negative for replaced ones."""
    sign = col("sign")
    failed_sign = when(col("payment_status") == FAILED, sign)
    return signed_payments.where(isnotnull("week_start")).select(
        "week_start",
        "payment_method",
        sign.alias("total_transactions"),
        failed_sign.alias("failed_transactions"),
        (failed_sign * col("payment_amount")).alias("failed_amount"),
    )


def stream_payment_failures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the table of failure rates by order week and return its rows."""
    shop = DerivedShop(Exports(spark, input_dir))
    table_path = Warehouse.at(spark, output_dir).path("payment_failures")
    table = KeyedTable(
        spark, table_path, ["week_start", "payment_method"], FAILURE_RATES_SCHEMA
    )
    payments_table = KeyedTable(
        spark, f"{table_path}/payments", ["payment_id"], PAYMENTS_SCHEMA
    )
    week_start = trunc("order_date", "week").alias("week_start")
    (order_weeks,) = snapshot_lookups(
        table, order_weeks=shop.clean_orders.select("order_id", week_start)
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_order_weeks = build_key_filter(batch, "order_id")(order_weeks)
        payments_with_week = lookup_join(
            deduplicate_payments(batch), batch_order_weeks, "order_id", "left"
        )
        changes = upsert_earliest_records(payments_table, version, payments_with_week)
        rates = apply_increments(
            table, version, compute_payment_increments(to_signed_deltas(changes))
        ).withColumn(
            "failed_rate_pct", percent("failed_transactions", "total_transactions")
        )
        table.upsert(version, rates, delete_where=col("total_transactions") == 0)

    payment_stream = shop.exports.stream("raw_payments", trigger_config.files_per_batch)
    return run_stream(payment_stream, process_batch, table, trigger_config).withColumns(
        cast_to_doubles("failed_amount")
    )
