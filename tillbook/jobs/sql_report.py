"""Publish the analyst SQL queries as runnable scripts or as precomputed results."""

from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, to_json, when

from tillbook.functions.numbers import total
from tillbook.jobs.refresh import STAGES, Refresh
from tillbook.operators.joins import union_all
from tillbook.operators.ranking import add_row_numbers
from tillbook.questions.library import (
    TOPICS,
    Question,
    load_questions,
    open_batch_session,
    open_session,
    publish_views,
    topic_script,
)
from tillbook.session import map_concurrently
from tillbook.sources.catalog import DEFAULT_NAMESPACE
from tillbook.sources.files import write_text
from tillbook.sources.warehouse import Warehouse


def publish_questions(warehouse: Warehouse, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Publish the shared views and write the queries to `sql/<topic>.sql` in the warehouse."""
    publish_views(warehouse.spark, namespace)
    for topic in TOPICS:
        write_text(
            warehouse.spark, warehouse.path(f"sql/{topic}.sql"), topic_script(topic)
        )


def store_question_results(
    warehouse: Warehouse, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write each query's result to `answers/<topic>/<statement>`, preserving types and row order.

    Returns the union of all result rows, each with its 1-based position in `place` and its JSON in
    `result_row`. An empty result yields one row with `row_count` 0 and nulls in those two columns.
    """
    publish_questions(warehouse, namespace)
    spark = warehouse.spark
    batch_session = open_batch_session(warehouse, namespace)
    questions = load_questions()

    def store_result(question: Question) -> tuple[DataFrame, int]:
        observation = Observation()
        result_df = batch_session.sql(question.sql).observe(
            observation, F.count("*").alias("rows")
        )
        stored_df = warehouse.write(f"answers/{question.title}", result_df)
        json_df = stored_df.select(
            struct("_metadata.file_name", "_metadata.row_index").alias("stored_at"),
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("result_row"),
        )
        if not observation.get["rows"]:
            json_df = spark.sql("SELECT NULL AS stored_at, NULL AS result_row")
        return (
            json_df.withColumn("number", lit(questions.index(question))),
            observation.get["rows"],
        )

    result_dfs, row_counts = zip(*map_concurrently(spark, store_result, questions))
    numbered_df, _ = add_row_numbers(
        union_all(result_dfs), ["number", "stored_at"], "line"
    )
    row_offsets = accumulate((max(count, 1) for count in row_counts), initial=0)
    topic, statement, row_count, row_offset = (
        lit(list(values))[col("number")]
        for values in (
            (question.topic for question in questions),
            (question.name for question in questions),
            row_counts,
            row_offsets,
        )
    )
    return numbered_df.select(
        topic.alias("topic"),
        statement.alias("statement"),
        row_count.cast("long").alias("row_count"),
        when(row_count > 0, col("line") - row_offset).alias("place"),
        "result_row",
    )


def sql_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh and publish the tables, then run all 52 queries against them."""
    refresh = Refresh.of(spark, input_dir, output_dir, namespace).run(*STAGES)
    return store_question_results(refresh.warehouse, refresh.namespace)


def publish_sql_views(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh and publish tables, views and SQL files; summarise the two sales views by month."""
    refresh = Refresh.of(spark, input_dir, output_dir, namespace).run(*STAGES)
    publish_questions(refresh.warehouse, refresh.namespace)
    return summarise_sales_views(open_session(spark, refresh.namespace))


def summarise_sales_views(session: SparkSession) -> DataFrame:
    """Return monthly totals for the `sales` and `sold_lines` views in an analyst's session."""
    return union_all(
        _aggregate_by_month(session.table(view), view)
        for view in ("sales", "sold_lines")
    )


def _aggregate_by_month(df: DataFrame, view_name: str) -> DataFrame:
    """Aggregate by month, counting distinct customers separately to avoid per-customer sums.

    Combined with the distinct count, every partial sum would be shuffled per customer.
    """
    amount_cols = ("revenue", "profit")
    totals_df = df.groupBy("year_month").agg(
        F.count("*").alias("row_count"),
        *(total(name).cast("double").alias(name) for name in amount_cols),
    )
    customer_counts_df = df.groupBy("year_month").agg(
        count_distinct("customer_id").alias("customers")
    )
    return (
        totals_df.unionByName(customer_counts_df, allowMissingColumns=True)
        .groupBy(lit(view_name).alias("view_name"), "year_month")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("row_count", "customers", *amount_cols)
            )
        )
    )
