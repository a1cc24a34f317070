"""Refresh pipeline from raw exports to published tables, and jobs that run it up to a given stage.

Each refresh writes to its own run directory, and each stage reads only the output of earlier ones.
SQL tables, reports and extracts switch to the new run only after all stages succeed, so a refresh
can safely fail or be rerun at any point. A job without an `output_dir` is a trial run: it writes to
a new directory under `spark.checkpoint.dir` and publishes to a namespace named after it.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillbook.errors import StageFailedError, TillbookError
from tillbook.jobs.cleaning import cleaning_summary, store_clean_tables
from tillbook.jobs.dashboard import export_dashboard, summarise_extracts, revenue_total
from tillbook.jobs.features import summarise_features, store_features
from tillbook.jobs.segments import store_segments
from tillbook.operators.joins import union_all
from tillbook.quality.profiles import table_shapes
from tillbook.schemas import SHOP_TABLES
from tillbook.session import changed_settings, new_work_dir
from tillbook.sources.catalog import (
    DEFAULT_NAMESPACE,
    publish_tables,
    read_published_tables,
)
from tillbook.sources.exports import Exports
from tillbook.sources.runs import (
    PUBLISH_MARKER,
    find_published_run,
    create_run,
    resume_or_create_run,
)
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the tables they write.
STAGES = {
    "cleaning": tuple(f"clean_{table}" for table in SHOP_TABLES),
    "features": ("order_items_enriched", "orders_enriched", "customer_features"),
    "segments": ("rfm_segments", "rfm_segment_summary"),
    "dashboard": ("customer_lifetime_value",),
    PUBLISH_MARKER: (),
}


@dataclass
class Refresh:
    """A pipeline run of some or all stages, from an export directory into a warehouse."""

    exports: Exports
    output_dir: str
    warehouse: Warehouse
    namespace: str
    with_updates: bool = False
    extracts: dict[str, DataFrame] = field(default_factory=dict, init=False)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        namespace: str | None = None,
        with_updates: bool = False,
        resume: bool = False,
    ) -> "Refresh":
        """Create a refresh for a new run, or for the unfinished run if `resume` is set."""
        base_dir = output_dir or new_work_dir(spark)
        warehouse = (
            resume_or_create_run(spark, base_dir)
            if resume
            else create_run(spark, base_dir)
        )
        default_namespace = (
            DEFAULT_NAMESPACE if output_dir else base_dir.rpartition("/")[2]
        )
        return cls(
            Exports(spark, input_dir),
            base_dir,
            warehouse,
            namespace or default_namespace,
            with_updates,
        )

    def run(self, *stages: str) -> "Refresh":
        """Run the stages in order, raising `StageFailedError` on the first failure."""
        if self.warehouse.has_passed(PUBLISH_MARKER):
            raise TillbookError(
                f"{self.warehouse.folder} is published; start a new refresh"
            )
        stage_handlers = {
            "cleaning": lambda: store_clean_tables(
                self.exports, self.warehouse, self.with_updates
            ),
            "features": lambda: store_features(self.warehouse),
            "segments": lambda: store_segments(self.warehouse),
            "dashboard": lambda: self.extracts.update(export_dashboard(self.warehouse)),
            PUBLISH_MARKER: self._publish,
        }
        for stage in stages:
            log.info("stage %s into %s", stage, self.warehouse.folder)
            try:
                with changed_settings(
                    self.warehouse.spark, self._shuffle_settings(stage)
                ):
                    stage_handlers[stage]()
                self.warehouse.mark_passed(stage)
            except Exception as error:
                if stage == PUBLISH_MARKER:
                    self._restore_tables()
                raise StageFailedError(stage, error) from error
        return self

    def totals(self) -> DataFrame:
        """Return the row count and total revenue of each stored table."""
        return union_all(
            _summarise_stored_table(self.warehouse, table, stage_number)
            for stage_number, tables in enumerate(STAGES.values(), start=1)
            for table in tables
        )

    def _shuffle_settings(self, stage: str) -> dict[str, int]:
        """Use one shuffle partition per bucket, so aggregates join stored tables in one shuffle."""
        num_buckets = (
            0 if stage == "cleaning" else self.warehouse.buckets("clean_customers")
        )
        return {"spark.sql.shuffle.partitions": num_buckets} if num_buckets else {}

    def _publish(self) -> None:
        for stage in STAGES:
            if stage != PUBLISH_MARKER and not self.warehouse.has_passed(stage):
                raise TillbookError(
                    f"stage '{stage}' has not passed in {self.warehouse.folder}"
                )
        publish_tables(self.warehouse, self.namespace)

    def _restore_tables(self) -> None:
        """Roll back a partial publish by pointing the tables at the last published run."""
        previous_run = find_published_run(self.warehouse.spark, self.output_dir)
        try:
            if previous_run:
                publish_tables(previous_run, self.namespace)
        except Exception:
            log.exception("could not point the tables back at %s", previous_run.folder)


def cleaning_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and store the seven exports; return row counts before and after cleaning."""
    refresh = Refresh.of(spark, input_dir, output_dir).run("cleaning")
    return cleaning_summary(refresh.exports, refresh.warehouse)


def feature_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refresh through the features stage; return table sizes and key metrics."""
    refresh = Refresh.of(spark, input_dir, output_dir).run("cleaning", "features")
    return summarise_features(refresh.warehouse)


def rfm_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refresh through the segments stage; return the per-segment summary."""
    refresh = Refresh.of(spark, input_dir, output_dir).run(
        "cleaning", "features", "segments"
    )
    return refresh.warehouse.read("rfm_segment_summary")


def dashboard_export_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refresh through the dashboard stage; return a summary of the written CSV extracts."""
    refresh = Refresh.of(spark, input_dir, output_dir)
    return summarise_extracts(
        refresh.run("cleaning", "features", "segments", "dashboard").extracts
    )


def publish_sql_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh and publish the eight SQL tables; return their shapes as read from the catalog."""
    refresh = Refresh.of(spark, input_dir, output_dir, namespace).run(*STAGES)
    return table_shapes(read_published_tables(spark, refresh.namespace))


def full_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run all stages; return the row count and total revenue of each stored table."""
    return Refresh.of(spark, input_dir, output_dir, namespace).run(*STAGES).totals()


def _summarise_stored_table(
    warehouse: Warehouse, table: str, stage_number: int
) -> DataFrame:
    df = warehouse.read(table)
    return df.agg(
        lit(table).alias("table_name"),
        lit(stage_number).alias("stage"),
        count("*").alias("row_count"),
        revenue_total(df),
    )
