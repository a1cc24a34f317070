"""Command-line interface, run with `python -m tillbook <command>` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.incremental.order_updates import (
    merge_order_updates,
    refresh_monthly_totals,
)
from tillbook.jobs import audits, refresh
from tillbook.jobs.plain_csv import import_dumps
from tillbook.jobs.recovery_drill import refresh_recovery_job
from tillbook.jobs.segments import segment_history_job
from tillbook.jobs.signups import ingest_signup_csv
from tillbook.jobs.sql_report import (
    store_question_results,
    publish_questions,
    summarise_sales_views,
)
from tillbook.models import queries as models
from tillbook.plans import queries as tables
from tillbook.quality import queries as quality
from tillbook.questions.library import load_questions, open_session, publish_views
from tillbook.reports import queries as reports
from tillbook.reports.date_ranges import Selection
from tillbook.session import build_session
from tillbook.sources.catalog import DEFAULT_NAMESPACE, publish_tables
from tillbook.sources.runs import PUBLISH_MARKER, require_published_run
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.customer_rollup import stream_customer_rollup
from tillbook.streaming.late_deliveries import stream_late_deliveries
from tillbook.streaming.monthly_revenue import stream_monthly_revenue
from tillbook.streaming.order_state import stream_order_state
from tillbook.streaming.payment_failures import stream_payment_failures
from tillbook.streaming.runner import Pace

log = logging.getLogger(__name__)

REPORTS = {
    name: function
    for module in (tables, quality, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "order-state": stream_order_state,
    "monthly-revenue": stream_monthly_revenue,
    "customer-rollup": stream_customer_rollup,
    "payment-failures": stream_payment_failures,
    "late-deliveries": stream_late_deliveries,
}
# Jobs that take only an input and an output directory.
STANDALONE_JOBS = {
    "import-dumps": import_dumps,
    "ingest-signups": ingest_signup_csv,
    "merge-updates": merge_order_updates,
    "restate-months": refresh_monthly_totals,
    "segment-history": segment_history_job,
}

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    if args.command == "list":
        _cmd_list()
        return 0
    try:
        result = args.run(build_session(settings=dict(args.conf)), args)
    except TillbookError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0


def _cmd_list() -> None:
    for name, report in REPORTS.items():
        print(f"report {name}: {_get_docstring_summary(report)}")
    for question in load_questions():
        print(f"question {question.title}: {question.wording}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build the warehouse, the dashboard extracts and the SQL tables from the raw exports."""
    stages = [stage for stage in refresh.STAGES if stage in args.stages]
    locations = args.input, args.output, args.namespace
    job = refresh.Refresh.of(
        spark, *locations, args.with_updates, resume="cleaning" not in stages
    )
    job.run(*stages)
    return job.totals() if PUBLISH_MARKER in stages else None


def _drill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Simulate a failed refresh in a scratch directory and namespace, and show what readers see."""
    return refresh_recovery_job(spark, args.input)


def _current(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directory holding the latest published run's tables and dashboard extracts."""
    print(require_published_run(spark, args.warehouse).folder)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the warehouse tables and exit with status 1 if any check fails."""
    checks = audits.validate_warehouse(
        require_published_run(spark, args.warehouse)
    ).collect()
    for check in checks:
        print(f"{check.check_name}: {check.violations} violations")
    failed = [check.check_name for check in checks if not check.passed]
    if failed:
        raise TillbookError(f"failed checks: {', '.join(failed)}")


def _findings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the published records that fail a data quality check to `quality_findings`."""
    warehouse = _register_current_warehouse(spark, args)
    findings = audits.check_published_tables(spark, args.namespace)
    return warehouse.write("quality_findings", findings)


def _views(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the views that the SQL questions share, and write the questions under `sql`."""
    publish_questions(_register_current_warehouse(spark, args), args.namespace)
    return summarise_sales_views(open_session(spark, args.namespace))


def _questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all SQL questions on a warehouse and store the results under `answers`."""
    return store_question_results(
        _register_current_warehouse(spark, args), args.namespace
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an ad hoc query or a named SQL question on a warehouse's published tables and views."""
    _register_current_warehouse(spark, args)
    publish_views(spark, args.namespace)
    sql_by_title = {question.title: question.sql for question in load_questions()}
    statement = sql_by_title.get(args.statement, args.statement)
    return open_session(spark, args.namespace).sql(statement)


def _date_range(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show revenue, profit, orders and distinct customers for a range of months."""
    filters = {"chosen": Selection(args.categories, args.states, args.segments)}
    month_ranges = [(args.first_month, args.last_month)]
    return reports.dashboard_date_ranges(spark, args.input, month_ranges, filters)


def _register_current_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Register the latest published run's tables in the session catalog and return its warehouse."""
    warehouse = require_published_run(spark, args.warehouse)
    publish_tables(warehouse, args.namespace)
    return warehouse


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one report on raw exports or on a warehouse."""
    report_df = REPORTS[args.name](spark, args.input)
    if args.output is None:
        return report_df
    report_df.write.parquet(args.output)
    return None


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a streaming table, resuming from its last checkpoint."""
    trigger = Pace(args.files_per_batch, args.interval)
    return STREAMS[args.name](spark, args.input, args.output, trigger)


def _plain_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return STANDALONE_JOBS[args.command](spark, args.input, args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Analytics for an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports and the SQL questions.")

    def add_command(
        name: str, handler: CommandHandler, *dir_options: str
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(STANDALONE_JOBS.get(name, handler))
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--show", type=int, default=30, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=lambda setting: setting.partition("=")[::2],
            metavar="KEY=VALUE",
            help="a Spark setting that overrides the library's own",
        )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "input", "output")
    refresh_parser.add_argument(
        "--stages",
        nargs="+",
        choices=refresh.STAGES,
        default=refresh.STAGES,
        help="run only these stages; without cleaning, they continue the unfinished run",
    )
    refresh_parser.add_argument(
        "--with-updates", action="store_true", help="merge the order updates in"
    )
    add_command("recovery-drill", _drill, "input")
    add_command("current", _current, "warehouse")
    add_command("validate", _validate, "warehouse")
    views_parser = add_command("publish-views", _views, "warehouse")
    findings_parser = add_command("findings", _findings, "warehouse")
    questions_parser = add_command("questions", _questions, "warehouse")
    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument(
        "statement", help="a Spark SQL query, or a question as TOPIC/NAME"
    )
    for subparser in (
        refresh_parser,
        views_parser,
        findings_parser,
        questions_parser,
        sql_parser,
    ):
        subparser.add_argument(
            "--namespace", default=DEFAULT_NAMESPACE, help="of the SQL tables"
        )

    report_parser = add_command("report", _report, "input")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="see the list command"
    )
    report_parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )

    date_range_parser = add_command("date-range", _date_range, "input")
    for bound in ("first_month", "last_month"):
        date_range_parser.add_argument(bound, help="as yyyy-MM")
    for dimension in ("categories", "states", "segments"):
        date_range_parser.add_argument(
            f"--{dimension}", nargs="+", help=f"count only these {dimension}"
        )

    stream_parser = add_command("stream", _stream, "input", "output")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Pace.files_per_batch
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes", say'
    )

    for name in STANDALONE_JOBS:
        add_command(name, _plain_job, "input", "output")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
