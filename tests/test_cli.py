"""Tests for the command-line interface."""

from tillbook.cli import main


def test_list_prints_reports_and_questions(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert (
        "report kpi_summary: " in output
        and "question revenue/monthly_totals: " in output
    )


def test_failed_refresh_logs_stage_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        main(["refresh", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "stage 'cleaning' failed" in caplog.text


def test_stage_fails_when_upstream_tables_are_missing(spark, odd_dir, tmp_path, caplog):
    args = [
        "refresh",
        "--input",
        odd_dir,
        "--output",
        str(tmp_path),
        "--stages",
        "segments",
    ]
    assert main(args) == 1
    assert "no complete table orders_enriched" in caplog.text


def test_report_prints_or_writes_parquet(spark, refreshed, odd_dir, tmp_path, capsys):
    args = ["report", "best_months", "--input", refreshed(odd_dir).warehouse.folder]
    assert main(args) == 0
    assert "year_month" in capsys.readouterr().out
    assert main([*args, "--output", str(tmp_path / "best")]) == 0
    assert spark.read.parquet(str(tmp_path / "best")).count() == 2


def test_validate_exits_nonzero_only_if_a_check_fails(
    spark, refreshed, odd_dir, empty_dir, caplog
):
    assert main(["validate", "--warehouse", refreshed(empty_dir).warehouse.folder]) == 0
    assert main(["validate", "--warehouse", refreshed(odd_dir).warehouse.folder]) == 1
    assert "order_date" in caplog.text


def test_sql_runs_query_or_named_question_on_published_tables(
    spark, refreshed, odd_dir, capsys
):
    run = refreshed(odd_dir)
    args = ["sql", "--warehouse", run.warehouse.folder, "--namespace", run.namespace]
    assert main([*args, "SELECT count(*) AS placed FROM orders"]) == 0
    assert f"|{run.warehouse.read('clean_orders').count()} " in capsys.readouterr().out
    assert main([*args, "revenue/best_profit_month"]) == 0
    assert "monthly_profit" in capsys.readouterr().out


def test_current_prints_published_run_path(spark, refreshed, odd_dir, tmp_path, capsys):
    run = refreshed(odd_dir)
    assert main(["current", "--warehouse", run.output_dir]) == 0
    assert capsys.readouterr().out == f"{run.warehouse.folder}\n"
    assert main(["current", "--warehouse", str(tmp_path)]) == 1


def test_date_range_accepts_months_and_list_filters(spark, refreshed, odd_dir, capsys):
    output_dir = refreshed(odd_dir).output_dir
    assert (
        main(
            [
                "date-range",
                "--input",
                output_dir,
                "2024-01",
                "2024-03",
                "--states",
                "North",
            ]
        )
        == 0
    )
    assert "|chosen   |2024-01   |2024-03 |" in capsys.readouterr().out
