"""Tests for the CLI and for ad hoc SQL over a data directory."""

import inspect
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from martwork import cli
from martwork.sources.tables import run_sql
from martwork.streaming.orders import distinct_changes_table
from tests.support import (
    ALL_SCHEMAS,
    query_duckdb,
    make_order_change,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Yield a function that runs a CLI command against a feed of two order changes."""
    feed = [make_order_change(1, 10, 2), make_order_change(2, 11, 3)]
    data_dir = write_tables(tmp_path, {"order_feed": feed})
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda *args: cli.main([*map(str, args), "--data-dir", data_dir])


def test_query_parses_typed_options_and_saves_result(spark, run, tmp_path):
    run("daily_change_slice", "--day", "2025-03-03", "--save-to", tmp_path / "slice")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "slice")), "order_id"
    ) == [(11,)]


def test_job_prints_result(run, tmp_path, capsys):
    run("replicate_orders", "--warehouse", tmp_path / "warehouse")
    assert capsys.readouterr().out.count("Completed") == 2


def test_streaming_job_processes_available_data_and_exits(spark, run, tmp_path):
    run("drop_redeliveries", "--root", tmp_path / "lake")
    assert distinct_changes_table(spark, str(tmp_path / "lake")).read().count() == 2


def test_converts_csv_to_parquet(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n')
    source_args = [
        "--path",
        str(tmp_path / "notes.csv"),
        "--schema",
        "id long, note string",
    ]
    with patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "read_csv",
                *source_args,
                "--multiline",
                "--save-to",
                str(tmp_path / "notes"),
            ]
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "notes"))) == [
        (1, "two\nlines")
    ]


def test_every_command_is_listed_and_reads_known_tables():
    help_text = cli.build_parser().format_help()
    for job in (*cli.JOBS, *cli.STREAMING_JOBS, *cli.AVAILABLE_NOW_JOBS):
        parameters = inspect.signature(job).parameters.values()
        assert job.__name__ in help_text
        assert all(
            param.name in ALL_SCHEMAS
            for param in parameters
            if param.annotation is DataFrame
        )


@pytest.mark.parametrize(
    "statement",
    [
        """SELECT emp_id FROM employees mine WHERE salary <= (
               SELECT AVG(salary) FROM employees WHERE team_name = mine.team_name)""",
        """SELECT emp_id FROM employees staff
           WHERE NOT EXISTS (SELECT 1 FROM staff_sales WHERE emp_id = staff.emp_id)""",
        """WITH busy AS (SELECT emp_id FROM staff_sales GROUP BY emp_id HAVING COUNT(*) > 5)
           SELECT emp_id FROM employees WHERE emp_id IN (SELECT * FROM busy)
           ORDER BY emp_id DESC LIMIT 3 OFFSET 2""",
    ],
)
def test_sql_resolves_tables_by_name(spark, awkward_dir, statement):
    assert (
        collect_sorted_rows(run_sql(spark, awkward_dir, statement))
        == query_duckdb(awkward_dir, statement)[1]
    )
