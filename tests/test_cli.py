"""Tests for the command-line interface."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from shoppulse import cli
from shoppulse.plans.traffic import HOURLY_PAGE_VIEWS_SQL
from shoppulse.sources.logs import BEHAVIOR, LOGINS
from tests.support import assert_matches_sql, append_log_file


def parse(command):
    return cli.build_parser().parse_args(command.split())


def test_options_are_parsed_as_job_parameter_types():
    join_args = parse(
        "pay-receipt-join a b out --lower=-2s --disorder 5m --mode follow"
    )
    assert (join_args.lower, join_args.upper) == (
        timedelta(seconds=-2),
        timedelta(seconds=5),
    )
    assert (join_args.disorder, join_args.mode) == (timedelta(minutes=5), "follow")
    assert parse("backfill-hot-pages in out --days 2024-02-29").days == [
        date(2024, 2, 29)
    ]
    assert parse("linear-forecast in out --no-fit").fit is False
    ingest_args = parse("ingest-log login in out")
    assert (ingest_args.log, ingest_args.bad_lines) == (LOGINS, "quarantine")


@pytest.mark.parametrize(
    "command", ["hot-items in out --size 5", "ingest-log other in out", ""]
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit, match="2"):
        parse(command)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse(f"{job.__name__.replace('_', '-')} --help")
    assert "output" in capsys.readouterr().out


def test_docs_list_every_job_and_query():
    repo_root = Path(__file__).parents[1]
    documented_queries = re.findall(
        r"^\| `(\w+)` \| (.*?) \|", (repo_root / "docs/queries.md").read_text(), re.M
    )
    assert dict(documented_queries) == {
        name: query.__doc__ for name, query in cli.named_queries().items()
    }
    readme = (repo_root / "README.md").read_text()
    assert all(job.__name__.replace("_", "-") in readme for job in cli.JOBS)


def test_show_option_prints_job_result(spark, tmp_path, capsys):
    source = append_log_file(tmp_path / "in", BEHAVIOR, [(1, 4242, 1, "pv", 0)])
    cli.main(
        ["hot-items", source, f"{tmp_path}/out", "--size", "10m", "--show", "5"], spark
    )
    assert capsys.readouterr().out.count("4242") == 2


def test_echo_and_tail_print_each_published_row_once(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main(args, spark)
        return sorted(capsys.readouterr().out.splitlines())

    tail_args = (
        "tail",
        f"{tmp_path}/out/rankings",
        f"{tmp_path}/seen",
        "--label",
        "rankings",
    )
    assert run_cli(*tail_args) == []
    source = append_log_file(
        tmp_path / "in", BEHAVIOR, [(1, item, 1, "pv", 0) for item in range(3)]
    )
    echoed_lines = run_cli("hot-items", source, f"{tmp_path}/out", "--echo")
    expected_first_row = (
        '{"window_end":"1970-01-01T00:05:00.000Z","rank":1,"item_id":0,"cnt":1}'
    )
    assert (
        len(echoed_lines) == 36 and echoed_lines[0] == f"rankings> {expected_first_row}"
    )
    assert [
        line.replace(',"batch":1', "") for line in run_cli(*tail_args)
    ] == echoed_lines
    assert run_cli(*tail_args) == []


def test_named_query_writes_result(spark, sample, tmp_path):
    cli.main(["query", "hourly_page_views", sample, f"{tmp_path}/out"], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), sample, HOURLY_PAGE_VIEWS_SQL
    )
