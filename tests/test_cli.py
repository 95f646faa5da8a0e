"""Tests for the command-line interface."""

import pytest

from feedyard.cli import JOBS, main
from feedyard.sources.feeds import feed_path
from tests.support import rows, sample_dir, write_parquet


def test_every_subcommand_prints_help(capsys):
    for command in ("query", *(job.__name__.replace("_", "-") for job in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            main([command, "--help"])
        assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_chained_jobs_read_upstream_output_tables(store, tmp_path):
    write_parquet(
        tmp_path / "in/a.parquet", "_batch long, code int", [(1, 10), (2, 20)]
    )
    staging_path = f"{tmp_path}/store/staging"
    table_path = f"{tmp_path}/store/current"
    source_args = [
        "--source-path",
        f"{tmp_path}/in",
        "--source-checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "ingest-files",
            *source_args,
            "--table",
            staging_path,
            "--schema",
            "_batch long, code int",
        ]
    )
    main(["refresh-snapshot", "--table", table_path, "--staging", staging_path])
    main(
        [
            "migrate-table",
            "--table",
            table_path,
            "--add",
            "flag=boolean",
            "--retype",
            "code=string",
        ]
    )
    main(
        [
            "delete-absent-rows",
            "--table",
            table_path,
            "--source",
            staging_path,
            "--key",
            "_batch",
            "--skip-if-empty",
        ]
    )
    assert rows(store.table("current").read()) == [(2, None, "20")]


def test_job_parses_timestamps_and_durations_and_query_writes_output(
    spark, store, tmp_path
):
    data_dir = sample_dir("sf0.001")
    path_args = [
        "--logs",
        feed_path(data_dir, "duty_logs"),
        "--table",
        f"{tmp_path}/store/logs",
    ]
    main(
        ["refresh-duty-logs", *path_args, "--as-of", "2024-11-03", "--lookback", "72h"]
    )
    main(["query", "duty_log_refresh", data_dir, "--output", f"{tmp_path}/out"])
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out"))
        == rows(store.table("logs").read())
        != []
    )
