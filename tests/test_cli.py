from __future__ import annotations

import pytest

from roadpulse import cli
from roadpulse.plans import density_sql
from roadpulse.sources.outputs import OutputTable, read_output
from roadpulse.sources.tables import read_table
from roadpulse.streaming import results_sql
from tests.support import assert_same_rows, run_sql


def test_help_lists_jobs_and_excludes_helpers():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in (
            "junction_peaks",
            "study_from_csv",
            "error_metrics_stream",
            "watch",
        )
    )
    assert not any(name in help_text for name in ("stored_model", "export_deliveries"))


def test_report_is_printed_or_saved(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["route_durations", "--data-dir", awkward_dir, "--fallback-delay", "4321.5"]
    )
    assert "4321.5" in capsys.readouterr().out
    cli.main(["junction_peaks", "--data-dir", awkward_dir, "--save", str(tmp_path)])
    assert_same_rows(
        OutputTable(spark, tmp_path).read(),
        run_sql(density_sql.JUNCTION_PEAKS, awkward_dir),
    )


def test_watch_processes_inbox_files(spark, awkward_dir, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    read_table(spark, awkward_dir, "requests").write.parquet(
        str(inbox_dir / "requests")
    )
    command = [
        "watch",
        "answers",
        "--inbox-dir",
        str(inbox_dir),
        "--output-dir",
        output_dir,
    ]
    with pytest.raises(SystemExit, match="--data-dir"):
        cli.main(command)
    cli.main([*command, "--data-dir", awkward_dir])
    assert_same_rows(
        read_output(spark, output_dir, "answers"),
        run_sql(results_sql.SCORE_REQUEST_STREAM, awkward_dir),
    )
