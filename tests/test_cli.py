"""Tests for the command-line interface."""

import pytest

from marketframe import cli


@pytest.mark.parametrize(
    ("text", "symbols"),
    [("VIX", {"VIX"}), ("VIX,ZQALU", {"VIX", "ZQALU"}), ('["A/B C"]', {"A/B C"})],
)
def test_list_option_accepts_single_value_csv_or_json(
    spark, awkward_dir, tmp_path, text, symbols
):
    flags = ["--option", f"symbols={text}", "--save", str(tmp_path / "result")]
    cli.main(["run", "tick_subscriber_table", awkward_dir, *flags])
    assert {row.sym for row in spark.read.parquet(flags[-1]).collect()} == symbols


def test_prints_result_without_save_path(spark, awkward_dir, capsys):
    cli.main(["run", "index_open", awkward_dir])
    assert "19.5" in capsys.readouterr().out


def test_reads_quarantine_from_logged_path(
    spark, awkward_dir, tmp_path, capsys, caplog
):
    cli.main(["run", "history_snapshot", awkward_dir, "--output-dir", str(tmp_path)])
    assert "20180230" not in capsys.readouterr().out
    cli.main(["read", caplog.messages[-1].split()[-1], "--partition", "quarantine"])
    assert "20180230" in capsys.readouterr().out


@pytest.mark.parametrize(
    "flags", ["--option colour=red", "--run-date 20180230", "--periods 0"]
)
def test_rejects_invalid_arguments(flags):
    with pytest.raises(SystemExit):
        cli.main(["run", "technicals", "anywhere", *flags.split()])
