"""Tests for the command-line interface."""

from tercet import cli
from tercet.sources.tables import open_table
from tests.support import assert_rows_equal, write_feeds


def test_options_are_derived_from_job_signature():
    parser = cli.build_parser()
    options = parser.parse_args(
        ["position_import", "feeds", "--limit", "3", "--drop", "--where", "true"]
    )
    assert (options.limit, options.drop, options.strict, options.where) == (
        3,
        True,
        False,
        "true",
    )
    options = parser.parse_args(
        ["school_dataset_generate", "feeds", "--names", "A", "B", "--students", "9"]
    )
    assert (options.names, options.students) == (["A", "B"], 9)
    assert "activity_by_subject" in parser.format_help()


def test_runs_job_and_saves_result(spark, tmp_path, out_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_feeds(tmp_path, students=[(1, "A", "Orn"), (2, "B", "Pel")])
    cli.main(
        ["students_by_last_name", data_dir, "--last-name", "Orn", "--save", out_dir]
    )
    assert "Orn" in capsys.readouterr().out
    assert_rows_equal(open_table(spark, out_dir).read(), [(1, "A", "Orn")])
