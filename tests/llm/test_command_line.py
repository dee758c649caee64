"""Tests for the corpus jobs' command-line interface."""

from tercet import cli
from tercet.llm import jobs


def test_cli_discovers_all_jobs_and_parses_options():
    discovered_jobs = cli.get_module_jobs(jobs)
    options = cli.build_parser(discovered_jobs).parse_args(
        ["repeated_passages", "corpus", "--min-bytes", "50"]
    )
    assert (len(discovered_jobs), options.job, options.min_bytes) == (
        10,
        jobs.repeated_passages,
        50,
    )
