"""Command-line entry point for the corpus jobs: ``python -m tercet.llm JOB DATA_DIR [options]``."""

from tercet.cli import get_module_jobs, main
from tercet.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
