"""CLI entry point for `python -m tallymill.llm`, with one subcommand per job."""

import sys

from tallymill.cli import run_jobs
from tallymill.llm import jobs

if __name__ == "__main__":
    sys.exit(run_jobs(jobs))
