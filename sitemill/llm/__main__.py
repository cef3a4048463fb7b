"""Command-line entry point: `python -m sitemill.llm JOB INPUT OUTPUT [options]`."""

from sitemill.cli import main
from sitemill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="sitemill.llm")
