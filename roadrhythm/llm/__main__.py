"""Run a corpus job with ``python -m roadrhythm.llm``."""

import sys

from roadrhythm.cli import discover_jobs, main
from roadrhythm.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
