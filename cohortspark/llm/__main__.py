"""Run a corpus job from a shell: ``python -m cohortspark.llm JOB DATA_DIR [options]``."""

import sys

from cohortspark.cli import discover_jobs, main
from cohortspark.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(queries)))
