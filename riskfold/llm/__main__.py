"""Run a corpus job from the command line: ``python -m riskfold.llm <job> <data folder> [options]``."""

import sys

from riskfold.__main__ import main
from riskfold.jobs import discover_jobs
from riskfold.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
