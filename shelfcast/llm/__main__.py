"""Command-line entry point for the corpus jobs: ``python -m shelfcast.llm``."""

import sys

from shelfcast.catalog import discover_jobs
from shelfcast.cli import main
from shelfcast.llm import jobs

sys.exit(
    main(jobs=discover_jobs(jobs), tables=("documents", "labels", "benchmark", "pages"))
)
