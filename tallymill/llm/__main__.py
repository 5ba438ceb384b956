"""Command-line entry point for the training data jobs: ``python -m tallymill.llm``."""

from tallymill.cli import main
from tallymill.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
