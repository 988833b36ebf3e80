"""Command-line entry point for the corpus jobs: ``python -m turnout.llm <job> ...``."""

from turnout.cli import main
from turnout.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
