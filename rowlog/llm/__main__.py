"""Run one of the corpus jobs from the command line."""

from rowlog.cli import main
from rowlog.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
