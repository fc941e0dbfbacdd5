"""Entry point for the corpus jobs: `python -m tabulary.llm <job> ...`."""

from tabulary.cli import main
from tabulary.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
