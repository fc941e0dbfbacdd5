"""Entry point for `python -m tabulary` and for spark-submit."""

from tabulary.cli import main

main()
