"""CLI entry point for `python -m tellerwatch` and spark-submit."""

from tellerwatch.cli import main

main()
