"""CLI entry point for `python -m smeltery`."""

from smeltery.cli import main

main()
