"""CLI entry point for ``python -m ledgerhound``."""

from ledgerhound.cli import main

main()
