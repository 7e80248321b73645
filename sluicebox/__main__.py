"""Entry point for ``python -m sluicebox``."""

from sluicebox.cli import main

main()
