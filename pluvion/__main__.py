"""Entry point for ``python -m pluvion``."""

from pluvion.cli import main

main()
