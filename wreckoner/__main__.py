"""Entry point for ``python -m wreckoner``."""

from wreckoner.cli import main

main()
