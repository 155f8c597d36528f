"""CLI entry point for ``python -m kithstars`` and ``spark-submit``."""

import sys

from kithstars.cli import main

if __name__ == "__main__":
    sys.exit(main())
