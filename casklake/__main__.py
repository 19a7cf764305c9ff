"""CLI entry point for ``python -m casklake`` and ``spark-submit casklake/__main__.py``."""

import sys

from casklake.cli import main

if __name__ == "__main__":
    sys.exit(main())
