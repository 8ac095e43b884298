"""CLI entry point for ``python -m hopboard`` and ``spark-submit hopboard/__main__.py``."""

import sys

from hopboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
