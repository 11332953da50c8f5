"""CLI entry point for ``python -m martsmith`` and ``spark-submit``."""

import sys

from martsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
