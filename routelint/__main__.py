"""CLI entry point for ``python -m routelint`` and ``spark-submit``."""

import sys

from routelint.cli import main

if __name__ == "__main__":
    sys.exit(main())
