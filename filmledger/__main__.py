"""CLI entry point for ``python -m filmledger`` and ``spark-submit``."""

import sys

from filmledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
