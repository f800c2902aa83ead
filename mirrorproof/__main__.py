"""CLI entry point for ``python -m mirrorproof`` and ``spark-submit``."""

import sys

from mirrorproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
