"""CLI entry point for ``python -m keywarden`` and ``spark-submit``."""

import sys

from keywarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
