"""CLI entry point for ``python -m lootsmith`` and ``spark-submit``."""

import sys

from lootsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
