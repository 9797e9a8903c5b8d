"""CLI entry point. Run ``python -m wardsight`` or pass this file to ``spark-submit``."""

import sys

from wardsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
