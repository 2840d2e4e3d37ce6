"""CLI entry point for `python -m cupel` and spark-submit."""

import sys

from cupel.cli import main

if __name__ == "__main__":
    sys.exit(main())
