"""CLI entry point for ``python -m windrow`` and spark-submit."""

import sys

from windrow.cli import main

if __name__ == "__main__":
    sys.exit(main())
