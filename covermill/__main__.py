"""CLI entry point for `python -m covermill` and `spark-submit`."""

import sys

from covermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
