"""Entry point for ``python -m hailway`` and ``spark-submit``."""

import sys

from hailway.cli import main

if __name__ == "__main__":
    sys.exit(main())
