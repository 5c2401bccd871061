"""Entry point for ``python -m snapsift`` and ``spark-submit``."""

import sys

from snapsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
