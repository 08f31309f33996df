"""CLI entry point: run ``python -m ridemill --help`` or pass this file to ``spark-submit``."""

import sys

from ridemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
