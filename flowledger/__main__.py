"""CLI entry point for `python -m flowledger` and `spark-submit flowledger/__main__.py`."""

import sys

from flowledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
