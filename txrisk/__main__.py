"""CLI entry point for `python -m txrisk`, also usable as the `spark-submit` application file."""

import sys

from txrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
