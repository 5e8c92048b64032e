"""CLI entry point for `python -m punctual` and spark-submit."""

import sys

from punctual.cli import main

sys.exit(main())
