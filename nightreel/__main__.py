"""CLI entry point for `python -m nightreel` and spark-submit."""

import sys

from nightreel.cli import main

sys.exit(main())
