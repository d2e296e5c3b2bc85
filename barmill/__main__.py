"""CLI entry point for ``python -m barmill`` and spark-submit."""

import sys

from barmill.cli import main

sys.exit(main())
