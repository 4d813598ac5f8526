"""CLI entry point for ``python -m flowlens`` and ``spark-submit``."""

import sys

from flowlens.cli import main

sys.exit(main())
