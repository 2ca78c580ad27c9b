"""Entry point for ``python -m riskweave`` and ``spark-submit``."""

import sys

from riskweave.cli import main

sys.exit(main())
