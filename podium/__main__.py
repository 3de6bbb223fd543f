"""Entry point for ``python -m podium`` and for spark-submit."""

import sys

from podium.cli import main

sys.exit(main())
