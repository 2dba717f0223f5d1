"""Entry point for ``python -m transfermart`` and ``spark-submit``."""

import sys

from transfermart.cli import main

sys.exit(main())
