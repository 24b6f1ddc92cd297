"""Entry point for ``python -m firstsight`` and ``spark-submit``."""

import sys

from firstsight.cli import main

sys.exit(main())
