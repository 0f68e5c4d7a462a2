"""Entry point for ``python -m starsift`` and ``spark-submit``."""

import sys

from starsift.cli import main

sys.exit(main())
