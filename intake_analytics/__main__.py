"""Entry point for ``python -m intake_analytics`` and for ``spark-submit``."""

import sys

from intake_analytics.cli import main

if __name__ == "__main__":
    sys.exit(main())
