"""Entry point for ``python -m aislewise`` and ``spark-submit``."""

import sys

from aislewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
