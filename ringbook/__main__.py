"""Entry point for ``python -m ringbook`` and ``spark-submit``."""

import sys

from ringbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
