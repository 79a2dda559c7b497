"""Entry point for ``python -m lotline`` and ``spark-submit``."""

import sys

from lotline.cli import main

if __name__ == "__main__":
    sys.exit(main())
