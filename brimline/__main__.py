"""Entry point for ``python -m brimline`` and for ``spark-submit``."""

import sys

from brimline.cli import main

if __name__ == "__main__":
    sys.exit(main())
