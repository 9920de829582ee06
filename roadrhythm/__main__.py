"""Entry point for ``python -m roadrhythm`` and ``spark-submit``."""

import sys

from roadrhythm.cli import main

if __name__ == "__main__":
    sys.exit(main())
