"""Entry point for `python -m moodtape` and `spark-submit`."""

import sys

from moodtape.cli import main

if __name__ == "__main__":
    sys.exit(main())
