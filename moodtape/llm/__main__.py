"""Entry point for `python -m moodtape.llm JOB DATA_DIR [options]`."""

import sys

from moodtape.cli import main
from moodtape.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
