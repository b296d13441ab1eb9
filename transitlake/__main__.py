"""Entry point for `python -m transitlake` and for `spark-submit`."""

import sys

from transitlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
