"""Entry point for `spark-submit` and `python -m cotally`."""

import sys

from cotally.cli import main

if __name__ == "__main__":
    sys.exit(main())
