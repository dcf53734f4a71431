"""Entry point for `python -m siltbed` and spark-submit."""

import sys

from siltbed.cli import main

if __name__ == "__main__":
    sys.exit(main())
