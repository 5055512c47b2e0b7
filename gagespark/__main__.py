"""Entry point for `python -m gagespark` and application file for `spark-submit`."""

import sys

from gagespark.cli import main

if __name__ == "__main__":
    sys.exit(main())
