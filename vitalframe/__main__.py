"""Entry point of ``python -m vitalframe``."""

import sys

from vitalframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
