"""CLI entry point. Run ``python -m tidyload`` or pass this file to ``spark-submit``."""

import sys

from tidyload.cli import main

if __name__ == "__main__":
    sys.exit(main())
