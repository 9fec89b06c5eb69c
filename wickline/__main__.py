"""Entry point for ``python -m wickline`` and for spark-submit."""

import sys

from wickline.cli import main

sys.exit(main())
